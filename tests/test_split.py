"""Stratified split: exact sizes, rare classes, ratios, and independence from partitioning."""

import os

import pytest

from scanprep.operators import split as S
from scanprep.plans import dataset


def labelled(spark, sizes):
    rows = [(f"{lab}-{i}.dcm", lab) for lab, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "filename string, label string")


def counts(df):
    out = {}
    for r in df.groupBy("label", "split").count().collect():
        out.setdefault(r.label, {})[r.split] = r["count"]
    return out


def test_hundred_rows_give_69_15_16(spark):
    df = S.stratified_split(labelled(spark, {"A": 100}))
    assert counts(df) == {"A": {"train": 69, "val": 15, "test": 16}}


def test_rare_class_dropped_at_29_kept_at_30(spark):
    df = S.stratified_split(labelled(spark, {"A": 29, "B": 30}))
    got = counts(df)
    assert "A" not in got and sum(got["B"].values()) == 30


def test_other_ratios_accepted_within_tolerance(spark):
    df = S.stratified_split(labelled(spark, {"A": 50, "B": 40}), train_ratio=0.7, val_ratio=0.2, test_ratio=0.1)
    assert df.count() == 90


@pytest.mark.parametrize("ratios", [(0.7, 0.2, 0.2), (0.5, 0.25, 0.2), (-0.1, 0.6, 0.5)])
def test_bad_ratios_rejected_before_running(ratios):
    with pytest.raises(ValueError):
        S.check_ratios(*ratios)


def test_quotas_follow_largest_remainder(spark):
    q = {r.label: r for r in S.split_quotas(labelled(spark, {"A": 31, "B": 33, "C": 36})).collect()}
    n = 100
    h = 31  # ceil(0.30000000000000004 * 100)
    assert sum(r.t_c for r in q.values()) == n - h
    assert sum(r.v_c for r in q.values()) == 15 and sum(r.s_c for r in q.values()) == 16
    for r in q.values():
        assert abs(r.t_c - r.n_c * (n - h) / n) < 1


def test_split_is_disjoint_complete_and_partition_independent(spark):
    base = labelled(spark, {"A": 120, "B": 45, "C": 300})
    a = {r.filename: r.split for r in S.stratified_split(base).collect()}
    b = {r.filename: r.split for r in S.stratified_split(base.repartition(7, "label")).collect()}
    c = {r.filename: r.split for r in S.stratified_split(base.coalesce(1)).collect()}
    assert a == b == c
    assert len(a) == 465


def test_distribution_equals_counts_of_the_split(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    dist = {(r.split, r.label): r.n for r in dataset.diagnosis_split_distribution(spark, root).collect()}
    split = dataset.stratified_split(spark, root)
    got = {(r.split, r.label): r["count"] for r in split.groupBy("split", "label").count().collect()}
    assert {k: v for k, v in dist.items() if v} == got
