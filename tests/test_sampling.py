"""Sampling and batching: exact sizes, determinism and independence from partitioning."""

import os
from collections import Counter

import pytest

from scanprep.operators import images as I
from scanprep.operators import sampling as Sa
from scanprep.sources import tables


@pytest.fixture(scope="module")
def tree(spark, data_dir):
    return I.read_image_tree(tables.image_listing(spark, os.path.join(data_dir, "sf0.01"))).cache()


def split_counts(tree, split="train"):
    return Counter(r.class_id for r in tree.where(tree.split == split).collect())


def test_class_ids_number_sorted_labels(tree):
    by_split = {}
    for r in tree.select("split", "label", "class_id").distinct().collect():
        by_split.setdefault(r.split, []).append((r.label, r.class_id))
    for pairs in by_split.values():
        pairs.sort(key=lambda p: p[0].encode("utf-8"))
        assert [c for _, c in pairs] == list(range(len(pairs)))


@pytest.mark.parametrize("i", [1, 3, 20])
def test_sample_per_class_exact_and_drops_small(tree, i):
    sizes = split_counts(tree)
    got = Counter(r.class_id for r in Sa.sample_per_class(tree, "train", i).collect())
    assert got == Counter({c: i for c, n in sizes.items() if n >= i})


def test_sample_per_class_partition_independent(tree):
    a = sorted(r.path for r in Sa.sample_per_class(tree, "train", 2, seed=7).collect())
    b = sorted(r.path for r in Sa.sample_per_class(tree.repartition(5), "train", 2, seed=7).collect())
    c = sorted(r.path for r in Sa.sample_per_class(tree, "train", 2, seed=8).collect())
    assert a == b and a != c


def test_sample_per_class_range_both_ends(tree):
    got = {r.class_id for r in Sa.sample_per_class(tree, "train", 1, start=1, end=3).collect()}
    assert got <= {1, 2, 3} and got


def test_sample_classes_one_each_ordered(tree):
    rows = Sa.sample_classes(tree, "train", 4).collect()
    ids = [r.class_id for r in rows]
    assert len(rows) == min(4, len(split_counts(tree))) and ids == sorted(ids) and len(set(ids)) == len(ids)
    again = Sa.sample_classes(tree.repartition(3), "train", 4).collect()
    assert [r.path for r in again] == [r.path for r in rows]


def test_sample_rows_exact(tree):
    n = sum(split_counts(tree).values())
    assert len(Sa.sample_rows(tree, "train", 3).collect()) == 3
    assert len({r.path for r in Sa.sample_rows(tree, "train", n + 10).collect()}) == n


def test_balanced_resample_quotas(tree):
    sizes = split_counts(tree)
    n, k = sum(sizes.values()), len(sizes)
    rows = Sa.balanced_resample(tree, "train").collect()
    per_class = Counter()
    for r in rows:
        per_class[r.class_id] += r.copies
        m = sizes[r.class_id]
        q = n // k + (1 if sorted(sizes).index(r.class_id) < n % k else 0)
        assert r.copies in (q // m, -(-q // m))
    for pos, c in enumerate(sorted(sizes)):
        assert per_class[c] == n // k + (1 if pos < n % k else 0)
    again = {(r.path, r.copies) for r in Sa.balanced_resample(tree.repartition(6), "train").collect()}
    assert again == {(r.path, r.copies) for r in rows}


def test_assign_batches_full_and_unique(tree):
    n = sum(split_counts(tree).values())
    rows = Sa.assign_batches(tree, "train", 16).collect()
    assert len(rows) == (n // 16) * 16 and len({r.path for r in rows}) == len(rows)
    assert Counter(r.batch for r in rows) == Counter({b: 16 for b in range(n // 16)})
    assert {r.pos for r in rows} <= set(range(16))
    again = {(r.path, r.batch, r.pos) for r in Sa.assign_batches(tree.coalesce(1), "train", 16).collect()}
    assert again == {(r.path, r.batch, r.pos) for r in rows}


def test_epoch_batches_balanced(tree):
    rows = Sa.epoch_batches(tree, epochs=2, batch_size=16).collect()
    assert {r.epoch for r in rows} == {0, 1}
    for e in (0, 1):
        ep = [r for r in rows if r.epoch == e]
        assert Counter((r.batch, r.pos) for r in ep).most_common(1)[0][1] == 1
        assert len(ep) % 16 == 0


def test_paths_without_label_folder_are_drawn_and_batched(spark):
    listing = spark.createDataFrame(
        [("tree/train/a.jpg", 1), ("tree/train/L/b.jpg", 1), ("tree/train/L/M/c.jpg", 1), ("tree/val/L/d.jpg", 1)],
        "path string, size_bytes long",
    )
    paths = I.tree_paths(listing)
    rows = {(r.path, r.label) for r in Sa.sample_rows(paths, "train", 10).collect()}
    assert rows == {("tree/train/a.jpg", ""), ("tree/train/L/b.jpg", "L"), ("tree/train/L/M/c.jpg", "L/M")}
    assert len(Sa.assign_batches(paths, "train", 2).collect()) == 2
