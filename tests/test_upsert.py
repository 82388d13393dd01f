"""Merging into a stored table: readers see it before or after a merge, never in between."""

import pytest
from pyspark.sql import functions as F

from scanprep.operators import upsert as U


def latest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def table(spark, pairs):
    return spark.createDataFrame(pairs, "k string, v int")


def content(df):
    return {r.k: r.v for r in df.collect()}


def test_merge_that_stops_midway_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "t")
    assert U.read_table(spark, path) is None
    first = {f"k{i}": i for i in range(50)}
    U.upsert(spark, path, table(spark, [*first.items()]), "k", latest, buckets=4)
    reader = U.read_table(spark, path)

    def fails_late(rows):
        # Some buckets are written before the row that ends the job.
        return latest(rows).withColumn("v", F.when(F.col("k") == "k7", F.raise_error("stopped")).otherwise(F.col("v")).cast("int"))

    updates = table(spark, [(k, 100) for k in first])
    with pytest.raises(Exception, match="stopped"):
        U.upsert(spark, path, updates, "k", fails_late)
    assert content(U.read_table(spark, path)) == first and U.versions(spark, path) == [1]
    U.upsert(spark, path, updates, "k", latest)
    assert content(U.read_table(spark, path)) == dict.fromkeys(first, 100)
    # A reader that began before the merge keeps its rows; so does the earlier version.
    assert content(reader) == content(U.read_table(spark, path, version=1)) == first


def test_second_of_two_merges_at_once_fails(spark, tmp_path):
    path = str(tmp_path / "t")
    U.upsert(spark, path, table(spark, [("a", 1)]), "k", latest)

    def while_another_merges(rows):
        U.upsert(spark, path, table(spark, [("b", 2)]), "k", latest)
        return latest(rows)

    with pytest.raises(Exception, match="exist"):
        U.upsert(spark, path, table(spark, [("a", 3)]), "k", while_another_merges)
    assert content(U.read_table(spark, path)) == {"a": 1, "b": 2}


def test_untouched_buckets_and_empty_tables(spark, tmp_path):
    path = str(tmp_path / "t")
    U.upsert(spark, path, table(spark, []), "k", latest, buckets=4)
    assert content(U.read_table(spark, path)) == {} and U.read_table(spark, path).columns == ["k", "v"]
    U.upsert(spark, path, table(spark, [(f"k{i}", i) for i in range(50)]), "k", latest)
    before = set(U.read_table(spark, path).inputFiles())
    U.upsert(spark, path, table(spark, [("k3", 300), (None, 1)]), "k", latest)
    after = set(U.read_table(spark, path).inputFiles())
    assert len(before & after) >= 2 and content(U.read_table(spark, path))["k3"] == 300
    U.upsert(spark, path, table(spark, []), "k", latest)
    assert set(U.read_table(spark, path).inputFiles()) == after
