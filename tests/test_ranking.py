"""Bucketed ranks equal a one-window row_number, skewed groups and hash ties included."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from scanprep.functions.hashing import seeded_hash
from scanprep.operators.ranking import broadcast_if_small, largest_remainder, rank_within

groups = st.lists(st.sampled_from(["hot", "hot", "hot", "hot", "a", "b", ""]), min_size=1, max_size=300)


@settings(max_examples=15, deadline=None)
@given(groups=groups, digits=st.integers(min_value=1, max_value=3), seed=st.integers(0, 1000))
def test_bucketed_rank_equals_plain_rank(spark, groups, digits, seed):
    rows = [(g, f"k{i % 97}-{i}") for i, g in enumerate(groups)]
    df = spark.createDataFrame(rows, "g string, key string").withColumn("h", seeded_hash(seed, F.col("key")))
    got = {r.key: r.rank for r in rank_within(df, ["g"], "h", tie_col="key", digits=digits).collect()}
    w = Window.partitionBy("g").orderBy("h", "key")
    want = {r.key: r.rank for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def test_equal_hashes_fall_back_to_the_tie_column(spark):
    df = spark.createDataFrame([("g", k, "same") for k in ["c", "a", "b"]], "g string, key string, h string")
    got = {r.key: r.rank for r in rank_within(df, ["g"], "h", tie_col="key").collect()}
    assert got == {"a": 1, "b": 2, "c": 3}


@settings(max_examples=15, deadline=None)
@given(sizes=st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=12), total=st.integers(0, 10**12))
def test_largest_remainder_shares_exactly(spark, sizes, total):
    classes = spark.createDataFrame([(f"c{i:02d}", n) for i, n in enumerate(sizes)], "label string, w long")
    rows = {r.label: r.q for r in largest_remainder(classes, "label", "w", F.lit(total), "q").collect()}
    w_sum = sum(sizes)
    if w_sum == 0:
        assert all(v == 0 for v in rows.values())
        return
    assert sum(rows.values()) == total
    for i, n in enumerate(sizes):
        exact = n * total / w_sum
        assert exact - 1 < rows[f"c{i:02d}"] < exact + 1


def test_broadcast_if_small_verifies_the_size(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert "ResolvedHint" in small.join(broadcast_if_small(small, 100), "id")._jdf.queryExecution().analyzed().toString()
    assert broadcast_if_small(big, 100) is big


keys = st.sampled_from(["hot", "hot", "hot", "a", "b", "c", None])


@settings(max_examples=10, deadline=None)
@given(
    big=st.lists(keys, min_size=0, max_size=120),
    small=st.lists(st.tuples(keys, st.integers(0, 3)), min_size=0, max_size=12),
    how=st.sampled_from(["inner", "left", "left_semi", "left_anti"]),
)
def test_salted_join_equals_plain_join(spark, big, small, how):
    from collections import Counter

    from scanprep.operators.joins import skew_safe_join

    b = spark.createDataFrame([(k, i) for i, k in enumerate(big)], "k string, i int")
    s = spark.createDataFrame(small, "k string, v int")
    forced = skew_safe_join(b, s, ["k"], how, salt_cols=["i"], max_broadcast_rows=-1, hot_rows=2, salts=4)
    plain = b.join(s, ["k"], how)
    cols = plain.columns
    assert Counter(map(tuple, forced.select(*cols).collect())) == Counter(map(tuple, plain.collect()))
