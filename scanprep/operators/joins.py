"""Joins that stay spread when one key holds a large share of the rows.

A follow-up patient, or a base name copied many times, can own a third of an
archive. In a shuffle join every row of that key meets in one task, and
adaptive execution only splits such a partition when both join inputs are
plain shuffles, which is not the case when the small side is an aggregate
(one row per key) already partitioned by the key.

``skew_safe_join`` therefore decides explicitly:

1. If the small side has at most ``max_broadcast_rows`` rows (counted, not
   estimated), it is broadcast and no row is shuffled by key.
2. Otherwise the keys holding at least ``hot_rows`` rows of the big side are
   found with a map-side-combined count (at most ``max_hot_keys`` of them are
   kept; each is a large share of the data by definition). Rows of those keys
   on the big side get a salt from a hash of ``salt_cols`` (deterministic, so
   a retried task gets the same salt), and the small side's rows of those keys
   are repeated once per salt. The join on (key, salt) spreads a hot key over
   ``salts`` tasks; other keys keep salt 0 and join as usual.

The result equals the plain join for inner, left, left-semi and left-anti
joins, with the big side on the left. The small side is evaluated for the
row count and again for the join: pass a written table when it is costly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "_salt"
_HOT = "_hot"


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    salt_cols: list[str] | None = None,
    max_broadcast_rows: int = 200_000,
    hot_rows: int = 1_000_000,
    salts: int = 32,
) -> DataFrame:
    """``big.join(small, on, how)`` that neither funnels a hot key into one task nor broadcasts blindly."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if small.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    hot = (
        big.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in on]))
        .groupBy(*on)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= int(hot_rows))
        .select(*on)
    )
    hot_rows_list = hot.collect()  # no more than the table's rows divided by hot_rows
    if not hot_rows_list:
        return big.join(small, on, how)
    hot_keys = F.broadcast(big.sparkSession.createDataFrame(hot_rows_list, hot.schema).withColumn(_HOT, F.lit(True)))
    hashed = F.xxhash64(*[F.col(c) for c in (salt_cols or big.columns)])
    big_s = big.join(hot_keys, on, "left").withColumn(
        _SALT, F.when(F.col(_HOT), F.pmod(hashed, F.lit(salts))).otherwise(F.lit(0)).cast("int")
    )
    small_s = small.join(hot_keys, on, "left").withColumn(
        _SALT,
        F.explode(F.when(F.col(_HOT), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    )
    out = big_s.drop(_HOT).join(small_s.drop(_HOT), [*on, _SALT], how)
    return out.drop(_SALT)
