"""Scalable ranking and size-checked broadcasts.

``rank_within`` numbers the rows of each group 1..n in the order of a seeded
hash. A plain ``row_number`` over ``partitionBy(group)`` sends each whole group
to one task, and a dataset has few, large classes. Here the hash's leading hex
digits cut each group into order-preserving buckets: rows are numbered inside
(group, bucket) windows in parallel, and each bucket's offset comes from a
small table of bucket counts. The result equals the one-window rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanprep.functions.hashing import hash_bucket


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Materialise ``df`` and hint a broadcast when it has at most ``max_rows`` rows.

    The rows are pulled once (at most ``max_rows + 1``), so the size is proven
    rather than estimated; a larger table is returned unchanged and joined by
    shuffle, with adaptive execution still free to re-plan it.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    tie_col: str | None = None,
    digits: int = 3,
    rank_col: str = "rank",
    weight_col: str | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1-based position of each row in its group by ``order_col`` (a hex hash).

    ``tie_col`` breaks equal hashes. With ``weight_col`` the position is the
    running sum of the weights, the row's own included. Group columns must not
    be NULL.
    """
    order = [F.col(order_col)] + ([F.col(tie_col)] if tie_col else [])
    b = df.withColumn("_bucket", hash_bucket(F.col(order_col), digits))
    size = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    counts = b.groupBy(*group_cols, "_bucket").agg(size.alias("_nb"))
    # groups x 16^digits rows at most: small enough for one window per group.
    w_prev = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_bucket", F.coalesce(F.sum("_nb").over(w_prev), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    so_far = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = F.sum(weight_col).over(so_far) if weight_col else F.row_number().over(w_in)
    joined = b.join(offsets, [*group_cols, "_bucket"], "inner")
    return joined.withColumn(rank_col, within + F.col("_off")).drop("_bucket", "_off")


def largest_remainder(
    classes: DataFrame, label_col: str, weight_col: str, total: Column, quota_col: str
) -> DataFrame:
    """Share ``total`` over classes in proportion to ``weight_col`` by largest remainder.

    quota = floor(w * total / W), then one more for the ``total - sum(floor)``
    classes with the largest ``w * total mod W``, ties by label ascending.
    ``classes`` has one row per class (a small table), ``total`` is a column
    constant over it. Arithmetic is exact in decimal(38, 0).
    """
    every = Window.partitionBy()
    step = (
        classes.withColumn("_w", F.col(weight_col).cast("decimal(38,0)"))
        .withColumn("_tot", total.cast("decimal(38,0)"))
        .withColumn("_wsum", F.sum("_w").over(every))
        .withColumn("_prod", F.col("_w") * F.col("_tot"))
    )
    # Exact integer quotient and remainder (decimal division would round).
    step = step.withColumn("_base", F.when(F.col("_wsum") > 0, F.expr("_prod div _wsum")).otherwise(F.lit(0)).cast("long"))
    step = step.withColumn("_rem", F.when(F.col("_wsum") > 0, F.expr("_prod % _wsum")).otherwise(F.lit(0)))
    step = step.withColumn("_extra", F.col("_tot").cast("long") - F.sum("_base").over(every))
    order = Window.orderBy(F.desc("_rem"), F.asc(label_col))
    step = step.withColumn("_r", F.row_number().over(order))
    return step.withColumn(
        quota_col, (F.col("_base") + F.when(F.col("_r") <= F.col("_extra"), 1).otherwise(0)).cast("long")
    ).drop("_w", "_tot", "_wsum", "_prod", "_base", "_rem", "_r", "_extra")
