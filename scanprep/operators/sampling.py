"""Seeded sampling, class balancing and batching over image tables.

Every draw orders rows by ``seeded_hash(seed, key)``: the same seed and input
give the same rows on any partitioning, retry or rerun, and a new seed gives
an independent draw. Per-class top-i draws use ``row_number() <= i``, which
Spark turns into a per-partition group limit before the shuffle; whole-class
or whole-split positions use the bucketed ``rank_within``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanprep.functions.hashing import seeded_hash
from scanprep.operators.ranking import broadcast_if_small, rank_within


def _split(images: DataFrame, split: str) -> DataFrame:
    return images.where(F.col("split") == F.lit(split))


def sample_per_class(
    images: DataFrame,
    split: str = "train",
    i: int = 1,
    start: int | None = None,
    end: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Exactly ``i`` distinct images of every class in range that has at least ``i``."""
    s = _split(images, split)
    if start is not None:
        s = s.where(F.col("class_id") >= int(start))
    if end is not None:
        s = s.where(F.col("class_id") <= int(end))
    big = s.groupBy("class_id").agg(F.count(F.lit(1)).alias("_m")).where(F.col("_m") >= int(i)).select("class_id")
    s = s.join(broadcast_if_small(big), "class_id", "left_semi").withColumn("_h", seeded_hash(seed, F.col("path")))
    w = Window.partitionBy("class_id").orderBy("_h", "path")
    return s.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= int(i)).select("class_id", "label", "path")


def sample_classes(images: DataFrame, split: str = "train", max_classes: int = 10, seed: int = 42) -> DataFrame:
    """Up to ``max_classes`` seeded classes of a split, one seeded image each, by class id."""
    s = _split(images, split)
    classes = s.select("class_id", "label").distinct()
    chosen = classes.orderBy(seeded_hash(seed, F.col("label")), "label").limit(int(max_classes))
    picks = (
        # At most max_classes rows.
        s.join(F.broadcast(chosen.select("class_id")), "class_id", "left_semi")
        .withColumn("_h", seeded_hash(seed, F.col("path")))
        .groupBy("class_id", "label")
        .agg(F.min(F.struct("_h", "path")).alias("_p"))
    )
    return picks.select("class_id", "label", F.col("_p.path").alias("path")).orderBy("class_id")


def sample_rows(images: DataFrame, split: str = "train", i: int = 3, seed: int = 42) -> DataFrame:
    """``min(i, n)`` distinct seeded images of a split (a per-partition top-i, then a merge)."""
    s = _split(images, split)
    return s.orderBy(seeded_hash(seed, F.col("path")), "path").limit(int(i)).select("path", "label")


def _balanced_copies(s: DataFrame, seed: Column, group: list[str]) -> DataFrame:
    """Copies per image (``path``, ``class_id``) so every class of a group gets an equal share.

    Per group (e.g. an epoch): N images in K classes; class c gets
    q = floor(N/K) draws, plus one for the first N mod K classes by class id;
    each of its m images gets floor(q/m) copies and the q mod m images first
    in seeded order one more.
    """
    per_class = s.groupBy(*group, "class_id").agg(F.count(F.lit(1)).alias("m"))
    in_group = Window.partitionBy(*group)
    # One row per (group, class): a class-sized table.
    quotas = (
        per_class.withColumn("_n", F.sum("m").over(in_group))
        .withColumn("_k", F.count(F.lit(1)).over(in_group))
        .withColumn("_i", F.row_number().over(Window.partitionBy(*group).orderBy("class_id")) - 1)
        .withColumn(
            "q",
            (F.floor(F.col("_n") / F.col("_k")) + F.when(F.col("_i") < F.col("_n") % F.col("_k"), 1).otherwise(0)).cast(
                "long"
            ),
        )
        .select(*group, "class_id", "m", "q")
    )
    keyed = s.join(broadcast_if_small(quotas), [*group, "class_id"], "inner").withColumn(
        "_h", seeded_hash(seed, F.col("path"))
    )
    ranked = rank_within(keyed, [*group, "class_id"], "_h", tie_col="path", rank_col="_r")
    copies = F.floor(F.col("q") / F.col("m")) + F.when(F.col("_r") <= F.col("q") % F.col("m"), 1).otherwise(0)
    return ranked.select(*group, "path", "class_id", copies.cast("int").alias("copies")).where(F.col("copies") > 0)


def balanced_resample(images: DataFrame, split: str = "train", seed: int = 42) -> DataFrame:
    """Copies per image so each of K classes gets floor(N/K) draws, the first N mod K one more.

    Within a class of m images, each gets floor(q/m) copies and the q mod m
    images first in seeded order one more; images with no copy are left out.
    """
    return _balanced_copies(_split(images, split).select("path", "class_id"), F.lit(seed), [])


def assign_batches(images: DataFrame, split: str = "train", batch_size: int = 16, seed: int = 42) -> DataFrame:
    """Seeded order cut into full batches of ``batch_size``; the last partial batch is dropped."""
    s = _split(images, split).select("path").withColumn("_g", F.lit(0))
    sizes = s.groupBy("_g").agg(F.count(F.lit(1)).alias("_size"))
    keyed = s.withColumn("_h", seeded_hash(seed, F.col("path")))
    positioned = rank_within(keyed, ["_g"], "_h", tie_col="path", rank_col="_r")
    return _cut(positioned, sizes, ["_g"], batch_size).select("path", "batch", "pos")


def _cut(ranked: DataFrame, sizes: DataFrame, group: list[str], batch_size: int) -> DataFrame:
    """Batch number and position in batch from the 1-based rank ``_r`` within each group.

    Rows past the group's last full batch are dropped. ``sizes`` holds each
    group's row count (``_size``), one row per group, known before ranking.
    """
    pos = F.col("_r") - 1
    full = F.floor(F.col("_size") / int(batch_size)) * int(batch_size)
    return (
        ranked.join(broadcast_if_small(sizes), group, "inner")
        .where(pos < full)
        .withColumn("batch", F.floor(pos / int(batch_size)).cast("long"))
        .withColumn("pos", (pos % int(batch_size)).cast("int"))
    )


def epoch_batches(images: DataFrame, epochs: int = 3, batch_size: int = 16, seed: int = 42, split: str = "train") -> DataFrame:
    """Class-balanced draws of each epoch (seed + epoch), shuffled and cut into full batches.

    All epochs are one plan: every image is repeated once per epoch, and the
    epoch is a grouping column of the balancing, the ranking and the cut.
    """
    s = _split(images, split).select("path", "class_id")
    s = s.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(int(epochs) - 1))))
    epoch_seed = F.lit(int(seed)) + F.col("epoch")
    copies = _balanced_copies(s, epoch_seed, ["epoch"])
    draws = copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    keyed = draws.withColumn("_h", seeded_hash(epoch_seed, F.col("path"), F.col("copy"))).withColumn(
        "_key", F.concat_ws("#", "path", F.col("copy").cast("string"))
    )
    ranked = rank_within(keyed, ["epoch"], "_h", tie_col="_key", rank_col="_r")
    # Quotas add up to the split's image count, so every epoch has that many draws.
    sizes = s.groupBy("epoch").agg(F.count(F.lit(1)).alias("_size"))
    return _cut(ranked, sizes, ["epoch"], batch_size).select(
        F.col("epoch").cast("int").alias("epoch"), "batch", "pos", "path", "class_id"
    )
