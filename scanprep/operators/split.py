"""Stratified train / validation / test split with exact, reproducible class sizes.

Sizing rule (the one scikit-learn's stratified splitter applies), after rare
labels are dropped, with N rows left and n_c rows in label c:

1. H = ceil((1 - train_ratio) * N) in double precision; train gets T = N - H.
2. Test gets S = ceil((1 - val_ratio / (val_ratio + test_ratio)) * H); val gets V = H - S.
3. T is shared among labels by largest remainder, giving t_c; V is shared the
   same way over the n_c - t_c rows left, giving v_c.
4. Within a label, rows ranked by the seeded hash of the file name take
   'train' up to t_c, 'val' for the next v_c, 'test' for the rest.

Only the per-label counts pass through a small, size-checked broadcast table;
rows are ranked by ``rank_within`` so one large label is spread over many
tasks. The row choice depends on the seed and file names only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanprep.functions.hashing import seeded_hash
from scanprep.operators.joins import skew_safe_join
from scanprep.operators.ranking import broadcast_if_small, largest_remainder, rank_within
from scanprep.session import materialize

SPLITS = ("train", "val", "test")


def check_ratios(train_ratio: float, val_ratio: float, test_ratio: float) -> None:
    """Reject ratios that are negative or do not sum to 1 within 1e-9."""
    ratios = (train_ratio, val_ratio, test_ratio)
    if any((not math.isfinite(r)) or r < 0 or r > 1 for r in ratios):
        raise ValueError(f"split ratios must lie in [0, 1], got {ratios}")
    if abs(sum(ratios) - 1.0) > 1e-9:
        raise ValueError(f"train, validation and test ratios must sum to 1, got {sum(ratios)!r}")
    if val_ratio + test_ratio <= 0 and train_ratio < 1:
        raise ValueError("validation and test ratios cannot both be 0")


def min_support(df: DataFrame, label_col: str, min_samples: int) -> DataFrame:
    """Label counts of labels with at least ``min_samples`` rows; NULL labels drop out."""
    return (
        df.where(F.col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(F.count(F.lit(1)).alias("n_c"))
        .where(F.col("n_c") >= int(min_samples))
    )


def split_quotas(
    df: DataFrame,
    label_col: str = "label",
    train_ratio: float = 0.7,
    val_ratio: float = 0.15,
    test_ratio: float = 0.15,
    min_samples: int = 30,
) -> DataFrame:
    """One row per kept label: ``n_c, t_c, v_c, s_c`` and the split totals ``T, V, S``."""
    check_ratios(train_ratio, val_ratio, test_ratio)
    counts = min_support(df, label_col, min_samples)
    every = Window.partitionBy()
    holdout = 1.0 - train_ratio  # Python double: 1 - 0.7 == 0.30000000000000004
    test_share = 1.0 - (val_ratio / (val_ratio + test_ratio)) if (val_ratio + test_ratio) > 0 else 0.0
    q = (
        counts.withColumn("N", F.sum("n_c").over(every))
        .withColumn("H", F.ceil(F.lit(holdout) * F.col("N").cast("double")).cast("long"))
        .withColumn("T", F.col("N") - F.col("H"))
        .withColumn("S", F.ceil(F.lit(test_share) * F.col("H").cast("double")).cast("long"))
        .withColumn("V", F.col("H") - F.col("S"))
    )
    q = largest_remainder(q, label_col, "n_c", F.col("T"), "t_c")
    q = q.withColumn("m_c", F.col("n_c") - F.col("t_c"))
    q = largest_remainder(q, label_col, "m_c", F.col("V"), "v_c")
    return q.select(
        label_col,
        "n_c",
        "t_c",
        "v_c",
        (F.col("n_c") - F.col("t_c") - F.col("v_c")).alias("s_c"),
        "N",
        "T",
        "V",
        "S",
    )


def stratified_split(
    df: DataFrame,
    label_col: str = "label",
    key_col: str = "filename",
    train_ratio: float = 0.7,
    val_ratio: float = 0.15,
    test_ratio: float = 0.15,
    min_samples: int = 30,
    seed: int = 42,
) -> DataFrame:
    """Rows of kept labels with a ``split`` column; exactly t_c / v_c / rest per label."""
    quotas = split_quotas(df, label_col, train_ratio, val_ratio, test_ratio, min_samples)
    # One row per label: checked small, so every task gets it by broadcast.
    q = broadcast_if_small(quotas.select(label_col, "t_c", "v_c"))
    kept = df.join(q, label_col, "inner").withColumn("_h", seeded_hash(seed, F.col(key_col)))
    ranked = rank_within(kept, [label_col], "_h", tie_col=key_col, rank_col="_rank")
    split = (
        F.when(F.col("_rank") <= F.col("t_c"), F.lit("train"))
        .when(F.col("_rank") <= F.col("t_c") + F.col("v_c"), F.lit("val"))
        .otherwise(F.lit("test"))
    )
    return ranked.withColumn("split", split).drop("t_c", "v_c", "_h", "_rank")


def split_by_group(
    df: DataFrame,
    group_col: str = "studyid",
    label_col: str = "label",
    key_col: str = "filename",
    train_ratio: float = 0.7,
    val_ratio: float = 0.15,
    test_ratio: float = 0.15,
    min_samples: int = 30,
    seed: int = 42,
) -> DataFrame:
    """Rows of kept labels with a ``split`` column that is the same for all rows of a group.

    Within a label, groups line up by seeded hash, each as long as its number
    of rows, and fall in the split that holds their middle. So a split misses
    its share of a label by at most the label's largest group. A group with
    several labels counts under the first of them in code-point order.
    """
    check_ratios(train_ratio, val_ratio, test_ratio)
    kept = df.join(broadcast_if_small(min_support(df, label_col, min_samples).select(label_col)), label_col, "left_semi")
    groups = kept.groupBy(group_col).agg(F.min(label_col).alias("_label"), F.count(F.lit(1)).alias("_rows"))
    groups = groups.withColumn("_h", seeded_hash(seed, F.col(group_col)))
    totals = groups.groupBy("_label").agg(F.sum("_rows").alias("_total"))
    lined = rank_within(groups, ["_label"], "_h", group_col, rank_col="_end", weight_col="_rows")
    middle = (F.col("_end") - F.col("_rows") / 2) / F.col("_total")
    split = F.when(middle < train_ratio, "train").when(middle < train_ratio + val_ratio, "val").otherwise("test")
    chosen = lined.join(broadcast_if_small(totals), "_label").select(group_col, split.alias("split"))
    return skew_safe_join(kept, chosen, [group_col], "inner", [key_col])


def extend_split(
    files: DataFrame, splits: DataFrame, train_ratio: float = 0.7, val_ratio: float = 0.15, test_ratio: float = 0.15, seed: int = 42
) -> DataFrame:
    """New ``files`` with a ``split`` column; patients that ``splits`` knows stay where they are.

    ``splits`` has ``studyid`` and ``split``. A patient in several splits counts
    under the first of train, val and test. Other patients line up by seeded
    hash, and each takes the split that holds their middle.
    """
    check_ratios(train_ratio, val_ratio, test_ratio)
    place = F.array_position(F.array(*map(F.lit, SPLITS)), F.col("split"))
    known = splits.where(place > 0).groupBy("studyid").agg(F.min_by("split", place).alias("_known"))
    patients = materialize(skew_safe_join(files.select("studyid").distinct(), known, ["studyid"], "left"), "patients")
    new = patients.where("_known IS NULL").select("studyid", F.lit(0).alias("_all"), seeded_hash(seed, "studyid").alias("_h"))
    middle = (F.col("rank") - 0.5) / new.count()
    split = F.when(middle < train_ratio, "train").when(middle < train_ratio + val_ratio, "val").otherwise("test")
    chosen = rank_within(new, ["_all"], "_h", "studyid").select("studyid", split.alias("split"))
    chosen = chosen.unionByName(patients.where("_known IS NOT NULL").select("studyid", F.col("_known").alias("split")))
    return skew_safe_join(files, chosen, ["studyid"], "inner", ["filename"])


def split_distribution(quotas: DataFrame, label_col: str = "label") -> DataFrame:
    """Files per (split, label) and their share of the split, from the quota table.

    The split rule fixes every label's count in every split, so the report
    needs no pass over the rows themselves.
    """
    rows = quotas.select(
        label_col,
        F.explode(
            F.array(
                F.struct(F.lit("train").alias("split"), F.col("t_c").alias("n"), F.col("T").alias("tot")),
                F.struct(F.lit("val").alias("split"), F.col("v_c").alias("n"), F.col("V").alias("tot")),
                F.struct(F.lit("test").alias("split"), F.col("s_c").alias("n"), F.col("S").alias("tot")),
            )
        ).alias("r"),
    )
    pct = F.when(F.col("r.tot") > 0, F.lit(100.0) * F.col("r.n") / F.col("r.tot")).otherwise(F.lit(0.0))
    return rows.select(
        F.col("r.split").alias("split"),
        F.col(label_col).alias("label"),
        F.col("r.n").cast("long").alias("n"),
        pct.alias("pct"),
    )
