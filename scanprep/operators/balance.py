"""Class-balance reports over split tables.

All reports aggregate first, so only (split, label) counts are shuffled. The
dense split x label grid is built by pivoting those counts (the split names
are a handful of values) and unpivoting them back, so absent pairs appear with
a zero count without pairing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanprep.functions.paths import split_name
from scanprep.operators.joins import skew_safe_join
from scanprep.operators.ranking import broadcast_if_small
from scanprep.sources.tables import SPLIT_ROWS

STANDARD_SPLITS = ("train", "val", "test")


def with_split(split_rows: DataFrame) -> DataFrame:
    """Adds ``split``: the split file's name without '.csv'."""
    return split_rows.withColumn("split", split_name("split_file"))


def read_splits(split_rows: DataFrame) -> DataFrame:
    """Rows of the standard split files as one table; ``disease_en`` becomes ``label``."""
    return (
        split_rows.where(F.col("split_file").isin([f"{s}.csv" for s in STANDARD_SPLITS]))
        .select(
            split_name("split_file").alias("split"),
            "studyid",
            F.col("disease_en").alias("label"),
            "subdiscipline",
            "filename",
            "sop_class_uid",
            "modality",
            "laterality",
        )
    )


def split_label_counts(rows: DataFrame, split_col: str = "split", label_col: str = "label") -> DataFrame:
    """Dense (split, label, n) grid: every split present x every label present, zeros filled."""
    counts = rows.groupBy(split_col, label_col).agg(F.count(F.lit(1)).alias("n"))
    # Both sides hold one row per split or label, so their product is as small as the report.
    grid = counts.select(split_col).distinct().crossJoin(counts.select(label_col).distinct())
    found = counts.select(F.col(split_col).alias("_split"), F.col(label_col).alias("_label"), "n")
    same = F.col(split_col).eqNullSafe(F.col("_split")) & F.col(label_col).eqNullSafe(F.col("_label"))
    return grid.join(found, same, "left").select(split_col, label_col, F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def _with_shares(grid: DataFrame) -> DataFrame:
    w = Window.partitionBy("split")
    total = F.sum("n").over(w)
    return grid.withColumn("split_total", total.cast("long")).withColumn(
        "pct", F.when(F.col("split_total") > 0, F.lit(100.0) * F.col("n") / F.col("split_total")).otherwise(F.lit(0.0))
    )


def caption(n: str = "n", pct: str = "pct") -> F.Column:
    """'<n> (<pct rounded half-even to one decimal>%)', e.g. '29 (29.0%)'."""
    return F.format_string("%d (%.1f%%)", F.col(n), F.bround(F.col(pct), 1))


def split_balance_report(split_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count, share, short name, caption and train-count rank per (split, label)."""
    grid = _with_shares(split_label_counts(with_split(split_rows), "split", "disease_en").withColumnRenamed("disease_en", "label"))
    short = broadcast_if_small(aliases.select("label", "short_label"))
    rep = grid.join(short, "label", "left").withColumn("short_label", F.coalesce("short_label", "label"))
    has_train = F.max(F.when(F.col("split") == "train", 1).otherwise(0)).over(Window.partitionBy())
    train_n = F.max(F.when(F.col("split") == "train", F.col("n"))).over(Window.partitionBy("label"))
    rep = rep.withColumn("_has_train", has_train).withColumn("_train_n", train_n)
    # One row per label: the grid is class-sized, so a global order is cheap.
    labels = rep.select("label", "_train_n").distinct()
    ranks = labels.withColumn(
        "train_rank", F.row_number().over(Window.orderBy(F.desc("_train_n"), F.asc("label"))).cast("int")
    ).select("label", "train_rank")
    rep = rep.join(ranks, "label", "left").withColumn(
        "train_rank", F.when(F.col("_has_train") == 1, F.col("train_rank")).cast("int")
    )
    return rep.select(
        "split", "label", "short_label", "n", "split_total", "pct", caption().alias("caption"), "train_rank"
    )


def stacked_share(split_rows: DataFrame) -> DataFrame:
    """Start and midpoint of each label's band of its split's 100%, labels in code-point order."""
    grid = _with_shares(split_label_counts(with_split(split_rows), "split", "disease_en").withColumnRenamed("disease_en", "label"))
    w = Window.partitionBy("split").orderBy("label").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("pct").over(w), F.lit(0.0))
    return grid.select("split", "label", "pct", start.alias("start")).withColumn(
        "mid", F.col("start") + F.col("pct") / 2
    )


def class_counts_wide(split_rows: DataFrame) -> DataFrame:
    """Label x standard split count matrix with a total, zeros filled."""
    sp = split_name("split_file")
    return (
        split_rows.groupBy(F.col("disease_en").alias("label"))
        .agg(*[F.count_if(sp == s).alias(s) for s in STANDARD_SPLITS])
        .withColumn("total", sum((F.col(s) for s in STANDARD_SPLITS), F.lit(0)).cast("long"))
    )


def class_index(split_rows: DataFrame, label_col: str = "disease_en") -> DataFrame:
    """Zero-based class id of each distinct label in code-point order (class-sized window)."""
    labels = split_rows.where(F.col(label_col).isNotNull()).select(F.col(label_col).alias("label")).distinct()
    return labels.withColumn("class_id", (F.row_number().over(Window.orderBy("label")) - 1).cast("int"))


def split_row_counts(split_rows: DataFrame) -> DataFrame:
    """Rows per split name, repeats counted."""
    return with_split(split_rows).groupBy("split").agg(F.count(F.lit(1)).alias("n"))


def duplicate_file_rows(split_rows: DataFrame) -> DataFrame:
    """Every split row whose file name occurs in more than one row, with that count."""
    counts = split_rows.groupBy("filename").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return skew_safe_join(split_rows, counts, ["filename"], "inner").select(*SPLIT_ROWS.fieldNames(), "n")


def patient_split_leakage(split_rows: DataFrame) -> DataFrame:
    """Patients whose files fall in more than one split."""
    s = with_split(split_rows)
    per = s.groupBy("studyid").agg(
        F.sort_array(F.collect_set("split")).alias("splits"),
        F.count_distinct("filename").alias("files"),
        F.count_distinct(F.when(F.col("split") == "train", F.col("filename"))).alias("train_files"),
        F.count_distinct(F.when(F.col("split") == "test", F.col("filename"))).alias("test_files"),
    )
    return per.where(F.size("splits") > 1)
