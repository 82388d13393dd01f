"""Diagnosis sheet: parsing, quarantine and label reports.

Sheet order matters (a patient's earliest line wins later on), so the sheet's
own ``line_no`` is carried as ``label_ord`` instead of relying on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanprep.functions.labels import parse_line


def _parsed(sheet: DataFrame) -> DataFrame:
    return sheet.select("line_no", "line", parse_line("line").alias("p"))


def parse_label_sheet(sheet: DataFrame) -> DataFrame:
    """Parsed lines: ``label_ord, studyid, label, subdiscipline``; unparsed lines drop out."""
    return (
        _parsed(sheet)
        .where(F.col("p.reason").isNull())
        .select(
            F.col("line_no").alias("label_ord"),
            F.col("p.studyid").alias("studyid"),
            F.col("p.label").alias("label"),
            F.col("p.subdiscipline").alias("subdiscipline"),
        )
    )


def label_sheet_rejects(sheet: DataFrame) -> DataFrame:
    """Quarantined lines with their reason: 'too_few_fields' or 'no_coded_term'."""
    return (
        _parsed(sheet)
        .where(F.col("p.reason").isNotNull())
        .select("line_no", "line", F.col("p.reason").alias("reason"))
    )


def multi_label_patients(labels: DataFrame) -> DataFrame:
    """Study ids with more than one parsed row, labels in sheet order (repeats kept).

    Each id collects only its own label rows, a handful per patient.
    """
    grouped = labels.groupBy("studyid").agg(
        F.sort_array(F.collect_list(F.struct("label_ord", "label"))).alias("rows")
    )
    return grouped.where(F.size("rows") > 1).select(
        "studyid",
        F.transform("rows", lambda r: r["label"]).alias("labels"),
        F.size("rows").cast("long").alias("n"),
    )


def distinct_values(labels: DataFrame) -> DataFrame:
    """Each distinct label with its row count and distinct patients."""
    return labels.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("studyid").alias("patients")
    )


def head_rows(sheet: DataFrame, k: int = 0, n: int = 5, top_k_limit: int = 100_000, buckets: int = 4096) -> DataFrame:
    """Lines at zero-based positions k..k+n-1 in line_no order.

    A window near the top (k + n up to ``top_k_limit``) is a top-(k+n) sort.
    Deeper windows are found without one task holding k rows: lines are cut
    into ``buckets`` ranges of line_no, a small per-bucket count gives each
    range's first position, and only the ranges overlapping the window are
    numbered.
    """
    k, n = int(k), int(n)
    if k + n <= top_k_limit:
        top = sheet.orderBy("line_no").limit(k + n)
        # At most k + n rows reach this window.
        w = Window.orderBy("line_no")
        return (
            top.withColumn("pos", (F.row_number().over(w) - 1).cast("long"))
            .where(F.col("pos") >= k)
            .select("pos", "line_no", "line")
        )
    lo, hi = sheet.agg(F.min("line_no"), F.max("line_no")).first()
    if lo is None:
        return sheet.select(F.lit(0).cast("long").alias("pos"), "line_no", "line").limit(0)
    width = (hi - lo) // buckets + 1
    b = sheet.withColumn("_b", F.expr(f"(line_no - {int(lo)}) div {int(width)}"))
    counts = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket.
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    needed = offsets.where((F.col("_off") < k + n) & (F.col("_off") + F.col("_n") > k)).select("_b", "_off")
    # The ranges overlapping the window: at most ``buckets`` rows.
    rows = b.join(F.broadcast(needed), "_b")
    pos = F.col("_off") + F.row_number().over(Window.partitionBy("_b").orderBy("line_no")) - 1
    return (
        rows.withColumn("pos", pos.cast("long"))
        .where((F.col("pos") >= k) & (F.col("pos") < k + n))
        .select("pos", "line_no", "line")
    )
