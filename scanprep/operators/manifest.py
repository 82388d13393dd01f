"""Export manifests: consolidation, progress tallies and reconciliation with outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanprep.functions.paths import EXPORT_FOLDER, basename, export_path, strip_image_suffix
from scanprep.operators.joins import skew_safe_join

HEADER_COLUMNS = ["modality", "sop_class_uid", "laterality", "patient_name", "has_pixel_array", "ndim", "page"]


def _header_order() -> F.Column:
    """Ordering key of a row's header: latest ``written_at`` first, then manifest file name.

    NULL for rows without a modality, which ``min_by`` skips: a rerun's empty
    rows never replace metadata.
    """
    return F.when(
        F.col("modality").isNotNull(),
        F.struct((-F.unix_micros("written_at")).alias("t"), F.col("manifest_file").alias("f")),
    )


def consolidate_manifest(manifest: DataFrame) -> DataFrame:
    """One row per file name from raw manifest rows, keeping the header's ordering key ``_order``."""
    order = _header_order()
    return manifest.groupBy("filename").agg(
        F.bool_or(F.col("manifest_file") == "meta.csv").alias("exported"),
        F.min_by(F.struct(*HEADER_COLUMNS), order).alias("h"),
        F.min(order).alias("_order"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
        F.count(F.lit(1)).alias("rows"),
    ).select(
        "filename",
        "exported",
        *[F.col(f"h.{c}").alias(c) for c in HEADER_COLUMNS],
        "first_written",
        "last_written",
        "rows",
        "_order",
    )


def manifest_upsert(manifest: DataFrame) -> DataFrame:
    """One current row per file name from all manifest rows of all runs.

    Header values come from the latest row that has a modality (ties by
    manifest file name), so a rerun's empty rows never erase metadata. The
    aggregate combines map-side.
    """
    return consolidate_manifest(manifest).drop("_order")


def run_headers(manifest: DataFrame, new: bool) -> DataFrame:
    """A run's consolidated manifest as input of ``merge_run``; ``new`` marks the run that is merged into the others."""
    rows = consolidate_manifest(manifest).drop("rows", "_order")
    return rows.withColumns({"header_from": F.lit(None).cast("string"), "_new": F.lit(new)})


def merge_run(rows: DataFrame) -> DataFrame:
    """Stored rows and those of a new run -> one per file name; the new run's header wins when it has a modality.

    ``header_from`` tells which side gave the header when a run last named the
    file. The result can be stored and merged again; merging the same run a
    second time changes nothing.
    """
    order = F.when(F.col("modality").isNotNull(), F.when(F.col("_new"), 0).otherwise(1))
    merged = rows.groupBy("filename").agg(
        F.bool_or("exported").alias("exported"),
        F.min_by(F.struct(*HEADER_COLUMNS, "_new"), order).alias("h"),
        F.bool_or("_new").alias("_named"),
        F.max("header_from").alias("_before"),
        F.min("first_written").alias("first_written"),
        F.max("last_written").alias("last_written"),
    )
    side = F.when(F.col("h._new"), "new").when(F.col("_named"), "stored").otherwise(F.coalesce("_before", F.lit("stored")))
    return merged.select(
        "filename",
        "exported",
        *[F.col(f"h.{c}").alias(c) for c in HEADER_COLUMNS],
        F.when(F.col("h").isNotNull(), side).alias("header_from"),
        "first_written",
        "last_written",
        F.lit(False).alias("_new"),
    )


def reduce_manifest(rows: DataFrame) -> DataFrame:
    """Consolidated rows of several batches (a stored table plus new rows) -> one per file name.

    The header with the smallest ``_order`` wins, exactly as if all raw rows
    had been consolidated together; ``rows`` adds up.
    """
    return rows.groupBy("filename").agg(
        F.bool_or("exported").alias("exported"),
        F.min_by(F.struct(*HEADER_COLUMNS), F.col("_order")).alias("h"),
        F.min("_order").alias("_order"),
        F.min("first_written").alias("first_written"),
        F.max("last_written").alias("last_written"),
        F.sum("rows").alias("rows"),
    ).select(
        "filename",
        "exported",
        *[F.col(f"h.{c}").alias(c) for c in HEADER_COLUMNS],
        "first_written",
        "last_written",
        "rows",
        "_order",
    )


def export_tally(manifest: DataFrame) -> DataFrame:
    """Saved and not-saved rows per listing page with running totals.

    The running sum runs over the per-page table (one row per page), not over rows.
    """
    pages = (
        manifest.where(F.col("page").isNotNull())
        .groupBy("page")
        .agg(
            F.count_if(F.col("manifest_file") == "meta.csv").alias("saved"),
            F.count_if(F.col("manifest_file") == "others.csv").alias("not_saved"),
        )
    )
    w = Window.orderBy("page").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pages.select(
        "page",
        "saved",
        "not_saved",
        F.sum("saved").over(w).alias("cum_saved"),
        F.sum("not_saved").over(w).alias("cum_not_saved"),
    )


def group_sizes(manifest: DataFrame) -> DataFrame:
    """Rows of 'all.csv' per (modality, SOP class, pixel presence), NULL keys left out."""
    keys = ["modality", "sop_class_uid", "has_pixel_array"]
    return (
        manifest.where(F.col("manifest_file") == "all.csv")
        .where(F.col("modality").isNotNull() & F.col("sop_class_uid").isNotNull() & F.col("has_pixel_array").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def output_reconcile(listing: DataFrame, objects: DataFrame, manifest: DataFrame) -> DataFrame:
    """Listed exports without a source ('orphan'), half-written ('empty'), fine ('ok'),
    and recorded exports whose image is not listed ('lost')."""
    prefix = EXPORT_FOLDER + "/"
    exports = listing.where(F.col("path").startswith(prefix)).select(
        "path", strip_image_suffix(basename("path")).alias("filename"), "size_bytes"
    )
    names = objects.select(basename("object_key").alias("filename")).distinct()
    known = skew_safe_join(exports, names.withColumn("_src", F.lit(True)), ["filename"], "left", salt_cols=["path"])
    status = (
        F.when(F.col("_src").isNull(), F.lit("orphan"))
        .when(F.col("size_bytes") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    listed = known.select("path", "filename", status.alias("status"))
    recorded = (
        manifest.where(F.col("manifest_file") == "meta.csv")
        .select("filename")
        .distinct()
        .withColumn("path", export_path("filename"))
    )
    lost = recorded.join(listing.select("path"), "path", "left_anti").select(
        "path", "filename", F.lit("lost").alias("status")
    )
    return listed.unionByName(lost)
