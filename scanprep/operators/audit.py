"""Data-quality checks and look-ups across the archive, work list, manifests and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanprep.functions import patients as P
from scanprep.functions import pixels as X
from scanprep.functions.labels import strip
from scanprep.functions.paths import basename, export_path, is_dicom, split_name
from scanprep.operators.joins import skew_safe_join
from scanprep.operators.split import check_ratios


def find_file(objects: DataFrame, work: DataFrame, manifest: DataFrame, splits: DataFrame, name: str) -> DataFrame:
    """Rows naming one file base name in each source (exact match), always four rows."""

    def count(df: DataFrame, source: str, cond) -> DataFrame:
        return df.where(cond).agg(F.count(F.lit(1)).alias("n")).select(F.lit(source).alias("source"), "n")

    parts = [
        count(objects, "scan_objects", basename("object_key") == F.lit(name)),
        count(work, "work_list", F.col("filename") == F.lit(name)),
        count(manifest, "export_manifest", F.col("filename") == F.lit(name)),
        count(splits, "split_rows", F.col("filename") == F.lit(name)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("found", F.col("n") > 0)


def route_and_split_counts(objects: DataFrame, splits: DataFrame) -> DataFrame:
    """Catalog rows per route ('none' outside the three) and split-table rows per split."""
    routes = (
        objects.where(is_dicom("object_key"))
        .groupBy(P.route("modality", "sop_class_uid", other="none").alias("grp"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("route").alias("source"), "grp", "n")
    )
    split_counts = (
        splits.groupBy(split_name("split_file").alias("grp"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("split").alias("source"), "grp", "n")
    )
    return routes.unionByName(split_counts)


def validate_inputs(
    objects: DataFrame,
    splits: DataFrame,
    losses: DataFrame,
    train_ratio: float = 0.7,
    val_ratio: float = 0.15,
    test_ratio: float = 0.15,
) -> DataFrame:
    """Every violation as a (rule, subject) row instead of failing on the first.

    Split ratios are argument errors and are rejected before any data is read.
    """
    check_ratios(train_ratio, val_ratio, test_ratio)
    vol = objects.where(is_dicom("object_key") & P.is_opt_volume("modality", "sop_class_uid"))
    bad_volume = (
        ~X.is_decodable()
        | F.coalesce(F.col("samples_per_pixel") != 1, F.lit(True))
        | F.coalesce(F.col("number_of_frames") == 1, F.lit(True))
    )
    volumes = vol.where(bad_volume).select(F.lit("volume_not_3d").alias("rule"), F.col("object_key").alias("subject"))
    missing_label = (
        splits.where(F.col("disease_en").isNull() | (strip("disease_en") == ""))
        .select(F.lit("label_missing").alias("rule"), F.col("filename").alias("subject"))
        .distinct()
    )
    series = losses.groupBy("run_id").agg(
        F.count_if(F.col("series") == "train").alias("nt"), F.count_if(F.col("series") == "val").alias("nv")
    )
    loss_missing = series.where((F.col("nt") == 0) | (F.col("nv") == 0)).select(
        F.lit("loss_series_missing").alias("rule"), F.col("run_id").cast("string").alias("subject")
    )
    return volumes.unionByName(missing_label).unionByName(loss_missing)


def resolve_work_list(work: DataFrame, objects: DataFrame) -> DataFrame:
    """Each work-list entry with the archive objects it names; 'missing' when none.

    Matches are found with the archive as the big side of a skew-safe join
    (the work list is broadcast when small, and a base name copied many
    times is salted), and entries naming nothing by an anti join against the
    archive's distinct base names.
    """
    objs = objects.select("object_key", basename("object_key").alias("filename"))
    entries = work.select("row_index", "filename")
    found = skew_safe_join(objs, entries, ["filename"], "inner", salt_cols=["object_key"]).select(
        "row_index", "filename", "object_key", F.lit("found").alias("status")
    )
    names = objs.select("filename").distinct()
    missing = skew_safe_join(entries, names, ["filename"], "left_anti").select(
        "row_index", "filename", F.lit(None).cast("string").alias("object_key"), F.lit("missing").alias("status")
    )
    return found.unionByName(missing)


def allow_list(objects: DataFrame, work: DataFrame) -> DataFrame:
    """DICOM objects whose base name is on the work list (a semi-join: no repeats)."""
    objs = objects.where(is_dicom("object_key")).select("object_key", basename("object_key").alias("filename"))
    names = work.select("filename").distinct()
    return skew_safe_join(objs, names, ["filename"], "left_semi", ["object_key"]).select("object_key", "filename")


def pending_exports(objects: DataFrame, listing: DataFrame) -> DataFrame:
    """DICOM objects whose exported image is not listed with a non-zero size."""
    done = listing.where(F.col("size_bytes") > 0).select(F.col("path").alias("output_path")).distinct()
    objs = objects.where(is_dicom("object_key")).select(
        "object_key", basename("object_key").alias("filename"), export_path("object_key").alias("output_path")
    )
    left = skew_safe_join(objs, done, ["output_path"], "left_anti", ["object_key"])
    return left.select("object_key", "filename", "output_path")
