"""Declared schemas and readers for the project's Parquet tables.

Every table is read with a fixed schema, so ids are never inferred as numbers
and a drifted file fails loudly instead of silently changing types. Readers
return lazy DataFrames; Catalyst prunes the columns a job does not use and
pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCAN_OBJECTS = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("patient_name", T.StringType()),
        T.StructField("modality", T.StringType()),
        T.StructField("sop_class_uid", T.StringType()),
        T.StructField("laterality", T.StringType()),
        T.StructField("photometric", T.StringType()),
        T.StructField("transfer_syntax_uid", T.StringType()),
        T.StructField("number_of_frames", T.IntegerType()),
        T.StructField("pixel_rows", T.IntegerType()),
        T.StructField("pixel_columns", T.IntegerType()),
        T.StructField("samples_per_pixel", T.IntegerType()),
        T.StructField("bits_allocated", T.IntegerType()),
        T.StructField("pixel_representation", T.IntegerType()),
        T.StructField("pixel_data", T.BinaryType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    ]
)

DICOM_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

LABEL_SHEET = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LABEL_ALIASES = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("short_label", T.StringType()),
        T.StructField("class_id", T.IntegerType()),
    ]
)

WORK_LIST = T.StructType(
    [
        T.StructField("row_index", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("sop_class_uid", T.StringType()),
        T.StructField("modality", T.StringType()),
        T.StructField("laterality", T.StringType()),
    ]
)

EXPORT_MANIFEST = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("modality", T.StringType()),
        T.StructField("sop_class_uid", T.StringType()),
        T.StructField("laterality", T.StringType()),
        T.StructField("patient_name", T.StringType()),
        T.StructField("has_pixel_array", T.BooleanType()),
        T.StructField("ndim", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("manifest_file", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

IMAGE_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)

SPLIT_ROWS = T.StructType(
    [
        T.StructField("studyid", T.StringType()),
        T.StructField("disease_en", T.StringType()),
        T.StructField("subdiscipline", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("sop_class_uid", T.StringType()),
        T.StructField("modality", T.StringType()),
        T.StructField("laterality", T.StringType()),
        T.StructField("split_file", T.StringType()),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("target", T.IntegerType()),
        T.StructField("logits", T.ArrayType(T.FloatType())),
    ]
)

LOSS_HISTORY = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "scan_objects": SCAN_OBJECTS,
    "label_sheet": LABEL_SHEET,
    "label_aliases": LABEL_ALIASES,
    "work_list": WORK_LIST,
    "export_manifest": EXPORT_MANIFEST,
    "rerun_manifest": EXPORT_MANIFEST,
    "dicom_files": DICOM_FILES,
    "image_listing": IMAGE_LISTING,
    "split_rows": SPLIT_ROWS,
    "model_scores": MODEL_SCORES,
    "loss_history": LOSS_HISTORY,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def scan_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scan_objects")


def label_sheet(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "label_sheet")


def label_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "label_aliases")


def work_list(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "work_list")


def export_manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_manifest")


def rerun_manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rerun_manifest")


def image_listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_listing")


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "split_rows")


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_scores")


def loss_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loss_history")


def dicom_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dicom_files")
