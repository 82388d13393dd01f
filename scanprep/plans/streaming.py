"""Streaming jobs as ``(spark, root)`` runs: the listing table is the stream's source.

Each run gets a fresh checkpoint and output folder under the shared folder,
consumes everything listed (``availableNow``) and returns the resulting table.
Restarting a job on the same folders (``streaming.archive`` functions) picks
up only files listed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanprep.operators import catalog as C
from scanprep.operators import labels as L
from scanprep.session import run_dir
from scanprep.sources import tables
from scanprep.streaming import archive as S

LISTING = "scan_objects.parquet"


def listing_stream(spark: SparkSession, root: str) -> DataFrame:
    """The archive listing as a stream, whether the table is one file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{LISTING}")
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(path).isDirectory():
        return S.archive_stream(spark, f"{root}/{LISTING}")
    return S.archive_stream(spark, root, LISTING)


def streaming_catalog(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream-catalog")
    S.catalog_stream(listing_stream(spark, root), f"{base}/catalog", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/catalog").select(*C.CATALOG_COLUMNS)


def streaming_modality_counts(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream-counts")
    S.modality_counts_stream(spark, listing_stream(spark, root), f"{base}/counts", f"{base}/checkpoint")
    return S.read_modality_counts(spark, f"{base}/counts")


def streaming_labelled_files(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream-labelled")
    labels = L.parse_label_sheet(tables.label_sheet(spark, root))
    S.labelled_files_stream(
        spark,
        listing_stream(spark, root),
        labels,
        f"{base}/labelled",
        f"{base}/checkpoint",
    )
    return S.read_labelled_files(spark, f"{base}/labelled")


def incremental_export(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream-export")
    S.export_stream(
        spark, listing_stream(spark, root), tables.image_listing(spark, root), f"{base}/out", f"{base}/checkpoint"
    )
    return S.read_export_manifest(spark, f"{base}/out")


# DuckDB SQL stating the final table of the modality-count stream.
STREAMING_MODALITY_COUNTS_SQL = """
SELECT coalesce(modality, 'Unknown') AS modality, count(*) AS files, coalesce(sum(size_bytes), 0)::BIGINT AS bytes,
       max(last_modified) AS latest
FROM scan_objects WHERE lower(regexp_extract(object_key, '[^/]*$')) LIKE '%.dcm'
GROUP BY 1
"""
