"""File sources and sinks: archive listings, CSV tables, label-sheet text and image folders.

Listings use the ``binaryFile`` source but select only path, size and time, so
file contents are never read (Spark prunes the ``content`` column). Object
stores work through Hadoop file systems (``s3a://`` and the like) configured
on the session; nothing here handles credentials.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from scanprep.functions.paths import split_name
from scanprep.operators.ranking import broadcast_if_small
from scanprep.session import materialize
from scanprep.sources.tables import SPLIT_ROWS, WORK_LIST


def _relative(path: F.Column, uri: str) -> F.Column:
    """A listed path relative to ``uri`` (scheme and leading folders removed)."""
    base = uri.rstrip("/") + "/"
    return F.regexp_replace(path, r"^.*?" + _escape(base.split("://")[-1].lstrip("/")), "")


def list_objects(spark: SparkSession, uri: str, recursive: bool = True, glob: str | None = None) -> DataFrame:
    """Objects under ``uri``: ``object_key`` (relative to ``uri``), ``size_bytes``, ``last_modified``.

    Not recursive lists one folder only. Spark's file listing skips names
    starting with '_' or '.' and empty files; audit against a work list when
    those matter.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(bool(recursive)).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(uri)
    return df.select(
        _relative(F.col("path"), uri).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    )


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """Every file at any depth under ``uri``: ``path`` relative to it, ``size_bytes`` and ``last_modified``.

    Names are those on disk, unescaped; empty files and names that start with
    '.' or '_', which Spark's own listing skips, count too. Folders of one
    depth are listed in parallel, then those of the next.
    """

    def children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        fs, base = pafs.FileSystem.from_uri(uri)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = fs.get_file_info(pafs.FileSelector(f"{base}/{folder}".rstrip("/")))
                rows = [(f"{folder}/{i.base_name}".lstrip("/"), i.size, i.mtime, i.type == pafs.FileType.Directory) for i in found]
                columns = zip(*rows) if rows else ([],) * 4
                types = (pa.string(), pa.int64(), pa.timestamp("us", "UTC"), pa.bool_())
                names = ["path", "size_bytes", "last_modified", "folder"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = "path string, size_bytes long, last_modified timestamp, folder boolean"
    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while not levels or not folders.isEmpty():
        spread = folders.repartition(F.col("path"))
        levels.append(materialize(spread.mapInArrow(children, schema), "folder-level"))
        folders = levels[-1].where("folder").select("path")
    return reduce(DataFrame.unionAll, levels).where(~F.col("folder")).drop("folder")


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV table with a header row, read with a declared schema (no inference).

    An unquoted empty cell reads as NULL and a quoted one ("") as ''; no
    other text stands for NULL.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .csv(path)
    )


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header (one folder of part files).

    Values are written verbatim (surrounding blanks kept); '' is written
    quoted and NULL as an empty cell.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_split_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All ``*.csv`` split tables of a folder as one table; ``split_file`` is each row's file name."""
    schema = T.StructType([f for f in SPLIT_ROWS.fields if f.name != "split_file"])
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("pathGlobFilter", "*.csv")
        .csv(folder)
    )
    return df.withColumn("split_file", F.col("_metadata.file_name")).withColumn("split", split_name("split_file"))


def write_split_tables(split: DataFrame, folder: str) -> None:
    """One folder per split (``split=<name>``), the table form of train/val/test files."""
    split.write.mode("overwrite").partitionBy("split").parquet(folder)


def read_work_list(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_table(spark, path, WORK_LIST)


def read_label_lines(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """A label sheet exported as text, one record per line, as ``line_no, line``.

    With ``header`` the first line names the columns and is left out; the
    records keep their positions, from 1 on.

    ``line_no`` is the zero-based position in file-name order, then line
    order. Spark may pack file blocks into partitions in any order, but ids
    from ``monotonically_increasing_id`` are consecutive inside a block, so
    each line's position is its block's offset (from a small per-block
    table) plus its distance from the block's first id.
    """
    df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_f"),
        F.col("_metadata.file_block_start").alias("_b"),
        F.monotonically_increasing_id().alias("_m"),
        F.col("value").alias("line"),
    )
    blocks = df.groupBy("_f", "_b").agg(F.min("_m").alias("_m0"), F.count(F.lit(1)).alias("_n"))
    # One row per file block.
    before = Window.orderBy("_f", "_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_f", "_b", "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    lines = df.join(broadcast_if_small(offsets), ["_f", "_b"]).select(
        (F.col("_off") + F.col("_m") - F.col("_m0")).alias("line_no"), "line"
    )
    return lines.where("line_no > 0") if header else lines


def list_image_tree(spark: SparkSession, uri: str) -> DataFrame:
    """An output folder's images as an image listing (``path`` relative to ``uri``)."""
    return list_objects(spark, uri, recursive=True).select(
        F.col("object_key").alias("path"), "size_bytes", "last_modified"
    )


@pandas_udf(T.BinaryType())
def _bgr_to_rgb(data: pd.Series, channels: pd.Series) -> pd.Series:
    out = []
    for buf, c in zip(data, channels):
        px = np.frombuffer(buf, dtype=np.uint8).reshape(-1, int(c))
        if c == 1:
            rgb = np.repeat(px, 3, axis=1)
        else:
            rgb = px[:, [2, 1, 0]]
        out.append(np.ascontiguousarray(rgb).tobytes())
    return pd.Series(out, dtype=object)


def read_images(spark: SparkSession, uri: str, glob: str = "*.jpg") -> DataFrame:
    """Decoded images under ``uri``: ``path`` (relative), ``pixel_rows``, ``pixel_columns``, RGB ``image``.

    Uses Spark's image source, which decodes on the executors and gives BGR
    bytes with a URL-encoded origin; both are turned into this package's
    conventions (row-major RGB, plain relative path). Undecodable files are
    dropped.
    """
    df = (
        spark.read.format("image")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("dropInvalid", "true")
        .load(uri)
    )
    return df.select(
        _relative(F.url_decode(F.col("image.origin")), uri).alias("path"),
        F.col("image.height").alias("pixel_rows"),
        F.col("image.width").alias("pixel_columns"),
        _bgr_to_rgb(F.col("image.data"), F.col("image.nChannels")).alias("image"),
    )
