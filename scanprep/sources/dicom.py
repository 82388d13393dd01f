"""Headers of raw DICOM files as tables, from file contents or from the files themselves.

Only the start of a file goes to Python or over the network: 64 KB at first,
and more of those few files whose header is longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from scanprep.functions.dicom import FIRST_BYTES, read_header
from scanprep.operators.joins import skew_safe_join
from scanprep.session import materialize
from scanprep.sources.tables import SCAN_OBJECTS

LISTED = ["object_key", "size_bytes", "last_modified"]
HEADER = [f for f in SCAN_OBJECTS if f.name not in (*LISTED, "pixel_data")] + [
    T.StructField("pixels_at", T.LongType()),
    T.StructField("error", T.StringType()),
]


def _schema(first: list[T.StructField]) -> tuple[T.StructType, pa.Schema]:
    schema = T.StructType([*first, *HEADER])
    return schema, to_arrow_schema(schema)


def content_headers(files: DataFrame, first_bytes: int = FIRST_BYTES) -> DataFrame:
    """Headers of files given by ``path`` and ``content``: one row per row, with ``HEADER`` columns.

    ``size_bytes`` is the length of the content and ``pixels_at`` where the
    pixel data begins, NULL without any. Files that
    cannot be read, and those without content, have an ``error`` and no header:
    'not_dicom', 'truncated' or 'damaged'.
    """
    schema, arrow = _schema([T.StructField("path", T.StringType()), T.StructField("size_bytes", T.LongType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                start = start or b""

                def part(at: int, length: int, start=start) -> bytes:
                    if at + length > len(start):
                        raise BufferError
                    return start[at : at + length]

                try:
                    rows.append({"path": path, "size_bytes": size} | read_header(part, size or 0, first_bytes))
                except BufferError:  # the header goes on behind the bytes given
                    rows.append({"path": path, "error": "longer"})
            yield pa.RecordBatch.from_pylist(rows, arrow)

    def headers(rows: DataFrame, start: F.Column) -> DataFrame:
        return rows.select("path", F.octet_length("content").alias("size"), start).mapInArrow(read, schema)

    found = materialize(headers(files, F.substring("content", 1, first_bytes)), "headers")
    longer = found.where("error = 'longer'").select("path")
    if longer.isEmpty():
        return found
    rest = headers(skew_safe_join(files, longer, ["path"], "left_semi"), F.col("content"))
    return found.where("error IS DISTINCT FROM 'longer'").unionByName(rest)


def file_headers(keys: DataFrame, uri: str, first_bytes: int = FIRST_BYTES) -> DataFrame:
    """Headers of the files under ``uri`` that ``keys.object_key`` names; no other file is opened.

    Adds ``size_bytes`` and ``last_modified``; a name without a file has the
    error 'missing'. Each file is read from its start up to its pixel data.
    """
    first = [f for f in SCAN_OBJECTS if f.name in LISTED] + [T.StructField("bytes_read", T.LongType())]
    schema, arrow = _schema(first)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        fs, base = pafs.FileSystem.from_uri(uri.rstrip("/"))
        for batch in batches:
            rows = []
            for key in batch.column(0).to_pylist():
                info = fs.get_file_info(f"{base}/{key}")
                row = {"object_key": key, "size_bytes": info.size, "last_modified": info.mtime, "bytes_read": 0}
                if info.type != pafs.FileType.File:
                    rows.append(row | {"error": "missing"})
                    continue
                with fs.open_input_file(info.path) as file:

                    def part(at: int, length: int, file=file, row=row) -> bytes:
                        row["bytes_read"] += length
                        return file.read_at(length, at)

                    rows.append(row | read_header(part, info.size, first_bytes) | {"bytes_read": row["bytes_read"]})
            yield pa.RecordBatch.from_pylist(rows, arrow)

    return keys.select("object_key").repartition("object_key").mapInArrow(read, schema)
