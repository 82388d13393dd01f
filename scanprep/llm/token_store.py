"""Token ids of a corpus as a store of directly addressable segments.

A store is a folder with two Parquet tables, so it can lie in any file system
that Spark reaches, and tasks that are lost or run twice leave no half-written
segment:

* ``segments``: one row per segment of whole documents, in ascending document
  order: ``part`` (range of documents), ``segment`` (place in the part),
  ``start`` (ids before it in its part), ``n_tokens``, the documents' ids and
  first places (``doc_ids``, ``doc_starts``, relative to the segment), and the
  levels of ``direct_codes``.
* ``parts``: one row per part with the number of ids in all parts before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanprep.llm import direct_codes
from scanprep.llm.encoding import encoder

SEGMENT_TOKENS = 250_000
_SEGMENTS = (
    "part int, segment int, start long, n_tokens long, doc_ids array<long>, doc_starts array<long>, "
    "levels array<struct<chunks: binary, goes_on: binary, ranks: binary>>"
)
_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("segment", pa.int32()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_starts", pa.list_(pa.int64())),
        ("levels", pa.list_(pa.struct([("chunks", pa.binary()), ("goes_on", pa.binary()), ("ranks", pa.binary())]))),
    ]
)


def _segments(tokenizer: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        segment, before, size, docs, starts, ids = 0, 0, 0, [], [], []

        def row():
            levels = direct_codes.encode(np.frombuffer(b"".join(ids), "<u4"))
            levels = [dict(zip(("chunks", "goes_on", "ranks"), level)) for level in levels]
            values = {"part": part, "segment": segment, "start": before, "n_tokens": size}
            return pa.RecordBatch.from_pylist(
                [values | {"doc_ids": docs, "doc_starts": starts, "levels": levels}], schema=_ARROW
            )

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = encode(text.as_py()) + end
                docs.append(doc)
                starts.append(size)
                ids.append(found)
                size += len(found) // 4
                if size >= SEGMENT_TOKENS:
                    yield row()
                    segment, before, size, docs, starts, ids = segment + 1, before + size, 0, [], [], []
        if docs:
            yield row()

    return write


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id") -> None:
    """Tokenize ``text`` of every row, append ``end_id`` to each, and write the ids in ascending ``key`` order.

    A null text counts as empty and yields the end id alone; rows without a
    key come first; rows that repeat a key follow one another, ordered by
    their text; other columns are ignored. An empty table gives an empty store.
    """
    spark = docs.sparkSession
    tie = F.xxhash64("text")
    ordered = docs.select(F.col(key).cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie, "text")
    ordered.mapInArrow(_segments(tokenizer, end_id), _SEGMENTS).write.parquet(f"{path}/segments")
    parts = spark.read.schema(_SEGMENTS).parquet(f"{path}/segments").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per part, a few bytes each: the running sum over them is small at any size of corpus.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts.select("part", F.coalesce(before, F.lit(0)).alias("before")).write.parquet(f"{path}/parts")


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store, ``start`` counting all ids of the corpus before each."""
    segments = spark.read.schema(_SEGMENTS).parquet(f"{path}/segments")
    parts = spark.read.schema("part int, before long").parquet(f"{path}/parts")
    return segments.join(parts, "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def token_at(spark: SparkSession, path: str, place: int) -> int:
    """The id at one place of the whole corpus; only its segment's row is read, and only its own chunks decoded."""
    inside = (F.col("start") <= place) & (F.col("start") + F.col("n_tokens") > place)
    row = read_segments(spark, path).where(inside).select("start", "levels").first()
    if row is None:
        raise IndexError(place)
    return direct_codes.DirectCodes(row["levels"])[place - row["start"]]


def _documents(with_ids: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = direct_codes.DirectCodes([tuple(level.values()) for level in row["levels"]])
                starts = np.array(row["doc_starts"] + [row["n_tokens"]], dtype=np.int64)
                ids, places = codes.slice(0, row["n_tokens"]).astype("<u4").tobytes(), (starts * 4).tolist()
                found = [ids[a:b] for a, b in zip(places, places[1:])]
                columns = {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(starts[:-1] + row["start"]),
                    "n_tokens": pa.array(np.diff(starts)),
                    "ids_crc32": pa.array([zlib.crc32(ids) for ids in found], pa.int64()),
                }
                yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(found)} if with_ids else {}))

    return read


def read_documents(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of a store: its id, first place, number of ids and their crc32, on request the ids too.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    segments = read_segments(spark, path).select("start", "n_tokens", "doc_ids", "doc_starts", "levels")
    return segments.mapInArrow(_documents(with_ids), schema)
