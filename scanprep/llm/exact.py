"""Exact duplicates by composable polynomial fingerprints.

A chunk's fingerprint is a polynomial in its bytes modulo a prime; those of
two neighbouring stretches combine into that of the whole by shifting the first
by the length of the second, so huge texts are fingerprinted chunk by chunk in
any order. Texts with equal fingerprints are then compared chunk by chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.session import materialize

CHUNK_BYTES = 1 << 16
# Two primes below 2**31: a byte times a power stays below 2**39, so a chunk's sum fits 64 bits.
PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)


def _powers(base: int, prime: int) -> np.ndarray:
    """base**(CHUNK_BYTES-1) ... base**0 modulo ``prime``."""
    out = np.ones(1, np.uint64)
    while len(out) < CHUNK_BYTES:
        out = np.concatenate([out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime), out])
    return out


POWERS = [_powers(b, p) for b, p in zip(BASES, PRIMES)]


def chunk_fingerprint(chunk: np.ndarray) -> tuple[int, ...]:
    """Of at most CHUNK_BYTES bytes; each byte counts one more than its value, so leading zeros matter."""
    values = chunk.astype(np.uint64) + np.uint64(1)
    return tuple(int(values @ w[len(w) - len(values) :]) % p for w, p in zip(POWERS, PRIMES))


def combine(first: tuple[int, ...], second: tuple[int, ...], second_length: int) -> tuple[int, ...]:
    """The fingerprint of two stretches joined, from theirs and the length of the second."""
    return tuple((a * pow(b, second_length, p) + c) % p for a, c, b, p in zip(first, second, BASES, PRIMES))


def fingerprint(data: bytes) -> int:
    """Of whole data, as one signed 64-bit integer."""
    found, values = (0, 0), np.frombuffer(data, np.uint8)
    for at in range(0, len(values), CHUNK_BYTES):
        chunk = values[at : at + CHUNK_BYTES]
        found = combine(found, chunk_fingerprint(chunk), len(chunk)) if at else chunk_fingerprint(chunk)
    return found[0] << 31 | found[1]


def normalised(text: Column) -> Column:
    """Each run of ASCII blanks as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(batch.num_columns - 1).cast(pa.binary())
        found = [fingerprint(t.as_py()) for t in texts]
        lengths = [len(t.as_buffer()) if t.is_valid else 0 for t in texts]
        columns = [*batch.columns[:-1], pa.array(found, pa.int64()), pa.array(lengths, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "fingerprint", "n_bytes"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch.column(0).cast(pa.binary()):
            data = text.as_py()
            found, places = fingerprint(data), range(0, max(1, len(data)), CHUNK_BYTES)
            yield pa.RecordBatch.from_pydict(
                {
                    "fingerprint": pa.array([found] * len(places), pa.int64()),
                    "n_bytes": pa.array([len(data)] * len(places), pa.int64()),
                    "chunk": pa.array(range(len(places)), pa.int64()),
                    "bytes": pa.array([data[at : at + CHUNK_BYTES] for at in places], pa.binary()),
                }
            )


def differing(texts: DataFrame) -> DataFrame:
    """(fingerprint, n_bytes) shared by different texts of the column ``text``.

    Of the chunks at one place, the smallest and the largest are kept, and they
    differ exactly when the texts do; map-side combining leaves two chunks a
    task, so a text with any number of copies is compared in parallel.
    """
    chunks = texts.select("text").mapInArrow(_chunks, "fingerprint long, n_bytes long, chunk long, bytes binary")
    ends = chunks.groupBy("fingerprint", "n_bytes", "chunk").agg(F.min("bytes").alias("a"), F.max("bytes").alias("b"))
    return ends.where("a != b").select("fingerprint", "n_bytes").distinct()


def exact_groups(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs`` telling which of the rows with the same text stays.

    Texts are the same when identical after replacing each run of ASCII blanks
    by one space; null counts as empty. The row with the smallest ``key`` stays
    (null keys come first); of rows that repeat a key and text, one stays.
    Returns ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    text = normalised(F.col("text"))
    rows = docs.select(F.col(key), F.monotonically_increasing_id().alias("row"), text.alias("text"))
    rows = rows.select(key, "row", F.unhex(F.sha2("text", 256)).alias("sha"), "text")
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, row long, sha binary, fingerprint long, n_bytes long"
    prints = materialize(rows.mapInArrow(_prints, schema), "fingerprints")

    same = ["fingerprint", "n_bytes", "other"]
    prints = prints.withColumn("other", F.lit(None).cast("binary"))

    def repeated(rows: DataFrame) -> DataFrame:
        first = F.min(F.struct(F.col(key).alias("id"), "row")).alias("first")
        return rows.groupBy(same).agg(first, F.count(F.lit(1)).alias("n")).where("n > 1")

    groups = materialize(repeated(prints), "copies")
    copied = prints.join(groups.select(same[:2]), same[:2], "left_semi").select(key).distinct()
    texts = docs.join(copied, docs[key].eqNullSafe(copied[key]), "left_semi").select(text.alias("text"))
    apart = materialize(differing(texts), "collisions")
    if not apart.isEmpty():  # different texts with one fingerprint: tell them apart by their digests
        marked = prints.drop("other").join(apart.withColumn("apart", F.lit(True)), same[:2], "left")
        prints = marked.withColumn("other", F.when(F.col("apart"), F.col("sha"))).drop("apart")
        groups = materialize(repeated(prints), "copies")

    g = groups.select(*(F.col(c).alias(f"_{c}") for c in same), "first", "n")
    on = (F.col("fingerprint") == F.col("_fingerprint")) & (F.col("n_bytes") == F.col("_n_bytes"))
    joined = prints.join(g, on & F.col("other").eqNullSafe(F.col("_other")), "left")
    alone = F.col("n").isNull()
    return joined.select(
        key,
        F.when(alone, F.col(key)).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def distinct_texts(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``exact_groups`` keeps, with all their columns."""
    groups = materialize(exact_groups(docs, key), "exact-groups")
    digest = F.sha2(normalised(F.col("text")), 256)

    def matching(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
        others = others.select(F.col(key).alias("_key"), F.col("text_sha256").alias("_sha"))
        return rows.join(others, F.col(key).eqNullSafe(F.col("_key")) & (digest == F.col("_sha")), how)

    copies = groups.where(~F.col("kept") & ~F.col("keep_id").eqNullSafe(F.col(key)))
    kept = matching(docs, copies, "left_anti")
    repeated = groups.where(~F.col("kept") & F.col("keep_id").eqNullSafe(F.col(key)))
    if repeated.isEmpty():
        return kept
    once = matching(kept, repeated, "left_semi").withColumn("_sha", digest).dropDuplicates([key, "_sha"]).drop("_sha")
    return matching(kept, repeated, "left_anti").unionByName(once)
