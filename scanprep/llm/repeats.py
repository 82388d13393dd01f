"""Passages that repeat an earlier document, found byte-exactly.

A byte is repeated when some string of 50 bytes that covers it also starts in a
document with a smaller id. Each such window is represented by its anchor, the
smallest fingerprint of the 20-byte strings inside it: equal windows have equal
anchors. Neighbouring windows mostly share their anchor, so a text is cut into
runs of windows with one anchor, about one for every sixteen bytes.

Where a whole run also occurs in an earlier document, all its windows repeat.
That settles the inside of every repeated passage. Only the runs at its ends,
whose anchor occurs elsewhere with other bytes around it, are compared window
by window, by their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanprep.session import materialize

LENGTH = 50
ANCHOR = 20
# Windows that can share one anchor string, and the most in a run.
WIDTH = LENGTH - ANCHOR + 1
# Bytes fingerprinted at a time.
STRETCH = 1 << 20

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
LETTERS = np.random.default_rng(8).integers(0, 2**64, 256, dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    out = np.full(STRETCH + LENGTH + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


POWERS, INVERSE = _powers(BASE), _powers(pow(BASE, -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _fingerprints(sums: np.ndarray, length: int) -> np.ndarray:
    """Of every string of ``length`` bytes, from the running sums of weighted letters."""
    n = max(0, len(sums) - length)
    return _mixed((sums[length:] - sums[:n]) * INVERSE[:n])


def runs(letters: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(starts, counts, anchors, fingerprints) of the runs of windows in texts that lie one after another in ``letters``.

    ``ends`` are the texts' ends. A stretch of starts is handled at a time; a
    run has at most ``WIDTH`` windows and none crosses the end of its text.
    """
    begins = np.concatenate([[0], ends[:-1]])
    for at in range(0, len(letters) - LENGTH + 1, STRETCH):
        part = letters[at : at + STRETCH + LENGTH - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[part] * POWERS[: len(part)])])
        least, step = _fingerprints(sums, ANCHOR), 1
        while step * 2 <= WIDTH:  # smallest of 2, 4, 8, ... neighbours
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        if step < WIDTH:
            least = np.minimum(least[: len(least) - WIDTH + step], least[WIDTH - step :])

        # No window starts in the last 49 bytes of a text.
        n = len(least)
        near = slice(np.searchsorted(ends, at), np.searchsorted(begins, at + n))
        short = np.zeros(n + 1, np.int64)
        np.add.at(short, np.clip(np.maximum(begins[near], ends[near] - LENGTH + 1) - at, 0, n), 1)
        np.add.at(short, np.clip(ends[near] - at, 0, n), -1)
        starts = np.flatnonzero(np.cumsum(short[:-1]) == 0)
        if not len(starts):
            continue
        anchors = least[starts]
        first = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (np.diff(starts) > 1)]))
        counts = np.diff(first, append=len(starts))
        pieces = -(-counts // WIDTH)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        counts = np.minimum(np.repeat(counts, pieces) - nth * WIDTH, WIDTH)
        first = np.repeat(first, pieces) + nth * WIDTH
        begin = starts[first]
        prints = _mixed((sums[begin + counts + LENGTH - 1] - sums[begin]) * INVERSE[begin])
        yield begin + at, counts, anchors[first], prints


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each text ends."""
    data = [t.as_py() or b"" for t in texts.cast(pa.binary())]
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum([len(d) for d in data])


def _packed_runs(parts: int):
    """Runs of texts, those of many texts in one row for each of ``parts`` ranges of anchors.

    So a shuffle moves hardly more than the numbers themselves.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy()
            letters, ends = _joined(batch.column(1))
            begins = np.concatenate([[0], ends[:-1]])
            for starts, counts, anchors, prints in runs(letters, ends):
                part = ((anchors >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                text = np.searchsorted(ends, starts, "right")[order]
                found = [
                    ids[text],
                    (starts[order] - begins[text]).astype(np.int32),
                    counts[order].astype(np.int8),
                    anchors[order].astype(np.uint32).view(np.int32),
                    prints[order].view(np.int64),
                ]
                own, first = np.unique(part[order], return_index=True)
                edges = pa.array(np.append(first, len(order)), pa.int32())
                lists = [pa.ListArray.from_arrays(edges, pa.array(values)) for values in found]
                yield pa.RecordBatch.from_arrays([pa.array(own), *lists], ["part", *RUN])

    return pack


RUN = ["id", "start", "count", "anchor", "print"]
PACKED = "part int, id array<long>, start array<int>, count array<tinyint>, anchor array<int>, print array<long>"


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, start, anchor, string) of the runs that are given with each text."""
    for batch in batches:
        for key, text, asked in zip(batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2)):
            if asked.is_valid:
                data = text.as_py() or b""
                start, count, anchor = asked.values.flatten()
                bounds = zip(start.to_numpy(), count.to_numpy())
                strings = pa.array([data[s : s + int(n) + LENGTH - 1] for s, n in bounds], pa.binary())
                ids = pa.array(np.full(len(start), key.as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([ids, start, anchor, strings], ["id", "start", "anchor", "string"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, runs in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
            data = np.frombuffer(text.as_py() or b"", np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            if runs.is_valid:
                start, count = (c.to_numpy() for c in runs.values.flatten())
                np.add.at(change, np.minimum(start, len(data)), 1)
                np.add.at(change, np.minimum(start + count + LENGTH - 1, len(data)), -1)
            covered = np.cumsum(change) > 0
            edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
            kept = data[~covered[:-1]].tobytes()
            spans = [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]
            rows.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        names = ["n_bytes", "n_removed", "spans", "kept_sha256", "kept"]
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        types = [pa.int64(), pa.int64(), span, pa.string(), pa.binary()]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *names])


def repeated_passages(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_bytes``, ``n_removed``, ``spans``, ``kept_sha256`` and ``kept``.

    Texts are taken as UTF-8; ``spans`` are the runs of bytes that repeat
    documents with smaller keys and ``kept`` is what is left without them.
    Matches lie within one document, are judged on the texts as given, and
    may overlap. Null and short texts lose nothing; rows that repeat a key are
    not compared with one another, and each loses what any of them repeats.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), "text")
    runs = materialize(_repeated_runs(texts), "repeated-runs")
    # Both joins by id use the same shuffle of the texts.
    asked = runs.where("anchor IS NOT NULL").groupBy("id").agg(F.collect_list(F.struct("start", "count", "anchor")).alias("asked"))
    strings = texts.join(asked.hint("merge"), "id", "left").select("id", "text", "asked")
    strings = strings.mapInArrow(_strings, "id long, start int, anchor long, string binary")
    found = runs.where("anchor IS NULL").select("id", "start", "count").unionByName(_repeated_windows(strings))
    found = found.groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("runs"))  # of one text
    schema = "id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>"
    schema += ", kept_sha256 string, kept binary"
    out = texts.join(found.hint("merge"), "id", "left").select("id", "text", "runs").mapInArrow(_removed, schema)
    return out.withColumnRenamed("id", key)


def _repeated_runs(texts: DataFrame) -> DataFrame:
    """(id, start, count, anchor) of runs that repeat an earlier text, without ``anchor``, and of those still to compare."""
    parts = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = texts.where("id IS NOT NULL").mapInArrow(_packed_runs(parts), PACKED).repartition("part")
    runs = packed.select("part", F.inline(F.arrays_zip(*RUN)))
    alike = Window.partitionBy("anchor", "part").orderBy("print").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ids = {"low": F.min("id").over(alike), "high": F.max("id").over(alike)}
    prints = {"least": F.min("print").over(alike), "most": F.max("print").over(alike)}
    shared = runs.withColumns(ids | prints).where("low < high")
    shared = shared.withColumn("first", F.min("id").over(Window.partitionBy("anchor", "part", "print")))
    # The first text with a run stands for all that have it.
    anchor = F.when(F.col("id") == F.col("first"), F.col("part") * F.lit(1 << 32) + F.col("anchor"))
    return shared.where("first < id OR least < most").select("id", "start", F.col("count").cast("int"), anchor.alias("anchor"))


def _repeated_windows(strings: DataFrame) -> DataFrame:
    """(id, start, count) of the single windows in ``strings`` that a smaller id has too."""
    nth = F.explode(F.sequence(F.lit(0), F.octet_length("string") - LENGTH)).alias("nth")
    whole = strings.where(F.octet_length("string") >= LENGTH)  # rows that repeat a key may have a shorter text
    single = whole.repartition("anchor").select("id", "start", "anchor", "string", nth)
    window = F.substring(F.col("string"), F.col("nth") + 1, F.lit(LENGTH)).alias("window")
    single = single.select("id", (F.col("start") + F.col("nth")).alias("start"), "anchor", window)
    first = F.min("id").over(Window.partitionBy("anchor", "window"))
    return single.withColumn("first", first).where("first < id").select("id", "start", F.lit(1).alias("count"))
