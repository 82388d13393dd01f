"""Near duplicates by b-bit MinHash: candidates from bands, a bit-count estimate, then the full shingle sets.

A text is the set of its word shingles. Sets that are equal count as one.
Of 288 hash functions the smallest value over the set is taken; six of these
minima make a band, and sets that agree in one of the 48 bands are candidates,
which two sets with similarity 0.8 miss with probability 5e-7. The lowest two
bits of each minimum are packed into a signature; the share of equal pairs of
bits, corrected for chance, estimates the similarity of candidates, and those
that may reach the threshold are confirmed on their full sets.

Candidates first meet only the member of their bucket with the smallest id, which
is mostly the same one in every band, so a group of thousands of copies costs no
more per text than a pair.
What these links connect is then one component, and only texts of different
components still have to be compared within a bucket, in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanprep.llm.components import components
from scanprep.llm.grouping import in_blocks, runs
from scanprep.session import materialize

BANDS, ROWS = 48, 6
HASHES = BANDS * ROWS
# Lowest estimate that goes on to the exact comparison: five standard deviations below 0.8.
LEAST_ESTIMATE = 0.65
BLOCK = 1024  # members of a bucket compared at a time
_MIX = np.uint64(0xBF58476D1CE4E5B9)

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _factors(n: int, seed: int) -> np.ndarray:
    return _mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``words`` words, lower-cased A to Z.

    A text with fewer words is one shingle; one without words has none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").translate(_LOWER), np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.zeros(0, np.uint64)
    starts, ends = edges[::2], edges[1::2]
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    lengths = ends - starts
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    longest = 1 << int(lengths.max()).bit_length()
    hashed = _mixed(np.add.reduceat(letters * _factors(longest, 1)[place], first))
    n = max(1, len(hashed) - words + 1)
    total = np.full(n, np.uint64(min(words, len(hashed))))
    for i, factor in enumerate(_factors(words, 2)[: len(hashed)]):
        total += hashed[i : i + n] * factor
    return np.unique(_mixed(total))


def minima(items: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    out = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    factors = _factors(HASHES, 3)[:, None]
    for at in range(0, len(items), 512):
        values = items[at : at + 512] * factors
        values ^= values >> np.uint64(32)
        np.minimum(out, (values * _MIX).min(axis=1), out=out)
    return out


def signature(low: np.ndarray) -> bytes:
    """The two lowest bits of each minimum: all first bits, then all second bits, each filled up to whole words."""
    bits = np.zeros((2, -(-HASHES // 64) * 64), np.uint8)
    bits[:, :HASHES] = low & np.uint64(1), low >> np.uint64(1) & np.uint64(1)
    return np.packbits(bits).tobytes()


def estimates(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of signatures, given as rows of 64-bit words that numpy can broadcast."""
    differs = a ^ b
    half = differs.shape[-1] // 2
    equal = HASHES - np.bitwise_count(differs[..., :half] | differs[..., half:]).sum(axis=-1, dtype=np.int32)
    return (equal / HASHES - 0.25) / 0.75


def _words(signatures: pa.Array) -> np.ndarray:
    """Binary signatures as rows of 64-bit words."""
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint64).reshape(len(signatures), -1)


def _sketches(words: int):
    seeds = _factors(ROWS, 4)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands, signatures = [], [], [], []
            for text in batch.column(1):
                items = shingles(text.as_py(), words)
                low = minima(items)
                keys = _mixed((low.reshape(BANDS, ROWS) * seeds).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
                sizes.append(len(items))
                digests.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest())
                bands.append(keys.view(np.int64))
                signatures.append(signature(low))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
            columns += [pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "digest", "bands", "signature"])

    return sketch


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures, the last two columns, leave the threshold possible."""
    for batch in batches:
        if batch.num_rows:
            keep = estimates(_words(batch.column(2)), _words(batch.column(3))) >= LEAST_ESTIMATE
            yield batch.filter(pa.array(keep)).select([0, 1])


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([shingles(t.as_py(), words).tobytes() for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "items"])

    return sets


def _share(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` percent of their union."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _similar(words: int, percent: int):
    """Pairs of a leader, whose text comes first in its group, and the members that are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, items = None, None
        for batch in batches:
            links = []
            for a, part, b, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = shingles(text, words)
                if (a, part) != group:
                    group, items = (a, part), own
                elif _share(items, own, percent):
                    links.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return similar


def _with(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of both partners."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs.select("a", "b", f"{column}_a", f"{column}_b")


def _open_pairs(rows: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of likely pairs in a bucket's run whose texts belong to different components."""
    ids, parts, block = rows["id"], rows["component_id"], rows["block"]
    words = np.frombuffer(b"".join(rows["signature"]), np.uint64).reshape(len(ids), -1)
    for at in range(0, len(ids), 64):
        own = slice(at, at + 64)
        apart = (parts[own, None] != parts[None]) & (ids[own, None] < ids[None])
        if block[0] != block[-1]:
            apart &= block[own, None] != block[None]
        a, b = np.nonzero(apart)
        likely = estimates(words[own][a], words[b]) >= LEAST_ESTIMATE
        yield a[likely] + at, b[likely]


def _hopeful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that are part of such a pair."""
    for rows in runs(batches, ["bucket", "first", "second"]):
        found = np.unique(np.concatenate([x for pair in _open_pairs(rows) for x in pair]))
        if len(found):
            names = ["bucket", "id", "component_id", "n", "signature"]
            yield pa.RecordBatch.from_arrays([pa.array(rows[name][found]) for name in names], names)


def _connecting(percent: int):
    def connecting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between components, confirmed on full sets; pairs that earlier links connect are passed over."""
        for rows in runs(batches, ["bucket", "first", "second"]):
            above: dict[int, int] = {}

            def top(part: int, above: dict[int, int] = above) -> int:
                while part in above:
                    part = above[part]
                return part

            links, items = [], [np.frombuffer(x, np.uint64) for x in rows["items"]]
            for pairs in _open_pairs(rows):
                for a, b in zip(*pairs):
                    one, other = top(rows["component_id"][a]), top(rows["component_id"][b])
                    if one != other and _share(items[a], items[b], percent):
                        above[one] = other
                        links.append((rows["id"][a], rows["id"][b]))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])

    return connecting


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when their sets of ``words``-word shingles share at
    least ``percent`` percent of their union. ``component_id`` is the smallest
    ``key`` reachable over links, and ``kept`` marks the row that has it. Texts
    without words (also null) are linked with nothing. Rows that repeat a key
    count as one document.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), "text")
    schema = "id long, n_shingles long, digest binary, bands array<long>, signature binary"
    sketches = materialize(texts.mapInArrow(_sketches(words), schema), "sketches")
    equal = sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first"))
    equal = materialize(equal, "equal-sets")
    different = sketches.join(equal.select("digest", F.col("first").alias("id")), ["digest", "id"])
    different = materialize(different.select("id", "bands", "signature"), "different-sets")

    members = different.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(members.join(shared, "bucket"), "buckets")

    pairs = shared.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b"))
    tried = materialize(pairs.distinct(), "pairs")
    likely = _with(tried, different, "signature").mapInArrow(_likely, "a long, b long")
    links = materialize(confirmed(texts, likely, words, percent), "near-links")

    # Within a bucket, texts that these links leave apart may still be linked with one another.
    known = components(links)
    parts = shared.where("n > 2").join(known, "id", "left")
    parts = parts.withColumn("component_id", F.coalesce("component_id", "id"))
    ends = parts.groupBy("bucket").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
    mixed = parts.join(ends.where("low < high").select("bucket"), "bucket").where("id <> leader")
    mixed = mixed.join(different.select("id", "signature"), "id")
    schema = "bucket long, id long, component_id long, n long, signature binary"
    hopeful = in_blocks(mixed.select("bucket", "id", "component_id", "n", "signature"), ["bucket"], "id", BLOCK)
    hopeful = materialize(hopeful.mapInArrow(_hopeful, schema).distinct(), "open-buckets")
    sets = shingle_sets(texts, hopeful.select("id"), words)
    dealt = in_blocks(hopeful.join(sets, "id"), ["bucket"], "id", BLOCK)
    more = dealt.mapInArrow(_connecting(percent), "a long, b long")
    final = materialize(components(links.unionAll(more)), "near-components")

    found = sketches.select("id", "n_shingles", "digest").join(equal, "digest", "left")
    found = found.withColumn("first", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("id")))
    found = found.join(final.withColumnRenamed("id", "first"), "first", "left")
    component = F.coalesce("component_id", "first")
    return found.select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def shingle_sets(texts: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(id, items) of the texts with the given ids; others aren't read beyond their id."""
    sets = texts.hint("merge").join(ids.distinct(), "id", "left_semi").mapInArrow(_sets(words), "id long, items binary")
    return materialize(sets, "shingle-sets")


def confirmed(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ids, a the leader of many b, whose full shingle sets are similar enough.

    A leader's members are dealt in parts of about ``BLOCK``, and its text goes
    to each part once.
    """
    pairs = materialize(pairs, "likely-pairs")
    parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    members = pairs.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"), F.col("b").alias("id"))
    leaders = parts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("a").alias("id"))
    # Merged at every size: the ids grow with the documents, so they are never broadcast.
    rows = members.unionAll(leaders).join(texts.hint("merge"), "id").select("a", "part", "id", "text")
    dealt = rows.repartition("a", "part").sortWithinPartitions("a", "part", "id")  # the leader has the smallest id
    return dealt.mapInArrow(_similar(words, percent), "a long, b long")
