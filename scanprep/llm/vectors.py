"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms, three times,
and hashed to the axis it then lies closest to, with its sign. Some such
functions make a table's bucket. Each vector also enters the buckets of its
next best axes, so few tables find nearly every pair: at a cosine of 0.95 a
pair is missed with a probability below 1e-4. Vectors that meet are compared
exactly, and a pair is counted only in the first bucket where it meets, so
neither links nor candidates are ever listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanprep.llm.components import components
from scanprep.llm.grouping import in_blocks, runs
from scanprep.session import materialize

BLOCK = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of each row; the number of columns is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x / math.sqrt(n)


def nearest_axes(x: np.ndarray, seed: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """After a seeded turn, each row's ``n`` nearest signed axes and how much nearer the first is than each."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    turned, signs = np.pad(x, ((0, 0), (0, width - x.shape[1]))), np.random.default_rng(seed)
    for _ in range(3):
        turned = hadamard(turned * signs.choice([-1.0, 1.0], width))
    both = np.concatenate([turned, -turned], axis=1)
    order = np.argsort(-both, axis=1, kind="stable")[:, :n]
    value = np.take_along_axis(both, order, axis=1)
    return order, value[:, :1] - value


def buckets(x: np.ndarray, functions: int, seed: int = 0) -> np.ndarray:
    """Bucket numbers of shape (rows, functions + 2 tables, 2 * functions probes), best probe first."""
    probes, out = 2 * functions, []
    for table in range(functions + 2):
        code, cost = np.zeros((len(x), 1), np.int64), np.zeros((len(x), 1))
        for f in range(functions):
            axis, gap = nearest_axes(x, seed + table * functions + f, min(probes, 2 * x.shape[1]))
            code = (code[:, :, None] * 2 * 8192 + axis[:, None]).reshape(len(x), -1)
            cost = (cost[:, :, None] + gap[:, None]).reshape(len(x), -1)
        best = np.argsort(cost, axis=1, kind="stable")[:, :probes]
        out.append(np.take_along_axis(code, best, axis=1))
    return np.stack(out, axis=1)


def _valid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors with a direction as bytes of doubles; rows of others are left out."""
    for batch in batches:
        ids, vectors = [], []
        for key, values in zip(batch.column(0).to_pylist(), batch.column(1)):
            v = values.values.to_numpy(zero_copy_only=False).astype(np.float64) if values.is_valid else np.zeros(0)
            if len(v) and np.isfinite(v).all() and v.any():
                ids.append(key)
                vectors.append((v + 0.0).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(vectors, pa.binary())], ["id", "vector"])


def _hashed(functions: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.frombuffer(v) for v in batch.column("vector").to_pylist()]
            codes: list = [None] * len(vectors)
            for width in {len(v) for v in vectors}:
                rows = [i for i, v in enumerate(vectors) if len(v) == width]
                unit = np.array([vectors[i] for i in rows])
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                for i, own in zip(rows, buckets(unit, functions)):
                    codes[i] = own.ravel()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(codes, pa.list_(pa.int64()))], [*batch.schema.names, "codes"]
            )

    return hashed


def _compared(least: float, functions: int):
    shape = (functions + 2, 2 * functions)

    def met_before(a: np.ndarray, b: np.ndarray, table: int, code: int) -> np.ndarray:
        """Whether pairs of bucket lists share an earlier bucket than (table, code)."""
        found = np.zeros(len(a), bool)
        for i, j in product(range(shape[1]), repeat=2):
            found |= (a[:, :table, i] == b[:, :table, j]).any(axis=1)
            found |= (a[:, table, i] == b[:, table, j]) & (a[:, table, i] < code)
        return found

    def compare(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Newly met partners of each row, copies counted, and the smallest id it is connected with here."""
        ids, block, copies = rows["id"], rows["block"], rows["copies"]
        table, code = int(rows["table"][0]), int(rows["code"][0])
        unit = np.array([np.frombuffer(v) for v in rows["vector"]])
        unit = unit / np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        codes = np.array([np.asarray(c) for c in rows["codes"]]).reshape(-1, *shape)
        near = unit @ unit.T >= least
        np.fill_diagonal(near, False)
        if block[0] != block[-1]:
            near &= block[:, None] != block[None]
        partners = np.zeros(len(ids), np.int64)
        for at in range(0, len(ids), 64):
            a, b = np.nonzero(near[at : at + 64])
            new = ~met_before(codes[a + at], codes[b], table, code)
            np.add.at(partners, a[new] + at, copies[b[new]])
        root, last = ids.copy(), None
        while last is None or (root != last).any():
            last, root = root, np.minimum(root, np.where(near, root[None], root[:, None]).min(axis=1))
        return partners, root

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["width", "table", "code", "first", "second"]):
            partners, root = compare(rows)
            told = (partners > 0) | (root != rows["id"])
            if told.any():
                columns = [pa.array(c[told]) for c in (rows["id"], partners, root)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "partners", "root"])

    return compared


def near_vectors(table: DataFrame, least: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per row of ``table``: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked when their cosine, in double precision, is ``least`` or
    more. ``n_links`` counts the other rows a row is linked with directly,
    copies included; ``component_id`` is the smallest ``key`` reachable over
    links, and ``kept`` marks the row that has it. Vectors that are null,
    empty, zero, or hold a null or non-finite number are linked with nothing,
    and so are vectors of different lengths. The number of hash functions in
    a bucket grows with the logarithm of the table, so buckets stay small.
    """
    source = table.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    valid = materialize(source.mapInArrow(_valid, "id long, vector binary"), "vectors")
    same = valid.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    same = materialize(same, "different-vectors")
    size = same.agg(F.count(F.lit(1)).alias("n"), F.max(F.length("vector")).alias("bytes")).first()
    functions = max(2, int(math.log(max(2, size["n"])) / math.log(max(4, (size["bytes"] or 0) // 4))))

    schema = "vector binary, id long, copies long, codes array<long>"
    hashed = materialize(same.select("vector", "id", "copies").mapInArrow(_hashed(functions), schema), "hashed-vectors")
    bucket = ["width", "table", "code"]
    place = F.posexplode("codes").alias("place", "code")
    narrow = hashed.select("id", F.length("vector").alias("width"), place)
    narrow = narrow.withColumn("table", F.floor(F.col("place") / (2 * functions)).cast("int")).drop("place")
    counts = narrow.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = narrow.join(materialize(counts, "bucket-counts"), bucket).join(hashed, "id")
    dealt = in_blocks(members, bucket, "id", BLOCK)
    found = materialize(dealt.mapInArrow(_compared(least, functions), "id long, partners long, root long"), "compared")

    partners = found.groupBy("id").agg(F.sum("partners").alias("partners"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = same.join(partners, "id", "left").join(groups, "id", "left")
    known = known.select(
        "vector",
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    linked = valid.join(materialize(known, "vector-groups"), "vector").select("id", "n_links", "component_id")
    alone = source.join(valid.select("id"), "id", "left_anti").select("id", F.lit(0).cast("long"), F.col("id"))
    found = linked.unionAll(alone)
    kept = F.col("id") == F.col("component_id")
    return found.select(F.col("id").alias(key), "n_links", "component_id", kept.alias("kept"))
