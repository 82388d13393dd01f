"""Handing groups of rows to NumPy code without gathering a large group in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, group: list[str], key: str, size: int) -> DataFrame:
    """Deal the rows of each ``group`` so that every two of them meet in one run of at most about twice ``size`` rows.

    ``rows`` has the group's number of rows as ``n``. A group that fits is one
    run. A larger one is cut into blocks by the hash of ``key``, and every two
    blocks make a run of their own. Adds ``block``, ``first`` and ``second``;
    rows come sorted by ``group``, ``first``, ``second`` and ``block``.
    """
    count = F.ceil(F.col("n") / size)
    cut = rows.withColumn("_blocks", count).withColumn("block", F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks").cast("int") - 1))
    met = cut.withColumn("_other", other).drop("_blocks")
    met = met.withColumn("first", F.least("block", "_other")).withColumn("second", F.greatest("block", "_other"))
    run = [*group, "first", "second"]
    return met.drop("_other").repartition(*run).sortWithinPartitions(*run, "block")


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each run of rows with equal ``keys``, across batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows - 1, bool)
        for name in keys:
            values = batch.column(name).to_numpy(zero_copy_only=False)
            changed |= values[1:] != values[:-1]
        ends = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for start, end in zip(ends, ends[1:]):
            part = batch.slice(start, end - start)
            if held and any(held[0].column(k)[0] != part.column(k)[0] for k in keys):
                yield _columns(held)
                held = []
            held.append(part)
    if held:
        yield _columns(held)


def _columns(parts: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
    table = pa.Table.from_batches(parts)
    return {name: table.column(name).to_numpy() for name in table.column_names}
