"""Packing tokenized documents into sequences of a fixed size with the least slack.

Which pieces share a sequence depends on their lengths alone, and a length is
at most the sequence size. So the plan is made from the number of pieces of
each length, a table no longer than the sequence size however large the corpus
is, and then carried out on all pieces in parallel.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanprep.llm.encoding import encoder
from scanprep.session import materialize

SEQUENCE_TOKENS = 4096


def fullest(counts: dict[int, int], room: int) -> Counter:
    """The lengths, out of those available, whose sum comes closest to ``room`` without passing it.

    Bit s of ``sums`` says whether some combination adds up to s. Equal lengths
    enter in lots of 1, 2, 4, ... copies. Long ones come first, as they are
    the hardest to place later; the search ends once ``room`` itself is reached.
    """
    sums, mask, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, lot = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            lot = min(lot, left)
            steps.append((length, lot, sums))
            sums |= sums << length * lot & mask
            left, lot = left - lot, lot * 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, Counter()
    for length, lot, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += lot
            total -= length * lot
    return chosen


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, Counter]]:
    """(times, lengths in one sequence) for all pieces: the longest left plus the fullest filling, as often as it goes."""
    left, plan = {x: n for x, n in counts.items() if n}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest({x: n for x, n in left.items() if n}, size - longest) + Counter([longest])
        left[longest] += 1
        times = min(left[x] // k for x, k in chosen.items())
        plan.append((times, chosen))
        for x, k in chosen.items():
            left[x] -= k * times
            if not left[x]:
                del left[x]
    return plan


@dataclass
class Places:
    """For one length: pieces from rank ``first`` on go to sequences from ``sequence`` on, ``each`` in one, at ``offset``."""

    first: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray


def _places(plan: list[tuple[int, Counter]]) -> dict[int, Places]:
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    taken, sequence = Counter(), 0
    for times, chosen in plan:
        offset = 0
        for length, each in sorted(chosen.items(), reverse=True):
            rows.setdefault(length, []).append((taken[length], sequence, each, offset))
            taken[length] += times * each
            offset += length * each
        sequence += times
    return {length: Places(*np.array(r, dtype=np.int64).T) for length, r in rows.items()}


_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def _cut(tokenizer: str, end_id: int, size: int, with_ids: bool):
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), size * 4)):
                    own = ids[at : at + size * 4]
                    length = len(own) // 4
                    row = (doc, piece, at // 4, length, zlib.crc32(own), part, seen[length])
                    rows.append(row + ((own,) if with_ids else ()))
                    seen[length] += 1
            names = [x.split()[0] for x in _PIECES.split(", ")] + ["ids"] * with_ids
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()] + [pa.binary()] * with_ids
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return cut


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Tokenize every row's ``text``, append ``end_id``, and cut only what is longer than ``size``.

    Null texts count as empty: one piece holding the end id. Repeated rows give
    repeated pieces. ``part`` and ``nth`` number the pieces of equal length
    within a task. ``with_ids`` keeps the ids themselves as little-endian
    unsigned 32-bit integers.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_cut(tokenizer, end_id, size, with_ids), _PIECES + ", ids binary" * with_ids)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece its sequence and its offset there; columns of ``pieces`` stay, ``part`` and ``nth`` go.

    Sequences are gapless from offset 0 and hold at most ``size`` tokens.
    An empty table gives no sequences.
    """
    pieces = materialize(pieces, "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = materialize(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    # At most `size` rows, whatever the corpus.
    by_length = {r["length"]: r["n"] for r in ranked.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(by_length, size))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rank, length = (rows["before"] + rows["nth"]).to_numpy(), rows["length"].to_numpy()
            sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            order = np.argsort(length, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(rows) else []:
                p = places[int(length[own[0]])]
                at = np.searchsorted(p.first, rank[own], side="right") - 1
                within = rank[own] - p.first[at]
                sequence[own] = p.sequence[at] + within // p.each[at]
                offset[own] = p.offset[at] + within % p.each[at] * length[own]
            yield rows.drop(columns=["before", "nth", "part"]).assign(sequence_id=sequence, offset=offset)

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name not in ("part", "nth")]
    placed = pieces.join(ranked.select("length", "part", "before"), ["length", "part"])
    placed = placed.select(*pieces.columns, "before")
    return placed.mapInPandas(place, ", ".join([*kept, "sequence_id long", "offset long"]))


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its ids joined in order (needs pieces made ``with_ids``) and its number of tokens."""
    own = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # at most one sequence's tokens
    joined = F.aggregate(own, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
