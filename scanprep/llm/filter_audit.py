"""How filters of a corpus interact: what each removes in every order, and what others remove as well.

Each document becomes a 32-bit word, the truth table of its survival: bit s is
set if it survives the subset s of the filters. Adding the words up bit by bit
gives the survivors of every subset at once, and so of every order. The sums
use carry-save adders: three words become one of sums and one of carries, which
counts double, so a batch is added in a few vector operations whatever its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanprep.session import materialize

MOST_FILTERS = 5
BLANKS = " \t-\r"


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, the lowest bit first."""
    total, weight, waiting = np.zeros(32, np.int64), np.int64(1), words.astype("<u4")
    while len(waiting):
        carries = []
        while len(waiting) > 2:
            third = len(waiting) // 3
            a, b, c = waiting[: 3 * third].reshape(3, third)
            either = a ^ b
            carries.append(a & b | either & c)
            waiting = np.concatenate([either ^ c, waiting[3 * third :]])
        for word in waiting:
            total += weight * np.unpackbits(word.reshape(1).view(np.uint8), bitorder="little")
        waiting, weight = np.concatenate(carries) if carries else waiting[:0], 2 * weight
    return total


def survival_words(failed: np.ndarray, filters: int) -> np.ndarray:
    """The truth table of each set of ``failed`` filters (bit i for filter i): which subsets it survives."""
    subsets = np.arange(1 << filters)
    tables = [np.bitwise_or.reduce(1 << subsets[(subsets & f) == 0]) for f in subsets]
    return np.array(tables, np.uint32)[failed]


def survivors(marked: DataFrame, filters: int, labels: list[str]) -> DataFrame:
    """Survivors of every subset of the filters, per ``part``: arrays ``all`` and one per column of ``labels``.

    ``marked`` has ``part``, ``failed`` (bit i: fails filter i) and boolean
    ``labels``. Element s + 1 counts the rows that survive the subset s.
    """
    names = ["all", *labels]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = survival_words(batch.column(1).to_numpy(), filters)
            kinds = [np.ones(len(words), bool), *(c.to_numpy(zero_copy_only=False) for c in batch.columns[2:])]
            codes = batch.column(0).dictionary_encode()
            for code, part in enumerate(codes.dictionary):
                own = codes.indices.to_numpy() == code
                counts = {n: [bit_counts(words[own & k])[: 1 << filters]] for n, k in zip(names, kinds)}
                yield pa.RecordBatch.from_pydict({"part": [part.as_py()], **counts})

    columns = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in labels]
    schema = "part string, " + ", ".join(f"`{n}` array<long>" for n in names)
    partial = marked.select("part", "failed", *columns).mapInArrow(added, schema)
    total = [F.array(*(F.sum(F.col(n)[s]) for s in range(1 << filters))).alias(n) for n in names]
    return partial.groupBy("part").agg(*total)


def audit(marked: DataFrame, filters: str, labels: list[str]) -> DataFrame:
    """What each filter removes at each step of every order of ``filters`` (one letter each), per ``part``.

    ``marked`` is as ``survivors`` takes it. One row per part, ``filter_order``
    and ``step`` (from 1), zeros included: ``kept`` after the step, ``removed``
    by it, ``redundant`` (fail the step's filter but were removed before),
    ``unique_fails`` (fail this filter only), ``shapley`` (removed by the filter
    over all orders) and ``<label>_lost``, the removed rows with each label. A
    null part is a part of its own; null labels count as false; an empty table
    gives an empty one.
    """
    if not 0 < len(filters) <= MOST_FILTERS or len(set(filters)) < len(filters):
        raise ValueError(f"one to {MOST_FILTERS} filters with different letters, not {filters!r}")
    full = (1 << len(filters)) - 1
    steps = []
    for order in permutations(filters):
        before = 0
        for step, letter in enumerate(order, 1):
            own = 1 << filters.index(letter)
            steps.append(("".join(order), step, own, before, before | own))
            before |= own
    kind = "array<struct<filter_order: string, step: int, own: int, before: int, after: int>>"
    values = ", ".join(f"('{order}', {step}, {own}, {before}, {after})" for order, step, own, before, after in steps)
    every = F.inline(F.expr(f"CAST(array({values}) AS {kind})"))
    rows = survivors(marked, len(filters), labels).select("*", every)

    def left(subset: Column | str | int, kind: str = "all") -> Column:
        return F.get(kind, F.col(subset) if isinstance(subset, str) else F.lit(subset))

    removed = left("before") - left("after")
    rows = rows.withColumn("removed", removed)
    return rows.select(
        "part",
        "filter_order",
        "step",
        left("after").alias("kept"),
        "removed",
        (left(0) - left("own") - F.col("removed")).alias("redundant"),
        (F.get("all", F.lit(full) - F.col("own")) - left(full)).alias("unique_fails"),
        *((left("before", label) - left("after", label)).alias(f"{label}_lost") for label in labels),
        F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley"),
    )


def later_copies(docs: DataFrame, key: str, digest: str) -> DataFrame:
    """``docs`` with ``copy``: whether a row with a smaller ``key`` has the same ``digest``.

    Rows meet by their keys, which are spread evenly however many copies a
    text has. A row without a key is nobody's copy.
    """
    first = docs.where(F.col(key).isNotNull()).groupBy(F.col(digest).alias("_digest")).agg(F.min(key).alias("_key"))
    same = (F.col(key) == F.col("_key")) & (F.col(digest) == F.col("_digest"))
    joined = docs.join(first, same, "left")
    return joined.withColumn("copy", F.col("_key").isNull() & F.col(key).isNotNull()).drop("_key", "_digest")


def text_filters(text: Column) -> list[Column]:
    """Whether a text fails: fewer than 50 words, under 65 % distinct words, over 5 % capitals, special signs."""
    words = F.filter(F.split(text, f"[{BLANKS}]+"), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * capitals > 5 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five filters over whole texts: those of ``text_filters`` as A to D, and E, copies of a text seen before.

    A part is a value of ``source``, the empty string for null. ``labels`` says
    per ``doc_id`` whether a document is good (``quality`` 1) and whether it is
    toxic (``toxic`` 1); where an id repeats, one row that says so is enough.
    Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_filters(text))), F.lit(0))
    source = F.coalesce("source", F.lit("")).alias("part")
    narrow = docs.select("doc_id", source, bits.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest"))
    narrow = later_copies(materialize(narrow, "filtered"), "doc_id", "digest")
    said = [F.bool_or(F.col(c) == 1).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    known = labels.groupBy("doc_id").agg(*said)
    failed = (F.col("failed") + F.when(F.col("copy"), 16).otherwise(0)).alias("failed")
    return audit(narrow.join(known, "doc_id", "left").select("part", failed, "good", "toxic"), "ABCDE", ["good", "toxic"])
