"""Spelling variants: words that differ by one letter, grouped under the most frequent spelling.

Words near each other in a k-d tree over letter counts are compared letter by
letter (see ``letter_trees``). A tree over a bounded sample of the words cuts
the space into cells, one task's work each. Every word is stored in its cell
and looked up in all cells within reach, so no pair is missed wherever the cuts
fall, and each cell returns one row per word, not its pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanprep.llm.grouping import runs
from scanprep.llm.letter_trees import build, leaves, letter_counts, search
from scanprep.session import materialize

LETTER = "A-Za-zÀ-ÿ"
# The sample that places the cuts between cells: it decides how even the cells are, never what is found.
SAMPLED_WORDS = 200_000
SAMPLED_PER_CELL = 50
WORDS_PER_CELL = 8_000
# Words that a task counts before it hands the counts on.
COUNTED_WORDS = 500_000
QUERIES_AT_ONCE = 4_096
LEAF = 24


def lowered(word: str) -> str:
    """A to Z in lower case; all other letters stay as they are."""
    return word.lower() if word.isascii() else re.sub("[A-Z]+", lambda m: m[0].lower(), word)


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(``word``, ``n``) of the words of all whole texts with at least ``min_length`` letters and ``min_count`` uses.

    Words are unbroken runs of Latin letters, A to Z in lower case. A null text
    has none; repeated rows count each time.
    """
    find = re.compile(f"[{LETTER}]{{{min_length},}}").findall

    def handed(counts: Counter) -> pa.RecordBatch:
        merged: Counter = Counter()
        for word, n in counts.items():
            merged[lowered(word)] += n
        return pa.RecordBatch.from_pydict({"word": pa.array(merged, pa.string()), "n": pa.array(merged.values(), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(find(text.as_py() or ""))
                if len(counts) > COUNTED_WORDS:
                    yield handed(counts)
                    counts.clear()
        yield handed(counts)

    counted = docs.select("text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letters(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes that of ``b`` by one replaced letter, or by one more where ``b`` is longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return start + end >= a.shape[1]


class Cell:
    """The words of one cell, with a tree for each length."""

    def __init__(self, words: list[bytes], n: np.ndarray):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.n, self.trees = n, {}
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            own = [words[i] for i in rows]
            counts = letter_counts(own)
            self.trees[length] = (build(counts, LEAF), counts, _letters(own), rows)

    def near(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The places of words one edit apart: in ``words``, which have one length, and in this cell."""
        counts, letters, length = letter_counts(words), _letters(words), len(words[0])
        found = [(np.zeros(0, np.int64),) * 2]
        for other in {length - 1, length, length + 1} & self.trees.keys():
            tree, own_counts, own_letters, rows = self.trees[other]
            for leaf, at in search(tree, counts, 2):
                apart = np.abs(counts[at][:, None] - own_counts[leaf.rows][None]).sum(2, dtype=np.int16)
                i, j = np.nonzero(apart <= 2)
                i, j = at[i], leaf.rows[j]
                pair = (letters[i], own_letters[j])
                same = one_edit(*(pair if length <= other else pair[::-1]))
                found.append((i[same], rows[j[same]]))
        return tuple(np.concatenate(side) for side in zip(*found))


def _latin(words) -> list[bytes]:
    return [word.encode("latin-1") for word in words]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word looked up in a cell: how many near words are there, and the most frequent of them."""
    cell, place = None, None
    for run in runs(batches, ["cell", "length"]):
        words = _latin(run["word"])
        if not run["length"][0]:
            cell, stored, place = Cell(words, run["n"]), np.array(words, object), run["cell"][0]
        elif place == run["cell"][0]:  # else nothing is stored in this cell
            for at in range(0, len(words), QUERIES_AT_ONCE):
                asked = words[at : at + QUERIES_AT_ONCE]
                i, j = cell.near(asked)
                order = np.lexsort((stored[j].astype("S"), -cell.n[j], i)) if len(i) else i
                i, j = i[order], j[order]
                own, first_of, count = np.unique(i, return_index=True, return_counts=True)
                best = j[first_of]
                yield pa.RecordBatch.from_pydict(
                    {
                        "word": pa.array([asked[k].decode("latin-1") for k in own], pa.string()),
                        "n_near": pa.array(count, pa.int64()),
                        "form": pa.array([stored[k].decode("latin-1") for k in best], pa.string()),
                        "form_n": pa.array(cell.n[best], pa.int64()),
                    }
                )


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (word, n) with near words: ``n_near``, and the most frequent as ``form``.

    Near words differ by exactly one inserted, deleted or replaced letter. Of
    equally frequent ones the first in code-point order counts.
    """
    total = words.count()
    chosen = F.pmod(F.xxhash64("word"), F.lit(max(total, 1))) < SAMPLED_WORDS
    counts = letter_counts(_latin(words.where(chosen).toPandas()["word"]))
    cells = min(-(-total // WORDS_PER_CELL), SAMPLED_WORDS // SAMPLED_PER_CELL)
    tree = build(counts, max(1, len(counts) // max(1, cells)), whole=True)
    for number, leaf in enumerate(leaves(tree)):
        leaf.number, leaf.rows = number, leaf.rows[:0]

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = _latin(batch.column(0).to_pylist())
                lengths, points = np.array([len(w) for w in words], np.int32), letter_counts(words)
                for reach in (0, 2):  # a word is stored in the cell that holds it
                    for leaf, at in search(tree, points, reach):
                        place = np.full(len(at), leaf.number, np.int32)
                        length = lengths[at] if reach else np.zeros(len(at), np.int32)
                        columns = [pa.array(place), pa.array(length), *batch.take(pa.array(at)).columns]
                        yield pa.RecordBatch.from_arrays(columns, ["cell", "length", "word", "n"])

    # Length 0 marks stored words: they come first in their cell, then those to look up, one length after the other.
    placed = words.select("word", "n").mapInArrow(dealt, "cell int, length int, word string, n long")
    placed = placed.repartition("cell").sortWithinPartitions("cell", "length")
    found = placed.mapInArrow(_compared, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): where following ``form`` from word to word ends.

    Each pass doubles the steps taken. A form is at least twice as frequent as
    its word, so there are no circles, and a handful of passes is enough.
    """
    found = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("_ahead"))
        step = found.join(ahead, "root", "left")
        step = step.select("word", F.coalesce("_ahead", "root").alias("root"), F.col("_ahead").isNotNull().alias("moved"))
        step = materialize(step, "roots")
        found = step.drop("moved")
        if step.where("moved").isEmpty():
            return found


def spelling_forms(words: DataFrame) -> DataFrame:
    """Group the distinct ``words`` (``word`` in Latin letters, ``n`` uses) by spelling.

    A word's ``form`` is its most frequent near word if that is used at least
    twice as often, else null, and ``form_n`` is how often. ``root`` is where
    the forms lead in the end, the word itself if it has none. ``n_near`` counts
    its near words. Returns one row per word; an empty table gives an empty one.
    """
    words = materialize(words.select("word", "n"), "words")
    found = words.join(near_words(words), "word", "left")
    rare = F.col("form_n") >= 2 * F.col("n")
    found = found.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(rare, F.col("form")).alias("form"),
        F.when(rare, F.col("form_n")).alias("form_n"),
    )
    found = materialize(found, "forms")
    ends = found.join(roots(found.where("form IS NOT NULL")), "word", "left")
    return ends.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
