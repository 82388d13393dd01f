"""Text quality by votes of the most similar labelled documents.

A document is described by how often each pair of neighbouring character
classes occurs (lower and upper case, digits, blanks, each punctuation sign)
and how much it repeats itself. A truncated singular value decomposition of
the weighted counts of a labelled sample gives a latent space; every document
is compared by cosine with all labelled vectors, block by block, and its
nearest neighbours vote with weights that rise with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanprep.llm.labelled import labelled_sample

PER_CLASS = 2000  # labelled documents of each class that vote
DIMENSIONS = 32
NEIGHBOURS = 15
SHARPNESS = 4  # power of the similarity in a vote
BLOCK = 1024  # documents compared at a time

CLASSES = 48
PAIRS = CLASSES * CLASSES
FEATURES = PAIRS + 4


def _classes() -> np.ndarray:
    """Class of each byte of UTF-8: letters, digits and blanks in groups, each punctuation sign by itself."""
    out = np.zeros(256, np.int64)
    out[128:], out[ord("a") : ord("z") + 1], out[ord("A") : ord("Z") + 1] = 1, 2, 3
    out[ord("0") : ord("9") + 1], out[ord("\n")], out[ord(" ")] = 4, 5, 6
    signs = [b for b in range(33, 127) if not chr(b).isalnum()]
    out[signs] = 7 + np.arange(len(signs))
    return out


CLASS_OF = _classes()


def features(text: str | None) -> np.ndarray:
    """Counts of class pairs, and of words and lines that repeat earlier ones; zeros for no text."""
    text = text or ""
    kinds = CLASS_OF[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    counts = np.bincount(kinds[:-1] * CLASSES + kinds[1:], minlength=FEATURES).astype(np.float32)
    words, lines = text.split(), text.split("\n")
    counts[PAIRS:] = (
        sum(map(eq, words, words[1:])),
        sum(map(eq, words, words[2:])),
        len(words) - len(set(words)),
        len(lines) - len(set(lines)),
    )
    return counts


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1)):
            row = {"counts": [features(text.as_py()).tobytes()], "label": pa.array([label.as_py()], pa.int32())}
            yield pa.RecordBatch.from_pydict(row)


@dataclass(frozen=True)
class Neighbours:
    """Labelled documents in the latent space."""

    weights: np.ndarray
    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        latent = (_weighted(counts, self.weights) - self.mean) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 in the neighbours' votes; 0.5 when nobody votes."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosines = self.project(counts) @ self.vectors.T
        n = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, n - 1, axis=1)[:, :n]
        votes = np.maximum(np.take_along_axis(cosines, nearest, 1), 1e-6).astype(np.float64) ** SHARPNESS
        return (votes * self.labels[nearest]).sum(1) / votes.sum(1)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    total = np.maximum(counts[:, :PAIRS].sum(1, keepdims=True), 1)
    return np.sqrt(counts / total) * weights


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Neighbours:
    """From at most ``per_class`` documents of each ``label`` in ``labels`` (doc_id, label)."""
    sample = labelled_sample(docs, labels.withColumn("label", F.col("label").cast("int")), per_class)
    rows = sample.mapInArrow(_features_of, "counts binary, label int").toPandas()
    rows = rows.sort_values(["label", "counts"])  # the order of rows that tasks return can vary
    counts = np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, FEATURES)
    if not len(rows):
        return Neighbours(*(np.zeros(0, np.float32),) * 5)
    labels = rows["label"].to_numpy(np.float64)
    del rows
    weights = (np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 0.3).astype(np.float32)
    weighted = _weighted(counts, weights)
    mean, met = weighted.mean(0), np.flatnonzero(counts.any(axis=0))  # most class pairs never occur
    weighted = weighted[:, met] - mean[met]
    axes = np.zeros((FEATURES, min(DIMENSIONS, len(met))), np.float32)
    axes[met] = np.linalg.eigh(weighted.T @ weighted)[1][:, : -DIMENSIONS - 1 : -1]
    del weighted
    model = Neighbours(weights, mean, axes, np.zeros(0), np.zeros(0))
    return Neighbours(weights, mean, axes, model.project(counts), labels)


def score(docs: DataFrame, model: Neighbours, into: str = "score") -> DataFrame:
    """Add ``into``: 0 to 1, higher when documents labelled 1 are nearer.

    Only ``text`` matters. Null and empty texts are scored like any other, by
    their empty description. Other columns and all rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample's size

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            blocks = [batch.iloc[at : at + BLOCK] for at in range(0, len(batch), BLOCK)]
            found = [shared.value.score(np.array([features(t) for t in block])) for block in blocks]
            yield pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return docs.withColumn(into, scored("text"))
