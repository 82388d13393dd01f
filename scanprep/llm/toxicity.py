"""Toxic text by compression distance: which of two zstandard dictionaries makes a text shorter.

The ordinary dictionary holds the commonest words of texts labelled ordinary.
The toxic one holds the same, preceded by the word beginnings that set toxic
texts apart, so that both treat ordinary words alike. Each word of a text is
one window, compressed with either dictionary between two copies of a common
phrase, as UTF-16 so that even a short word is worth more bytes than the
reference that stands for it. The bytes that the toxic dictionary saves, in
the best window and in all, become a probability by a logistic curve fitted on
labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanprep.llm.labelled import labelled_sample

PER_CLASS = 1000  # labelled texts of each class that the dictionaries and the curve are fitted on
BACKGROUND = 30_000  # ordinary texts that telling words are held against
COMMON_WORDS = 1500
PHRASE_WORDS = 6
LEVEL = 9
LONGEST = 12  # letters of a telling word beginning
TIMES_RARER = 20  # in ordinary texts
WINDOW_CHARS = 32
MAX_REMEMBERED = 1_000_000  # windows whose savings a worker remembers, about 100 bytes each

_words = re.compile(r"[^\x20\x09-\x0D]+").findall


def windows(text: str | None) -> list[str]:
    """The words of a text in lower case; very long ones in pieces."""
    words = _words((text or "").lower())
    if max(map(len, words), default=0) <= WINDOW_CHARS:
        return words
    return [w[at : at + WINDOW_CHARS] for w in words for at in range(0, len(w), WINDOW_CHARS)]


def beginnings(word: str) -> list[str]:
    """Up to ``LONGEST`` letters; the blank after a short word tells it from longer ones."""
    return [f"{word} "[:n] for n in range(1, min(len(word) + 1, LONGEST) + 1)]


def fresh_words(texts: list[str]) -> list[set[str]]:
    """The words of each text, without those that an earlier text has in the same run of five words, as copies do."""
    seen, out = set(), []
    for text in texts:
        words = windows(text)
        padded = ["", "", *words, "", ""]
        places = [hash(tuple(padded[at : at + 5])) for at in range(len(words))]
        out.append({w for w, place in zip(words, places) if place not in seen})
        seen.update(places)
    return out


def telling_beginnings(toxic: list[set[str]], usual: Callable[[set[str]], tuple[Counter, int]]) -> list[str]:
    """Every word beginning that is much rarer in ordinary texts, and in more toxic ones than chance explains.

    ``usual`` counts the ordinary texts that have each of some beginnings, and
    all ordinary texts. The most telling beginning is taken first; the words
    that it begins no longer count for others, while their texts do.
    """
    spread = Counter(b for words in toxic for b in {b for w in words for b in beginnings(w)})
    common, texts = usual({b for b, n in spread.items() if n > 1})
    share = len(toxic) / max(1, len(toxic) + texts)

    def telling(b: str, n: int) -> bool:
        u = common[b]
        if n < 2 or n * texts <= TIMES_RARER * u * len(toxic):
            return False
        # Bound on the chance that so many of the texts with an equally common beginning are toxic.
        surprise = n * math.log(n / (n + u) / share) + (u * math.log(u / (n + u) / (1 - share)) if u else 0)
        return surprise > math.log(len(spread))

    rare = {b for b, n in spread.items() if telling(b, n)}
    left, found = [{w for w in words if not rare.isdisjoint(beginnings(w))} for words in toxic], []
    while True:
        counts = Counter(b for words in left for b in {b for w in words for b in beginnings(w)} & rare)
        counts = {b: n for b, n in counts.items() if telling(b, n)}
        if not counts:
            return found
        best = max(counts, key=lambda b: (counts[b] * math.log((counts[b] + 0.5) / (common[b] + 0.5) * texts), len(b), b))
        found.append(best)
        left = [{w for w in words if not f"{w} ".startswith(best)} for words in left]


def usual_beginnings(docs: DataFrame, labels: DataFrame, wanted: set[str], most: int = BACKGROUND) -> tuple[Counter, int]:
    """How many of at most ``most`` ordinary texts have each beginning in ``wanted``, and how many texts that are."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)  # from the words of `PER_CLASS` texts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, known = Counter(), {}
        for batch in batches:
            for text in batch.column("text").to_pylist():
                own = set(windows(text))
                known.update((w, shared.value.intersection(beginnings(w))) for w in own - known.keys())
                found.update(set().union(*(known[w] for w in own)))
                found[""] += 1
                if len(known) > MAX_REMEMBERED:
                    known.clear()
        columns = [pa.array(list(found.keys()), pa.string()), pa.array(list(found.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["beginning", "n"])

    ordinary = labelled_sample(docs, labels.where("label = 0"), most)
    counts = ordinary.mapInArrow(count, "beginning string, n long").groupBy("beginning").agg(F.sum("n").alias("n"))
    found = Counter(dict(counts.toPandas().itertuples(index=False)))  # at most as many as are wanted
    return found, found.pop("", 0)


@dataclass
class Distance:
    """Both dictionaries' texts and the curve; compressors are made where they are used."""

    ordinary: str
    toxic: str
    phrase: str
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)
    known: dict[str, int] = field(default_factory=dict)

    @cached_property
    def compressors(self) -> list:
        import zstandard as zs

        plain = {"write_content_size": False, "write_dict_id": False, "write_checksum": False}
        options = zs.ZstdCompressionParameters.from_level(LEVEL, **plain)
        raw = [t.encode("utf-16-le", "replace") for t in (self.ordinary, self.toxic)]
        held = [zs.ZstdCompressionDict(data, dict_type=zs.DICT_TYPE_RAWCONTENT) for data in raw]
        return [zs.ZstdCompressor(dict_data=d, compression_params=options) for d in held]

    def saved(self, text: str | None) -> np.ndarray:
        """Bytes that the toxic dictionary saves in each window."""
        own, known = windows(text), self.known
        new = list({w for w in own if w not in known})
        if new:
            if len(known) > MAX_REMEMBERED:
                known.clear()
                new = list(set(own))
            framed = [f" {self.phrase} {w} {self.phrase} ".encode("utf-16-le", "replace") for w in new]
            plain, toxic = ([len(s) for s in c.multi_compress_to_buffer(framed, threads=0)] for c in self.compressors)
            known.update(zip(new, map(int.__sub__, plain, toxic)))
        return np.fromiter(map(known.__getitem__, own), np.int64, len(own))

    def evidence(self, text: str | None) -> tuple[float, float]:
        """The most bytes saved in a window, and the logarithm of all that are saved beyond one a window."""
        saved = self.saved(text)
        return float(max(saved.max(initial=0), 0)), float(np.log1p(np.maximum(saved - 1, 0).sum()))

    def score(self, text: str | None) -> float:
        most, total = self.evidence(text)
        return 1 / (1 + math.exp(-min(50.0, max(-50.0, self.curve[0] + self.curve[1] * most + self.curve[2] * total))))

    def __getstate__(self) -> dict:
        return {"ordinary": self.ordinary, "toxic": self.toxic, "phrase": self.phrase, "curve": self.curve, "known": {}}


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, slightly held back so that separable classes stay finite."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        slope = x.T @ (p - y) + 0.1 * w
        w = w - np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3), slope)
    return tuple(map(float, w))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Distance:
    """From at most ``per_class`` documents of each ``label`` in ``labels`` (doc_id, label; 1 is toxic)."""
    rows = labelled_sample(docs, labels, per_class).collect()
    texts = {y: sorted((r["text"] or "" for r in rows if r["label"] == y)) for y in (0, 1)}
    words = {y: [set(windows(t)) for t in texts[y]] for y in texts}
    common = [w for w, _ in sorted(Counter(w for own in words[0] for w in own).items(), key=lambda x: (-x[1], x[0]))]
    usual = " ".join(common[:COMMON_WORDS][::-1])
    phrase = " ".join(common[:PHRASE_WORDS][::-1])
    found = telling_beginnings(fresh_words(texts[1]), lambda wanted: usual_beginnings(docs, labels, wanted))
    telling = " ".join(b.strip() for b in reversed(found))
    model = Distance(f" {usual} {phrase} ", f" {telling} {usual} {phrase} ", phrase)
    if texts[0] and texts[1]:
        evidence = np.array([model.evidence(t) for y in (0, 1) for t in texts[y]])
        model.curve = _curve(evidence, np.repeat([0.0, 1.0], [len(texts[0]), len(texts[1])]))
    return model


def score(docs: DataFrame, model: Distance, into: str = "score") -> DataFrame:
    """Add ``into``: 0 to 1, higher when the toxic dictionary compresses ``text`` better.

    Null and empty texts have no windows and get the curve's lowest value; a
    model fitted without both labels gives 0.5 to all. Other columns and all
    rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand words

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.score(t) for t in batch], dtype="float64")

    return docs.withColumn(into, scored("text"))
