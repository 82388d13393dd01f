"""SentencePiece byte-pair models: exact encoding by backtracking, and decoding.

Such a model joins the best-scored pair of neighbouring pieces until no two of
them make a piece. The same result comes from left to right: take the longest
piece that matches (an Aho-Corasick automaton finds all matches of a text in
one pass), provided that it may follow the piece before it, else a shorter one,
else go back. Two pieces may follow each other exactly when joining their
letters anew gives the same two pieces. How a text's start is spelt is settled
alone by the pieces up to there, so a place that led nowhere once never needs
another look; a bit per place remembers those.

Texts are cut where no piece reaches across, and each part is encoded once per
worker and looked up from then on. The tests compare the ids with the
library's own encoding of the uncut text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
# Parts remembered by one worker process, about 200 bytes each; beyond it the memory starts afresh.
MAX_REMEMBERED = 250_000
LONGEST_REMEMBERED = 64
LATIN = "A-Za-zÀ-ÖØ-öø-ʯ"
# Texts are cut into words of Latin letters and what stands between them, each with the spaces before it.
_parts = re.compile(rf"{SPACE}*[{LATIN}]+|{SPACE}*[^{LATIN}{SPACE}\n\t]+|{SPACE}+|[\n\t]").findall


@lru_cache(maxsize=2)
def processor(path: str):
    """The library's own reading of a model file, once per worker process."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


class PieceEncoder:
    """Texts to ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        import ahocorasick

        self.model = model = processor(path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(f"{path} cannot spell unknown characters as bytes")
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        other = [i for i in range(len(pieces)) if model.is_control(i) or model.is_byte(i) or model.is_unknown(i)]
        self.ids = {pieces[i]: i for i in set(range(len(pieces))).difference(other)}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        # A model with pieces that reach across the cuts gets its texts whole.
        self.cut = _parts if all(len(_parts(p)) == 1 for p in self.ids) else lambda text: [text]
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1 and self.joined(piece) == [piece]:  # others never come out of joining
                self.matches.add_word(piece, len(piece))
        self.matches.make_automaton()
        self.follows = lru_cache(maxsize=250_000)(lambda a, b: self.joined(a + b) == [a, b])
        self.known: dict[str, bytes] = {}

    def joined(self, text: str) -> list[str]:
        """The pieces of a short text by the model's own rule: join the best pair, the first of equals, and go on."""
        parts = list(text)
        while True:
            pairs = [(self.scores.get(a + b), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            best = max((p for p in pairs if p[0] is not None), default=None)
            if best is None:
                return parts
            at = -best[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def split(self, text: str) -> list[str]:
        """The pieces of a text of any length; characters that the model lacks are pieces of their own."""
        if not text:
            return []
        size, follows = len(text), self.follows
        # Bit k of a place: a piece of k characters starts there.
        lengths = array("Q", [2]) * size
        for end, length in self.matches.iter(text):
            lengths[end - length + 1] |= 1 << length
        failed = bytearray(size // 8 + 1)
        start, last, left, found = 0, "", lengths[0], []
        while start < size:
            while left:
                length = left.bit_length() - 1
                left ^= 1 << length
                end = start + length
                piece = text[start:end]
                if not failed[end >> 3] >> (end & 7) & 1 and (not start or follows(last, piece)):
                    found.append((piece, left))
                    start, last, left = end, piece, lengths[end] if end < size else 0
                    break
            else:  # nothing fits here: take back the piece before and try a shorter one
                failed[start >> 3] |= 1 << (start & 7)
                piece, left = found.pop()
                start, last = start - len(piece), found[-1][0] if found else ""
        return [piece for piece, _ in found]

    def _part(self, part: str) -> bytes:
        pieces = self.split(part)
        ids = list(map(self.ids.get, pieces))
        if None in ids:
            spelt = ([self.bytes[b] for b in p.encode()] if i is None else [i] for p, i in zip(pieces, ids))
            ids = [i for own in spelt for i in own]
        found = array("I", ids).tobytes()
        if len(part) <= LONGEST_REMEMBERED:
            self.known[part] = found
        return found

    def __call__(self, text: str | None) -> bytes:
        """The ids of one text, joined; a null or empty text has none."""
        if not text:
            return b""
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        known = self.known.get
        return b"".join([known(part) or self._part(part) for part in self.cut(self.model.normalize(text))])


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder per model file and worker process."""
    return PieceEncoder(path)


def encode(docs: DataFrame, path: str, key: str = "doc_id", begin: bool = True, end: bool = True) -> DataFrame:
    """Encode every whole ``text`` with the model file ``path``: one row (``key``, ``ids``) per row of ``docs``.

    ``ids`` holds little-endian unsigned 32-bit integers, with the model's ids
    for the begin and the end of a text if wanted. Null and empty texts have
    those alone. Rows that repeat a key stay apart, an empty table gives an
    empty one, and other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(path)
        first = np.array([pieces.model.bos_id()] * begin, "<u4").tobytes()
        last = np.array([pieces.model.eos_id()] * end, "<u4").tobytes()
        for batch in batches:
            ids = pa.array([first + pieces(text.as_py()) + last for text in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], [key, "ids"])

    return docs.select(key, "text").mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """Turn ``ids`` back into texts: one row (``key``, ``ids``, ``text``) per row; without ids the text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = processor(path)
        for batch in batches:
            ids = (np.frombuffer(i.as_py() or b"", "<u4").tolist() for i in batch.column(1))
            texts = pa.array([model.decode(i) if i else "" for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [key, "ids", "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "ids").mapInArrow(run, f"`{key}` {kind}, ids binary, text string")
