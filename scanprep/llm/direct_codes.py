"""Directly addressable codes: variable-length integers with random access.

Each id is cut into 8-bit chunks, lowest first. Level 0 holds the first chunk
of every id and a bitmap telling which ids go on; level 1 holds the second
chunk of those only, and so forth. A rank directory counts the set bits before
every block of 512, so the place of an id's next chunk is found from one
directory entry and one block of the bitmap, and any id is read without
decoding the ids around it.
"""

from __future__ import annotations

import numpy as np

BLOCK_BITS = 512
_BLOCK_BYTES = BLOCK_BITS // 8


def encode(ids: np.ndarray) -> list[tuple[bytes, bytes, bytes]]:
    """Levels of (chunks, continuation bitmap, rank directory); no ids give no levels."""
    levels = []
    rest = np.asarray(ids, dtype=np.uint32)
    while len(rest):
        high = rest >> 8
        goes_on = high > 0
        bitmap = np.packbits(goes_on, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), _BLOCK_BYTES), dtype=np.uint32)
        ranks = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype("<u4")
        levels.append(((rest & 255).astype(np.uint8).tobytes(), bitmap.tobytes(), ranks.tobytes()))
        rest = high[goes_on]
    return levels


class DirectCodes:
    """Reads ids out of the levels that ``encode`` returns."""

    def __init__(self, levels):
        self.levels = [
            (np.frombuffer(c, np.uint8), np.frombuffer(b, np.uint8), np.frombuffer(r, "<u4")) for c, b, r in levels
        ]

    def _rank(self, level: int, place: int) -> int:
        """Set bits before ``place`` in the bitmap of ``level``."""
        chunks, bitmap, ranks = self.levels[level]
        if place >= len(chunks):
            return len(self.levels[level + 1][0]) if level + 1 < len(self.levels) else 0
        block = place // BLOCK_BITS
        part = bitmap[block * _BLOCK_BYTES : place // 8 + 1].copy()
        part[-1] &= (1 << (place % 8)) - 1
        return int(ranks[block]) + int(np.bitwise_count(part).sum())

    def __getitem__(self, place: int) -> int:
        """The id at ``place``."""
        value, shift = 0, 0
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            value |= int(chunks[place]) << shift
            if not bitmap[place // 8] >> (place % 8) & 1:
                break
            place, shift = self._rank(level, place), shift + 8
        return value

    def slice(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """The ids from ``start`` up to ``end``; only their own chunks are read."""
        if end <= start:
            return np.zeros(0, np.uint32)
        chunks, bitmap, _ = self.levels[level]
        out = chunks[start:end].astype(np.uint32)
        bits = np.unpackbits(bitmap[start // 8 : (end + 7) // 8], bitorder="little")
        goes_on = np.flatnonzero(bits[start % 8 : start % 8 + end - start])
        if len(goes_on):
            first = self._rank(level, start)
            out[goes_on] |= self.slice(first, first + len(goes_on), level + 1) << 8
        return out
