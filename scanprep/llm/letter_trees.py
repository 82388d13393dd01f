"""K-d trees over letter counts, to find words that differ by one letter.

A word is seen as the number of times that it holds each letter. Replacing a
letter changes two of the counts by one, inserting or deleting a letter changes
one, so the words one edit away lie within a distance of two, summed over the
letters. A k-d tree cuts the words in two at the letter whose counts differ
most, again and again; a search leaves out every box that is farther away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LETTERS = 32
MOST = 127
# Where each Latin-1 character counts: a to z on their own, all others share the six places left.
PLACES = np.array([c - 97 if 97 <= c <= 122 else 26 + c % 6 for c in range(256)], np.uint8)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """One row per word (Latin-1 bytes) with its letter counts; counts above 127 are lowered to it.

    Sharing a place or lowering a count never makes two words seem farther apart.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    rows = np.repeat(np.arange(len(words)), lengths)
    places = rows * LETTERS + PLACES[np.frombuffer(b"".join(words), np.uint8)]
    counts = np.bincount(places, minlength=len(words) * LETTERS)
    return np.minimum(counts, MOST).astype(np.int8).reshape(-1, LETTERS)


class Node:
    """A box of the tree: ``low`` and ``high`` bound its counts; leaves have ``rows``, others two ``parts``."""

    def __init__(self, low: np.ndarray, high: np.ndarray, rows: np.ndarray, parts: tuple[Node, ...] = ()):
        self.low, self.high, self.rows, self.parts = low, high, rows, parts


def build(counts: np.ndarray, leaf: int, whole: bool = False, rows: np.ndarray | None = None, box=None) -> Node:
    """A tree over ``counts`` with at most ``leaf`` rows a leaf, unless they are equal.

    Boxes are as tight as their rows allow, or with ``whole`` they fill the
    whole space, so that words which the tree was not built from have a leaf too.
    """
    rows = np.arange(len(counts)) if rows is None else rows
    own = counts[rows]
    if whole:
        low, high = box or (np.zeros(LETTERS, np.int8), np.full(LETTERS, MOST, np.int8))
    else:
        low, high = own.min(0), own.max(0)
    if len(rows) > leaf:
        letter = int(own.var(0).argmax())
        cut = int(np.median(own[:, letter]))
        cut -= cut == own[:, letter].max()  # both sides get some, unless all rows are equal
        left = own[:, letter] <= cut
        if 0 < left.sum() < len(rows):
            below, above = high.copy(), low.copy()
            below[letter], above[letter] = cut, cut + 1
            boxes = ((low, below), (above, high))
            parts = (build(counts, leaf, whole, r, b) for r, b in zip((rows[left], rows[~left]), boxes))
            return Node(low, high, rows[:0], tuple(parts))
    return Node(low, high, rows)


def leaves(tree: Node) -> list[Node]:
    """The leaves from left to right."""
    return [leaf for part in tree.parts for leaf in leaves(part)] if tree.parts else [tree]


def search(tree: Node, counts: np.ndarray, reach: int) -> Iterator[tuple[Node, np.ndarray]]:
    """Each leaf with the rows of ``counts`` that lie within ``reach`` of its box."""
    waiting = [(tree, np.arange(len(counts)))]
    while waiting:
        node, at = waiting.pop()
        own = counts[at]
        away = np.maximum(node.low - own, 0) + np.maximum(own - node.high, 0)
        at = at[away.sum(1, dtype=np.int16) <= reach]
        if len(at) and node.parts:
            waiting += [(part, at) for part in node.parts]
        elif len(at):
            yield node, at
