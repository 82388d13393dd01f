"""Tokenizing whole texts with a public tokenizer, remembering the words met before.

A tokenizer of the byte-pair kind treats a space as the start of the word that
follows. So a text is cut at its spaces, each word is tokenized once per worker
together with the space before it, and its ids are looked up from then on. Runs
of several spaces can be one token; texts that hold them are cut only where a
single space stands between other characters.

What is left between two spaces is often several words, such as the end of one
line and the start of the next. These tokenizers never join Latin letters with
the punctuation or line ends beside them, so each run of letters is looked up by
itself too, and goes straight to the tokenizer's model when it is new; the
normaliser and splitter have nothing to decide there. The tests compare all this
with tokenizing the uncut text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from string import ascii_letters

import numpy as np

_cut = re.compile(r"(?<=\S)(?= \S)").split
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_runs = re.compile(f"([{_LETTERS}]+)").split
# Letters, line ends and ASCII punctuation; an apostrophe can share a token with the letters after it ('s).
_plain = re.compile(rf"[{_LETTERS}\t-\r!-&(-/:-@\[-`{{-~]+").fullmatch
# Words remembered by one worker process, about 200 bytes each; beyond it the memory starts afresh.
MAX_REMEMBERED = 800_000
# Longer ones (text without spaces) are tokenized anew each time.
LONGEST_REMEMBERED = 64


class _Remembered(dict):
    """Ids by piece of text, each found by ``learn`` when it is first looked up."""

    def __init__(self, learn: Callable[[str], bytes], most: int):
        super().__init__()
        self.learn = learn
        self.most = most

    def __missing__(self, piece: str) -> bytes:
        ids = self.learn(piece)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= self.most:
                self.clear()
            self[piece] = ids
        return ids


class _Spelling(dict):
    """How the tokenizer's model spells a character, by code point; learnt from its normaliser and splitter."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def of(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def __missing__(self, code: int) -> str:
        self[code] = self.of(chr(code))
        return self[code]


class Encoder:
    """Texts to token ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        # Spark already runs a task on every core; a pool of threads for a few words at a time only burns them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.spelling = _Spelling(self.tokenizer)
        self.space = self.spelling.of(" a").removesuffix(self.spelling.of("a"))
        self.model = self.tokenizer.model.tokenize
        spelled = self.spelling.of(ascii_letters)
        self.ascii = {ascii_letters: str, ascii_letters.lower(): str.lower}.get(spelled)  # a shortcut for most words
        self.spaced = _Remembered(lambda word: self._word(word, " "), MAX_REMEMBERED * 3 // 4)
        self.unspaced = _Remembered(lambda word: self._word(word, ""), MAX_REMEMBERED // 4)
        self.signs = _Remembered(self._whole, 1000)
        self.before_letters = _Remembered(lambda signs: self._whole(f"{signs}a")[: -len(self.signs["a"])], 1000)

    def _whole(self, text: str) -> bytes:
        (encoded,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, dtype="<u4").tobytes()

    def _letters(self, word: str, space: str) -> bytes:
        """The ids of a word of Latin letters only."""
        spelled = self.ascii(word) if self.ascii and word.isascii() else word.translate(self.spelling)
        return array("I", [t.id for t in self.model(self.space + spelled if space else spelled)]).tobytes()

    def _word(self, word: str, space: str) -> bytes:
        """The ids of what stands between two spaces, with the ``space`` before it, if any."""
        if word.isalpha() and word.isascii():
            return self._letters(word, space)
        if not _plain(word):
            return self._whole(space + word)
        signs, *runs = _runs(word)
        if not runs:
            return self.signs[space + signs]
        if signs:
            ids = [self.before_letters[space + signs], self.unspaced[runs[0]]]
        elif len(runs[0]) == len(word):
            return self._letters(word, space)
        else:
            ids = [(self.spaced if space else self.unspaced)[runs[0]]]
        for signs, letters in zip(runs[1::2], runs[2::2]):
            ids += self.before_letters[signs], self.unspaced[letters]
        if runs[-1]:
            ids.append(self.signs[runs[-1]])
        return b"".join(ids)

    def __call__(self, text: str | None) -> bytes:
        """The ids of one text, joined; a null or empty text has none."""
        if not text:
            return b""
        if "  " in text:
            first, *words = _cut(text)
            words = [w[1:] for w in words]
        else:
            first, *words = text.split(" ")
        return self.unspaced[first] + b"".join(map(self.spaced.__getitem__, words))


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """One encoder per tokenizer file and worker process."""
    return Encoder(path)
