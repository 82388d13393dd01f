"""Spelling variants against comparing every two words."""

import random
import re
from collections import Counter

from scanprep.llm import variants


def edits(a: str, b: str) -> bool:
    """Exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(words: dict[str, int]) -> dict[str, tuple]:
    found = {}
    for word, n in words.items():
        near = sorted((-m, other) for other, m in words.items() if edits(word, other))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        found[word] = (form, n, len(near), words.get(form))

    def root(word):
        return root(found[word][0]) if found[word][0] else word

    return {word: (own[0], root(word), *own[1:]) for word, own in found.items()}


def rows(df):
    return {r["word"]: tuple(r)[1:] for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect()}


def test_forms_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(variants, "WORDS_PER_CELL", 60)  # many cells, so that words meet across their borders
    rng = random.Random(5)
    words = {"".join(rng.choices("abcéÀz", k=rng.choice((5, 6, 7)))): rng.choice((3, 4, 9, 40, 900)) for _ in range(900)}
    words |= {"a" * 300: 3, "a" * 299 + "b": 7, "a" * 301: 7, "ÿ" * 5: 1}
    found = rows(variants.spelling_forms(spark.createDataFrame([*words.items()], "word string, n long")))
    assert found == plain(words)
    assert any(own[0] and own[1] != own[0] for own in found.values())


def test_words_of_whole_texts(spark, docs):
    texts = [None, "", "Große GROSSE große_groß", "École ecole, École\nécole " * 2, "x" * 5000, "naïve" * 3, "naïve-naïve"]
    counted = variants.count_words(docs([*enumerate(texts), (4, texts[4])]), min_length=5, min_count=2)
    every = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in [*texts, texts[4]] for w in
                    re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {r["word"]: r["n"] for r in counted.collect()} == {w: n for w, n in every.items() if len(w) > 4 and n > 1}
    assert variants.spelling_forms(variants.count_words(docs([]))).count() == 0
