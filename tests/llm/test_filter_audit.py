"""Filter interactions against applying every order of the filters one by one."""

import re
from collections import defaultdict
from itertools import permutations

import numpy as np

from scanprep.llm import filter_audit

WORDS = re.compile("[^ \t-\r]+")


def plain(rows, labels):
    """(part, order, step) -> the counts, from the definitions."""
    first, fails = {}, []
    for key, text, _ in rows:
        first[text or ""] = min(first.get(text or "", key), key)
    for key, text, _ in rows:
        text, words = text or "", WORDS.findall(text or "")
        own = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words)}
        own |= {"C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text))}
        fails.append({f for f, bad in (own | {"E": first[text] < key}).items() if bad})
    found = defaultdict(lambda: [0] * 7)
    for part in {r[2] or "" for r in rows}:
        own = [(key, f) for (key, _, source), f in zip(rows, fails) if (source or "") == part]
        shapley = defaultdict(int)
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                shapley[letter] += len(gone)
                fail, only = sum(letter in f for _, f in own), sum(f == {letter} for _, f in own)
                lost = [sum(labels.get(k, (0, 0))[i] == 1 for k, _ in gone) for i in (0, 1)]
                found[part, "".join(order), step] = [len(left), len(gone), fail - len(gone), only, *lost]
        for (p, order, step), counts in found.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return dict(found)


def test_equals_applying_every_order(spark, docs):
    prose = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", prose, prose, prose + " #", "A" + prose.upper(), "a b " * 40, "a " * 3, prose + "\n" * 9, "a " * 3, "Σ|"]
    rows = [(i, text, (None, "x", "", "y")[i % 4]) for i, text in enumerate(texts * 3)] + [(5, texts[5], "y"), (5, "z", "y")]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 40, 3)}
    given = [(k, *v) for k, v in labels.items()] + [(7, None, None), (0, 0, 0)]
    table = spark.createDataFrame(given, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_documents(docs(rows), table).collect()
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r["part"], r["filter_order"], r["step"]): [r[c] for c in columns] for r in found} == plain(rows, labels)
    assert len(found) == 3 * 600
    assert filter_audit.audit_documents(docs([]), table).count() == 0


def test_bits_are_counted_exactly():
    rng = np.random.default_rng(2)
    for size in (0, 1, 2, 3, 8, 1000, 4099):
        words = rng.integers(0, 1 << 32, size, dtype=np.uint32)
        assert filter_audit.bit_counts(words).tolist() == [int((words >> b & 1).sum()) for b in range(32)]
