"""Exact copies, near copies, repeated passages and near vectors against brute force on small made-up rows."""

import hashlib
import random
import re

import numpy as np

from scanprep.llm import exact, minhash, repeats, vectors
from scanprep.llm.components import components

rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
BASE = rng.choices(WORDS, k=120)


def changed(words, n):
    out = list(words)
    for i in rng.sample(range(len(out)), n):
        out[i] = rng.choice(WORDS)
    return " ".join(out)


# Null, empty, blank, short, repeated rows, copies, near copies and a long text.
ROWS = [(9, None), (1, ""), (2, " \n"), (3, "one Two"), (4, "ONE two"), (4, "ONE two"), (5, " ".join(BASE)),
        (6, "\t".join(BASE)), (7, changed(BASE, 2)), (8, changed(BASE, 4)), (10, changed(BASE, 30)),
        (11, " ".join(rng.choices(WORDS, k=5000))), (12, "é" * 60), (13, "é" * 60)]  # made up
ROWS += [(20 + i, changed(BASE, 3)) for i in range(12)]


def test_combined_fingerprints_equal_the_whole():
    data = np.frombuffer(rng.randbytes(5000), np.uint8)
    for cut in (1, 100, 4999):
        first, second = exact.chunk_fingerprint(data[:cut]), exact.chunk_fingerprint(data[cut:])
        assert exact.combine(first, second, len(data) - cut) == exact.chunk_fingerprint(data)


def test_exact_groups(docs):
    found = exact.exact_groups(docs(ROWS)).collect()
    same = {}
    for key, text in ROWS:
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(key)
    expected = sorted((k, min(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in same.items() for k in ids)
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == expected
    assert sum(r["kept"] for r in found) == len(same)
    kept = exact.distinct_texts(docs(ROWS))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(ids) for ids in same.values())


def brute_components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_groups(docs):
    sets = {}
    for key, text in ROWS:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = brute_components(sets, linked)
    found = minhash.near_groups(docs(ROWS)).collect()
    assert len(found) == len(ROWS)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        (k, len(s), root[k], root[k] == k) for k, s in sets.items()
    }
    assert minhash.near_groups(docs([])).count() == 0


def test_repeated_passages(docs):
    rows = [*{k: (k, t) for k, t in ROWS}.values()]
    earlier, expected = set(), {}
    for key, text in sorted(rows):
        data = (text or "").encode()
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        covered = {i + j for i, w in enumerate(own) if w in earlier for j in range(50)}
        earlier.update(own)
        expected[key] = bytes(b for i, b in enumerate(data) if i not in covered)
    found = repeats.repeated_passages(docs(rows)).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == expected
    assert repeats.repeated_passages(docs([])).count() == 0


def test_copies_are_matched_by_runs_not_by_bytes(docs, monkeypatch):
    stored = []
    write = repeats.materialize
    monkeypatch.setattr(repeats, "materialize", lambda df, name: stored.append(write(df, name)) or stored[-1])
    text = " ".join(rng.choices(WORDS, k=6000))  # made up
    found = repeats.repeated_passages(docs([(1, text), (2, text), (3, "x" * 500), (4, "x" * 300 + text)])).collect()
    assert {r["doc_id"]: len(r["kept"]) for r in found} == {1: len(text), 2: 0, 3: 500, 4: 0}
    assert sum(df.count() for df in stored) < len(text) / 4


def test_near_vectors(spark):
    g = np.random.default_rng(1)
    centres = g.normal(size=(6, 16))
    made = [(i, (centres[i % 6] + g.normal(size=16) * 0.09).tolist()) for i in range(60)]
    odd = [(100, None), (101, []), (102, [0.0] * 16), (103, [float("nan")] * 16), (104, [None] * 16), (105, made[3][1])]
    found = vectors.near_vectors(spark.createDataFrame(made + odd, "vec_id long, embedding array<float>"))
    real = {k: np.array(v, np.float32).astype(float) for k, v in [*made, odd[-1]]}
    near = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95
    linked = [(a, b) for a in real for b in real if a < b and near(real[a], real[b])]
    root = brute_components([k for k, _ in made + odd], linked)
    expected = {(k, sum(k in pair for pair in linked), root[k]) for k in root}
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in found.collect()} == expected


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 101)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r["id"], r["component_id"]) for r in found} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
