"""Token stores, packing, personal data, scores and mixing on small made-up rows."""

import os
import random
import re

import numpy as np
from tokenizers import Tokenizer

from scanprep.llm import direct_codes, mixing, packing, pii, quality, token_store, toxicity
from scanprep.session import run_dir

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
rng = random.Random(3)
TEXTS = [None, "", "a", "Hello there.\n", "x y " * 3000, "same", "same"]
ROWS = list(enumerate(TEXTS)) + [(5, "same")]


def test_any_id_is_read_without_its_neighbours():
    ids = np.array(rng.choices([0, 255, 256, 70000, 2**31], k=3000), np.uint32)
    codes = direct_codes.DirectCodes(direct_codes.encode(ids))
    assert [codes[i] for i in range(len(ids))] == ids.tolist()
    assert (codes.slice(500, 1777) == ids[500:1777]).all()


def test_token_store_round_trip(spark, docs):
    path, tokenizer = run_dir(spark, "tokens"), Tokenizer.from_file(BYTES)
    token_store.write_store(docs(ROWS), path, BYTES, 0)
    expected, every = [], []
    for key, text in sorted(ROWS, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((key, len(every), ids))
        every += ids
    found = token_store.read_documents(spark, path, with_ids=True).collect()
    assert sorted((r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found) == expected
    assert token_store.token_at(spark, path, 100) == every[100]


def test_packing_is_gapless_and_keeps_every_token(docs):
    pieces = packing.token_pieces(docs(ROWS), BYTES, 1, size=64, with_ids=True)
    packed = packing.pack(pieces, size=64)
    rows = packed.collect()
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in places.values():
        ends = np.cumsum([0] + [n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(places) == -(-sum(r["length"] for r in rows) // 64)
    assert sum(len(r["ids"]) for r in packing.sequences(packed).collect()) == 4 * sum(r["length"] for r in rows)
    assert packing.pack(packing.token_pieces(docs([]), BYTES, 1)).count() == 0


def test_personal_data(docs):
    # All of it made up; the card and account numbers only satisfy their checksums.
    text = "é mail a.b@c.de, card 4111 1111 1111 1111 not 4111 1111 1111 1112, 1.2.3.400 1.2.3.4 +1 (555) 123-4567 "
    text += "bank GB82 WEST 1234 5698 7654 32 and Token = \"0a1b2c3d4e5f\""
    found = {r["doc_id"]: r["pii"] for r in pii.find_spans(docs([(1, text), (2, None), (3, "7" * 5000)])).collect()}
    spans = [(s["kind"], text[s["start"] : s["end"]]) for s in found[1]]
    assert spans == [("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567"),
                     ("iban", "GB82 WEST 1234 5698 7654 32"), ("secret", 'Token = "0a1b2c3d4e5f')]
    assert found[2] == found[3] == []


def test_scores_separate_held_out_texts(spark, docs):
    # Made-up texts: shouting is poor quality, and "zorkish" stands for an insult.
    words = ["".join(rng.choices("aeioubcd", k=5)) for _ in range(300)]
    plain = [" ".join(rng.choices(words, k=60)) for _ in range(80)]
    marked = [" ".join([*rng.choices(words, k=30), "zorkish", *rng.choices(words, k=30)]) for _ in range(80)]
    rows = list(enumerate(plain + marked + [t.upper() + "!!" for t in plain] + [None, ""]))
    known = spark.createDataFrame([(i, i // 80 % 2) for i in range(160) if i % 4], "doc_id long, label int")
    found = {r["doc_id"]: r["score"] for r in toxicity.score(docs(rows), toxicity.fit(docs(rows), known)).collect()}
    assert all((found[i] >= 0.5) == (i >= 80) for i in range(0, 160, 4)) and len(found) == len(rows)
    known = spark.createDataFrame([(i, int(i < 160)) for i in range(240) if i % 4], "doc_id long, label int")
    found = {r["doc_id"]: r["score"] for r in quality.score(docs(rows), quality.fit(docs(rows), known)).collect()}
    assert all((found[i] >= 0.5) == (i < 160) for i in range(0, 240, 4)) and len(found) == len(rows)


def test_an_insult_that_mostly_stands_beside_a_commoner_one_counts_alone(spark, docs):
    # Made-up words: every "grumbolt" and "qix" of the labelled texts comes with a "zorkish".
    words = [f"{a}{b}" for a in ("mel", "tor", "san", "vi") for b in ("da", "lo", "ren", "tis", "q")]
    plain = [" ".join(rng.choices(words, k=60)) for _ in range(160)]
    marked = [f"{t} zorkish {t[:30]} {'grumbolt qix' if i % 2 else ''} {t[30:]}" for i, t in enumerate(plain[:80])]
    rows = list(enumerate(plain[80:] + marked + [f"{t} grumbolt {t}" for t in plain[:5]]))
    known = spark.createDataFrame([(i, i // 80) for i in range(160)], "doc_id long, label int")
    model = toxicity.fit(docs(rows), known)
    assert {"zorkish", "grumbolt", "qix"} <= set(model.toxic.split())
    assert all(r["score"] >= 0.5 for r in toxicity.score(docs(rows[160:]), model).collect())


def test_quotas_equal_handing_out_blocks_one_by_one():
    for _ in range(200):
        votes = [rng.choice([0, 1, 2, 5.5, 100]) for _ in range(5)]
        seats, most, slow = rng.randint(0, 40), [rng.randint(0, 20) for _ in votes], [0] * 5
        for _ in range(seats):
            open_parties = [i for i in range(5) if votes[i] and slow[i] < most[i]]
            if open_parties:
                slow[max(open_parties, key=lambda i: (votes[i] / (2 * slow[i] + 1), -i))] += 1
        assert mixing.sainte_lague(votes, seats, most) == slow


def test_mix_meets_targets(docs):
    rows = [(i, "w " * rng.randint(0, 90), rng.choice(["a", "b", "c", None])) for i in range(400)]
    sized = docs(rows).select("doc_id", "source", mixing.n_words("text").alias("size"))
    found = mixing.mix(sized).collect()
    taken = {}
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken.setdefault((r["source"], r["target"]), []).append(r["taken"])
    assert all(abs(sum(t) - target) <= 2 * mixing.BLOCK_WORDS for (_, target), t in taken.items())
    assert sorted(mixing.mix(sized).collect()) == sorted(found)


def test_personal_data_equals_plain_patterns(docs):
    def octets(match):
        return all(int(part) <= 255 for part in match.split("."))

    def luhn(match):
        digits = [int(d) for d in re.sub("[^0-9]", "", match)][::-1]
        total = sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
        return 13 <= len(digits) <= 19 and total % 10 == 0

    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", octets),
        "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    # Made-up fragments; the card number only satisfies its checksum.
    parts = ["a.b@c.de", "@", "x@y", ".com", " ", "-", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (555) 123-4567", "+", "7",
             "0", "é", "12", ".", "😀", "word ", "%_@a.b.c@d.e", "4111-1111-1111-1112 "]
    texts = ["".join(rng.choices(parts, k=rng.choice((3, 12, 40)))) for _ in range(300)]
    texts.append(" ".join(f"mail a{i}@b{i}.com" for i in range(20_000)))
    for r in pii.find_spans(docs(list(enumerate(texts)))).collect():
        text = texts[r["doc_id"]]
        expected = [(kind, m.start(), m.end()) for kind, (pattern, check) in plain.items()
                    for m in re.finditer(pattern, text) if check(m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in r["pii"] if s["basic"]] == expected, text[:300]
