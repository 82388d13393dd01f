"""Encoding by backtracking gives the ids of the library; decoding gives its text."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from scanprep.llm import pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=FILE)
# Made-up fragments that meet the model's special cases.
PARTS = ["the", "Hello", " ", "  ", " " * 17, "▁", "\n", "\t", "\xa0", "　", "été", "ß", "日本語", "́", "😀", "<s>", "<0x0A>",
         "</s>", "aaaa", "12.5", "://", "\x00", "ing", "tion", "==", "----", "ﬁ", "ing the", "İ"]


@settings(max_examples=600, deadline=None)
@given(text=st.lists(st.sampled_from(PARTS) | st.text(max_size=4), max_size=25).map("".join))
def test_same_ids_as_the_library(text):
    encoder = pieces.encoder(FILE)
    assert np.frombuffer(encoder(text), "<u4").tolist() == LIBRARY.encode(text)


def test_long_text_without_blanks():
    text = "abcabcaab" * 30_000 + "日本" * 5_000
    assert np.frombuffer(pieces.encoder(FILE)(text), "<u4").tolist() == LIBRARY.encode(text)


def test_tables_round_trip(spark, docs):
    texts = {1: None, 2: "", 3: "two  words\n", 4: "x" * 100_000, 5: " née "}
    encoded = pieces.encode(docs([*texts.items(), (5, texts[5])]), FILE)
    found = pieces.decode(encoded, FILE).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 2, 3, 4, 5, 5]
    for r in found:
        ids = LIBRARY.encode(texts[r["doc_id"]] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["text"] == LIBRARY.decode(ids)
    bare = pieces.encode(docs([(1, None)]), FILE, begin=False, end=False)
    assert [(r["ids"], r["text"]) for r in pieces.decode(bare, FILE).collect()] == [(b"", "")]
    assert pieces.encode(docs([]), FILE).count() == 0


@settings(max_examples=200, deadline=None)
@given(text=st.text("ab▁", max_size=40) | st.text("inthe", max_size=60))
def test_uncut_text_gives_the_same_pieces(text):
    encoder = pieces.encoder(FILE)
    assert encoder.split(text) == encoder.joined(text)
