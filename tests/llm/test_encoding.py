"""Cutting texts into remembered words gives the ids of the uncut text."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scanprep.llm.encoding import Encoder

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
FOLDER = os.environ["TOKENIZER_DIR"]
ENCODERS = {name: Encoder(os.path.join(FOLDER, name)) for name in FILES}
WHOLE = {name: Tokenizer.from_file(os.path.join(FOLDER, name)) for name in FILES}

# Made-up fragments that meet the tokenizers' special cases.
PARTS = ["the", "The", " ", "  ", "\n", "\t", "\x1c", "\xa0", "'s", "n't", "'", "été", "é", "ß", "İ", "Σς", "ñ.", "...",
         "!?", "12", "3.5", "_x", "×", "日本", "́", "-", "a" * 70, "<|endoftext", "😀", "&&&", ",", "Word", "\r\n"]


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=400, deadline=None)
@given(text=st.lists(st.sampled_from(PARTS) | st.text(max_size=3), max_size=30).map("".join))
def test_same_ids_as_the_uncut_text(name, text):
    ids = np.frombuffer(ENCODERS[name](text), "<u4").tolist()
    assert ids == WHOLE[name].encode(text, add_special_tokens=False).ids


def test_null_and_empty_have_no_ids():
    assert ENCODERS[FILES[0]](None) == ENCODERS[FILES[0]]("") == b""


@pytest.mark.parametrize("name", FILES)
def test_known_words_are_not_tokenized_again_when_line_ends_join_them(name):
    encoder = Encoder(os.path.join(FOLDER, name))
    encoder("one two.\nThree four,\nfive")
    encoder.tokenizer = encoder.model = None  # whatever is new from here on fails
    text = "one four.\nfive two,\nThree"
    assert np.frombuffer(encoder(text), "<u4").tolist() == WHOLE[name].encode(text, add_special_tokens=False).ids
