"""Ids put together from remembered words equal those of the tokenizer's own library."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lodgeflow.llm.tokens import WordEncoder, default_tokenizer
from tests.llm.rows import prose

SIGNS = [*" \n\t\r\x0b\x0c\x1c\x85\xa0'\".,#!-_&|<>~^01aeAEßÉéÿŸµªñ×÷İſ漢😀", "́", " ", "　", "K", "'s",
         "the", "ing", "Ünder", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def same(coder, library, texts: list[str | None]) -> None:
    for text, ids in zip(texts, coder.encode_all(pa.array(texts, pa.string()), 1), strict=True):
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 1], text


@pytest.mark.parametrize("remembered", [50, 600_000])
def test_odd_texts(library, remembered):
    choose, coder = random.Random(4), WordEncoder(default_tokenizer(), remembered)
    same(coder, library, [None, "", " ", "a" * 300, "é" * 40 + ".", "no....", "word" * 8 + "..."])
    for _ in range(4):
        same(coder, library, ["".join(choose.choices(SIGNS, k=choose.randint(0, 25))) for _ in range(2000)])


def test_plain_words_are_merged_side_by_side(library):
    """New words of letters and closing signs do not go through the tokenizer's library one by one."""
    coder = WordEncoder(default_tokenizer())
    coder.encode_all(pa.array(["a, b. c!"]))
    coder.tokenizer = None
    text = prose(3, 200) + " Éleven, größer. INTEROPERABLE!"
    ids = coder.encode_all(pa.array([text]))[0]
    assert np.array_equal(ids, library.encode(text, add_special_tokens=False).ids)
