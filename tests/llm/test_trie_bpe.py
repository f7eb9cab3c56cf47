"""The trie encoder gives the same ids as the tokenizer's own library, and decoding gives the text back."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lodgeflow.llm import trie_bpe as tb
from tests.llm.rows import ODD, documents, prose

SIGNS = [" ", "  ", "\n", "\t", "\r", "\x0b", "\x0c", "\x1c", "\x85", "\xa0", " ", "᠎", "﻿", "a", "e", "S", "re", "ll", "'s", "'",
         "0", "12", ".", "-", "é", "ß", "漢", "😀", "́", "²", "Ⅷ", "٣", "\x00", "the", "ing", "<|endoftext|>", "<|endo"]


@pytest.fixture(scope="module")
def coder():
    return tb.TrieEncoder(tb.default_tokenizer())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tb.default_tokenizer())


def same(coder, library, texts: list[str]) -> None:
    for text, ids in zip(texts, coder.encode(texts)):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, dtype="<u4").tolist() == wanted, text
        assert coder.decode(ids) == library.decode(wanted, skip_special_tokens=False)


def test_odd_texts(coder, library):
    choose = random.Random(4)
    same(coder, library, ["".join(choose.choices(SIGNS, k=choose.randint(0, 25))) for _ in range(8000)])


def test_invented_words_and_repeated_signs(coder, library):
    choose = random.Random(6)
    same(coder, library, [" ".join("".join(choose.choices("abcdeinorst", k=choose.randint(1, 25))) for _ in range(6)) for _ in range(3000)])
    same(coder, library, [sign * n + "x" for sign in ("a", " ", "-", "=", "ha", "\n") for n in range(150)])


def test_forgetting_words_changes_nothing(coder, library, monkeypatch):
    monkeypatch.setattr(tb, "REMEMBERED_WORDS", 50)
    for i in range(20):
        same(coder, library, [prose(i, 40), prose(i + 1, 40)])


def test_table(spark, library):
    rows = [*ODD, *((i, prose(i, 20 * i)) for i in range(30))]
    found = tb.encode_texts(documents(spark, rows), with_decoded=True).collect()
    wanted = sorted((i or -1, t or "") for i, t in rows)
    assert sorted((r["doc_id"] or -1, r["decoded"]) for r in found) == wanted
    for r in found:
        assert np.frombuffer(r["token_ids"], dtype="<u4").tolist() == library.encode(r["decoded"], add_special_tokens=False).ids


def test_words_that_come_again_are_not_walked_again(coder, library, monkeypatch):
    walked, trie = [], tb.WordTrie

    def recorded(words):
        walked.extend(words)
        return trie(words)

    monkeypatch.setattr(tb, "WordTrie", recorded)
    monkeypatch.setattr(tb, "REMEMBERED_WORDS", 3)
    for text in ("quorvex blimzat", "quorvex drelnop", "quorvex yastrim", "quorvex fendwig"):
        same(coder, library, [text])
    assert walked.count(b"quorvex") == 1 and b" fendwig" in walked
