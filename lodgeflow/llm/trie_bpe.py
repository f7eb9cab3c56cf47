"""Byte-pair encoding of whole texts by a trie of their words, and decoding.

In byte-pair encoding the last token of a prefix follows from the prefix
alone: it is the one token that ends there and fits the last token of what
stands before it.  Two tokens fit if encoding their joined text gives these
two tokens again.  So a walk through a trie of all distinct words needs one
step for each node, and words with a common beginning share its steps.
"""

from __future__ import annotations

import json
import math
import os
import re
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.byte_pairs import byte_letters, distinct_parts, join_parts
from lodgeflow.llm.words import collect_less, process_memory

BYTE_TOKENIZER = "byte_bpe_50k.json"
# Words whose ids a Python process remembers, and the text it takes at a time.
REMEMBERED_WORDS = 400_000
BLOCK_BYTES = 4_000_000

# A space that something other than white space follows always begins a new piece.  White space beyond ASCII begins
# with the bytes C2, E1, E2 or E3; where other characters do too, words stay together and are parted later.
_SPACE = np.arange(256) == 0x20
_NO_SPACE = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xF5)])
# How the tokenizer parts ASCII text: endings after an apostrophe; letters, digits or other signs with the space
# before them; white space, of which the last character stands alone if something follows.
_ASCII_PIECES = re.compile(rb"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\s0-9A-Za-z]+|\s+(?!\S)|\s+")

# Up to here Unicode's letters are settled; the tokenizer itself tells what later characters are.
_LATER_LETTERS = "\u0250"


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)


class Vocabulary:
    """Tokens of a byte-level tokenizer file, and which of them may stand side by side."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        model = json.loads(self.tokenizer.to_str())["model"]
        letter = byte_letters()
        self.ids = {bytes(map(letter.__getitem__, token)): i for token, i in model["vocab"].items()}
        self.texts = {i: token for token, i in self.ids.items()}
        self.marks = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.texts.update((i, mark.encode("utf-8")) for mark, i in self.marks.items())
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            a, b = (bytes(map(letter.__getitem__, part)) for part in (a, b))
            pair = self.ids[a], self.ids[b]
            self.rank[pair] = rank
            self.halves.setdefault(self.ids[a + b], (*pair, rank))
        # Lengths of the tokens that end in three given bytes, longest first; shorter tokens come last.
        ends: dict[bytes, set[int]] = {}
        for token in self.ids:
            if len(token) > 2:
                ends.setdefault(token[-3:], set()).add(len(token))
        self.lengths = {end: (*sorted(sizes, reverse=True), 2, 1) for end, sizes in ends.items()}
        self.fitting: dict[tuple[int, int], bool] = {}
        self.column = pa.array([self.texts.get(i, b"") for i in range(max(self.texts) + 1)], pa.large_binary())

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stood at one edge of a token while it was put together, each with the merge that used it up."""
        out, until = [], math.inf
        while True:
            out.append((token, until))
            if token not in self.halves:
                return out
            until, token = self.halves[token][2], self.halves[token][side]

    def fits(self, left: int, right: int) -> bool:
        """Whether the joined text of two tokens is encoded as these two tokens.

        It is not if a merge across their border comes first: before the
        merge that uses up its left part, and no later than the one that uses
        up its right part (of equal merges the leftmost goes first).
        """
        known = self.fitting.get((left, right))
        if known is None:
            rank = self.rank
            known = self.fitting[left, right] = not any(
                (across := rank.get((a, b))) is not None and across < a_until and across <= b_until
                for a, a_until in self._edge(left, 1) for b, b_until in self._edge(right, 0))
            if len(self.fitting) > 4 * REMEMBERED_WORDS:
                self.fitting.clear()
        return known


class WordTrie:
    """Distinct words, held in sorted order: neighbours share the trie nodes of their common beginning."""

    def __init__(self, words):
        self.words = sorted(words)

    def encode(self, vocabulary: Vocabulary):
        """Walk the trie depth first; yields each word and its token ids.

        ``last`` and ``begins`` hold, for every node on the way to the current
        word, the token that ends there and where that token begins.
        """
        ids, lengths, fits, fitting = vocabulary.ids, vocabulary.lengths, vocabulary.fits, vocabulary.fitting
        last, begins = [-1], [0]
        before = b""
        for word in self.words:
            shared = 0
            for old, new in zip(before, word):
                if old != new:
                    break
                shared += 1
            del last[shared + 1:], begins[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for length in lengths.get(word[end - 3:end], (2, 1)) if end > 2 else (2, 1):
                    begin = end - length
                    if begin < 0:
                        continue
                    token = ids.get(word[begin:end])
                    if token is None:
                        continue
                    if begin:
                        fit = fitting.get((last[begin], token))
                        if not (fits(last[begin], token) if fit is None else fit):
                            continue
                    last.append(token)
                    begins.append(begin)
                    break
            tokens, at = [], len(word)
            while at:
                tokens.append(last[at])
                at = begins[at]
            yield word, tokens[::-1]
            before = word


class TrieEncoder:
    """Encodes and decodes texts; remembers the ids of a bounded number of words."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.known: dict[bytes, bytes] = {}
        # Ids of pieces; when there are too many, they become the older half, and those that come again move on.
        self.coded: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        marks = "|".join(re.escape(mark) for mark in sorted(self.vocabulary.marks, key=len, reverse=True))
        self.marks = re.compile(f"({marks})") if marks else None

    def _pieces(self, word: str) -> list[bytes]:
        """The parts of a word that byte-pair encoding never joins."""
        letters = word[1:] if word[:1] == " " else word
        if letters.isalpha() and max(letters) < _LATER_LETTERS:
            return [word.encode("utf-8")]
        if word.isascii():
            return _ASCII_PIECES.findall(word.encode("ascii"))
        parts = self.vocabulary.tokenizer.pre_tokenizer.pre_tokenize_str(word)
        return [word[a:b].encode("utf-8") for _, (a, b) in parts]

    def _learn(self, words: set[bytes]) -> None:
        if len(self.coded) > REMEMBERED_WORDS:
            self.older, self.coded = self.coded, {}
        pieces = {word: self._pieces(word.decode("utf-8")) for word in words}
        coded = self.coded
        new = set().union(*pieces.values()).difference(coded)
        again = self.older.keys() & new
        coded.update((piece, self.older[piece]) for piece in again)
        trie = WordTrie(new - again)
        coded.update((piece, pack(f"<{len(tokens)}I", *tokens)) for piece, tokens in trie.encode(self.vocabulary))
        self.known.update((word, coded[parts[0]] if len(parts) == 1 else b"".join([coded[p] for p in parts]))
                          for word, parts in pieces.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return self.encode_all(pa.array(texts, pa.string())).to_pylist()

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Ids of a column of texts without nulls; new words of all texts share one trie."""
        marks = self.vocabulary.marks
        if any(pc.any(pc.match_substring(texts, mark)).as_py() for mark in marks):
            # Special tokens stand between texts of their own.
            found = [self.marks.split(text) for text in texts.to_pylist()]
            between = iter(self._encode_plain(pa.array([p for parts in found for p in parts[::2]], pa.string())).to_pylist())
            return pa.array([b"".join([marks[p].to_bytes(4, "little") if i % 2 else next(between) for i, p in enumerate(parts)])
                             for parts in found], pa.large_binary())
        return self._encode_plain(texts)

    def _encode_plain(self, texts: pa.Array) -> pa.Array:
        words, numbers, firsts = distinct_parts(texts, _SPACE, _NO_SPACE, ahead=True)
        new = set(words).difference(self.known)
        if new and len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = set(words)
        if new:
            self._learn(new)
        return join_parts([self.known[word] for word in words], numbers, firsts)

    def decode_all(self, ids: pa.Array) -> pa.Array:
        """The texts of a column that :meth:`encode_all` gave."""
        borders = np.frombuffer(ids.buffers()[1], dtype=np.int64)[ids.offset:ids.offset + len(ids) + 1] // 4
        tokens = np.frombuffer(ids.buffers()[2] or b"", dtype="<u4", count=borders[-1])
        texts = join_parts(self.vocabulary.column, tokens, borders)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # not all of it is UTF-8 text
            return pa.array(map(self.decode, ids.to_pylist()), pa.string())

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 text become replacement characters."""
        texts = self.vocabulary.texts
        return b"".join([texts[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode("utf-8", errors="replace")


def trie_encoder(path: str) -> TrieEncoder:
    """The process's encoder for a tokenizer file."""
    memory = process_memory()
    if ("trie", path) not in memory:
        memory["trie", path] = TrieEncoder(path)
    return memory["trie", path]


def _encode(tokenizer: str, decoded: bool):
    def run(batches):
        collect_less()
        coder = trie_encoder(tokenizer)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).fill_null("")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(texts):
                done = sizes[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(sizes, done + BLOCK_BYTES, side="right")))
                coded = coder.encode_all(texts.slice(at, to - at))
                columns = [ids.slice(at, to - at), coded.cast(pa.binary())]
                if decoded:
                    columns.append(coder.decode_all(coded))
                yield pa.RecordBatch.from_arrays(columns, names=["id", "token_ids", "decoded"][:len(columns)])
                at = to

    return run


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
                 with_decoded: bool = False) -> DataFrame:
    """Token ids of every text, as the tokenizer file's own library gives them without special tokens added.

    ``token_ids`` holds little-endian unsigned 32-bit ids; ``with_decoded``
    adds ``decoded``, the text that these ids stand for.  ``tokenizer`` is the
    path of a byte-level byte-pair tokenizer file on every machine.

    Whole texts are encoded, however long; a null or empty text has no ids;
    repeated rows are each encoded; an empty table gives an empty one; a null
    id stays null; other columns are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, token_ids binary" + (", decoded string" if with_decoded else "")
    return texts.mapInArrow(_encode(tokenizer or default_tokenizer(), with_decoded), schema).withColumnRenamed("id", id_col)
