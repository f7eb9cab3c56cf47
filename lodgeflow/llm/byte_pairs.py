"""Byte-pair encoding of many short words at once, and texts as numbered words.

Most of a text's words come again, so texts are cut into parts, the distinct
parts are encoded, and their ids are put back together by Arrow.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa

# Longer words are left to the tokenizer's own library: every step looks at all letters of all words.
LONGEST_WORD = 64

_NEVER = np.int64(1 << 30)
# Many more than there are merges, so that free slots are soon found.
_SLOTS = 1 << 19
_PLACE = np.int64((1 << 32) - 1)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def distinct_parts(texts: pa.Array, first: np.ndarray, second: np.ndarray,
                   ahead: bool = False) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Cut texts between every two bytes of which ``first`` and ``second`` mark one each, or ``ahead`` of both.

    ``texts`` are strings without nulls.  Returns the distinct parts, the number of each part in order,
    and per text the index of its first part (with the total at the end).
    """
    texts = texts.cast(pa.large_binary())
    borders = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[borders[0]:borders[-1]]
    borders = borders - borders[0]
    cut = np.zeros(len(data) + 1, dtype=bool)
    if len(data):
        np.logical_and(first[data[:-1]], second[data[1:]], out=cut[:-2] if ahead else cut[1:-1])
    cut[borders] = True
    cuts = np.flatnonzero(cut)
    parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    coded = parts.dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), np.searchsorted(cuts, borders)


def join_parts(values: list[bytes] | pa.Array, numbers: np.ndarray, firsts: np.ndarray, end: bytes = b"") -> pa.Array:
    """The values of each text's parts one after the other, then ``end``; the counterpart of :func:`distinct_parts`."""
    if end:
        numbers = np.insert(numbers, firsts[1:], len(values))
        firsts = firsts + np.arange(len(firsts))
        values = [*values, end]
    joined = (values if isinstance(values, pa.Array) else pa.array(values, pa.large_binary())).take(pa.array(numbers))
    borders = np.frombuffer(joined.buffers()[1], dtype=np.int64)[firsts]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(borders) - 1, [None, pa.py_buffer(borders), joined.buffers()[2]])


class PairMerger:
    """Merges the bytes of many words side by side, in each step the first pair of every word.

    Words are single pieces of a byte-level tokenizer, of 1 to ``LONGEST_WORD`` bytes.
    """

    @classmethod
    def of(cls, tokenizer) -> PairMerger | None:
        """The merger for a tokenizer, if that merges bytes by rank alone."""
        model = json.loads(tokenizer.to_str())["model"]
        end = model.get("end_of_word_suffix") or ""
        changed = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get("type") != "BPE" or any(map(model.get, changed)) or not model["merges"]:
            return None
        return cls(model, end) if all(c in model["vocab"] and c + end in model["vocab"] for c in byte_letters()) else None

    def __init__(self, model: dict, end: str):
        vocab = model["vocab"]
        letters = sorted(byte_letters().items(), key=lambda x: x[1])
        # A byte has one token inside a word and one at its end.
        self.tokens = np.array([vocab[c] for c, _ in letters] + [vocab[c + end] for c, _ in letters], dtype=np.int64)
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], dtype=np.int64)
        self.made = np.append(pairs[:, 2], -1)
        # One table holds every token's partners, each token's shifted so that no two pairs share a slot.
        self.shift = np.zeros(len(vocab) + 1, dtype=np.int64)
        self.owner = np.full(_SLOTS + len(vocab) + 1, -2, dtype=np.int32)
        self.ranks = np.full(len(self.owner), _NEVER, dtype=np.int32)
        by_left = np.argsort(pairs[:, 0], kind="stable")
        groups = np.split(by_left, np.flatnonzero(np.diff(pairs[by_left, 0])) + 1)
        choose = np.random.default_rng(1)
        for group in sorted(groups, key=len, reverse=True):
            left, partners = pairs[group[0], 0], pairs[group, 1]
            while (self.owner[partners + (shift := int(choose.integers(_SLOTS)))] >= 0).any():
                pass
            self.shift[left] = shift
            self.owner[partners + shift], self.ranks[partners + shift] = left, group
        self.byte_ranks = self._rank(np.repeat(self.tokens[:256], 512), np.tile(self.tokens, 256))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When pairs of tokens are merged; those that never are come last."""
        slots = self.shift[left] + right
        return np.where(self.owner[slots] == left, self.ranks[slots], _NEVER)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
        begins = np.append(0, ends[:-1])
        n = int(ends[-1])
        letters = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64)
        letters[ends - 1] += 256
        # One place more stands for what lies outside a word; it fits nothing.
        tokens = np.append(self.tokens[letters], -1)
        places = np.arange(n + 1)
        following, previous = places + 1, places - 1
        following[ends - 1] = previous[begins] = n
        order = np.full(n + 1, _NEVER)
        order[:n - 1] = self.byte_ranks[(letters[:-1] & 255) * 512 + letters[1:]]
        order[ends - 1] = _NEVER
        order = order << 32 | places
        while True:
            first = np.minimum.reduceat(order[:n], begins)
            first = first[first < _NEVER << 32]
            if not len(first):
                break
            at = first & _PLACE
            gone = following[at]
            after, before = following[gone], previous[at]
            token = self.made[first >> 32]
            tokens[at], tokens[gone] = token, -1
            following[at], previous[after] = after, at
            order[gone] = _NEVER << 32
            order[at] = self._rank(token, tokens[after]) << 32 | at
            order[before] = self._rank(tokens[before], token) << 32 | before
        left = tokens[:n] >= 0
        cuts = 4 * np.append(0, np.cumsum(left)[ends - 1])
        raw = tokens[:n][left].astype("<u4").tobytes()
        cuts = cuts.tolist()
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]
