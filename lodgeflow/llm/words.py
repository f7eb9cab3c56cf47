"""Word splitting shared by the text operators.

A word is a run of characters other than the ASCII white space characters
(space and U+0009 to U+000D).  Lower-casing touches A to Z only, so results
do not depend on a locale or a Unicode version.
"""

from __future__ import annotations

import ctypes
import gc
import sys
import types

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def process_memory() -> dict:
    """A dictionary that lives as long as the Python process.

    Functions reach the tasks by value, with fresh copies of their module's
    variables; what later tasks of the same worker should find again stands here.
    """
    name = "lodgeflow_process_memory"
    return vars(sys.modules.setdefault(name, types.ModuleType(name)))


def collect_less() -> None:
    """Search for garbage less often: many short strings hold no cycles, and looking through them takes time."""
    gc.freeze()
    gc.set_threshold(100_000, 50, 100)


def free_memory() -> None:
    """Give unused memory back to the machine: a Python process waits for its next task without it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        ctypes.CDLL(None).malloc_trim(0)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def split_words(text: Column) -> Column:
    """The words of a text; an empty array for null or blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _letter_codes(parting: bytes) -> np.ndarray:
    codes = np.arange(1, 257, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    codes[list(parting)] = 0
    return codes


_CODES = _letter_codes(b" \t\n\v\f\r")
BARE_WORDS = _letter_codes(bytes(c for c in range(128) if not chr(c).isalnum()))


def _power_tables(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64."""
    powers = process_memory().get("powers")
    if powers is None or powers.shape[1] < n:
        grown = np.empty((2, max(n, 1 << 20)), dtype=np.uint64)
        grown[:, 0] = 1
        grown[0, 1:], grown[1, 1:] = _PRIME, _INVERSE
        np.multiply.accumulate(grown, axis=1, out=grown)
        powers = process_memory()["powers"] = grown
    return powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(ids: pa.Array, texts: pa.Array, max_bytes: int = 2_000_000, max_texts: int = 1 << 31):
    """Cut a batch into blocks of whole texts with about ``max_bytes`` and at most ``max_texts`` each.

    Yields (ids, offsets, bytes): the texts' UTF-8 bytes stand one after the
    other, text ``i`` from ``offsets[i]`` to ``offsets[i + 1]``.  Null texts
    count as empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
        to = min(to, n, at + max_texts)
        yield ids.slice(at, to - at), offsets[at:to + 1] - offsets[at], data[offsets[at]:offsets[to]]
        at = to
    free_memory()


def word_hashes(offsets: np.ndarray, data: np.ndarray,
                letters: np.ndarray = _CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the lower-cased words of a block.

    With ``letters=BARE_WORDS`` ASCII punctuation parts words as white space does.
    Returns each word's hash and start byte, and per text the index of its
    first word (with the total at the end).
    """
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    codes = letters[data]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    firsts = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), starts, firsts
    up, down = _power_tables(len(data))
    sums = np.add.reduceat(codes * up[:len(data)], starts)
    return mix(sums * down[starts]), starts, firsts


def stem_hashes(data: np.ndarray, starts: np.ndarray, sizes: tuple[int, ...], letters: np.ndarray = _CODES) -> np.ndarray:
    """Hash of each word's first ``size`` bytes, one row for each size; 0 where the word is no longer than that."""
    out = np.zeros((len(sizes), len(starts)), dtype=np.uint64)
    if not len(starts):
        return out
    codes = letters[data]
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:len(data)], out=sums[1:])
    lengths = np.add.reduceat((codes != 0).astype(np.int64), starts)
    for k, size in enumerate(sizes):
        longer = lengths > size
        at = starts[longer]
        out[k, longer] = mix((sums[at + size] - sums[at]) * down[at] + np.uint64(size))
    return out
