"""Token ids of whole texts by a public tokenizer file, one word at a time.

A word-based tokenizer never joins text across ASCII white space, so a text's
ids are its words' ids in order.  Each Python process remembers the words it
has seen, which spares most of the tokenizer's work; new plain words are encoded
side by side.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lodgeflow.llm.byte_pairs import PairMerger, distinct_parts, join_parts
from lodgeflow.llm.words import collect_less, free_memory, process_memory

WORD_TOKENIZER = "word_bpe_49k.json"
# Words in each of the two halves of a process's memory.
REMEMBERED_WORDS = 600_000
# Bytes of text encoded at a time for each word that may be remembered, so that both kinds of memory shrink together.
BYTES_PER_WORD = 5

_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
# On each line western letters, then up to three signs; or any other word, without groups.
_PLAIN_WORD = re.compile(f"^(?:([{_LETTERS}]{{1,32}})([{re.escape(_SIGNS)}]{{0,3}})|.*)$", re.MULTILINE)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never span white space.

    ``add_special_tokens`` is off, as is any truncation.  When the memory of
    words is full (``remembered`` of them), it becomes the older half, and the half before it goes; words
    that come again move on, so frequent ones stay.  Results do not depend on it.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        self.remembered = remembered
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        marks = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items()
                 if t.special and not (t.single_word or t.lstrip or t.rstrip)]
        self.mark = marks[0] if marks else None
        self.ignores_case = self._ids("Word") == self._ids("wORD") == self._ids("word")
        self.merger = PairMerger.of(self.tokenizer)
        self.tails: dict[str, bytes] = {"": b""}
        if self.merger and not self._takes_plain_words():
            self.merger = None

    def _takes_plain_words(self) -> bool:
        """Whether letters reach the vocabulary unchanged but for their case, apart from the signs after them."""
        letters = [c for c in map(chr, range(256)) if re.match(f"[{_LETTERS}]", c)]
        words = ["word", "tokenizer", "a", "zzyzx", "interoperability", *letters, *(f"e{c}a" for c in letters)]
        ends = [sign * n for sign in _SIGNS for n in (1, 2, 3)] + [a + b for a in _SIGNS for b in ".,#"]
        return (self.merger.encode([(w.lower() if self.ignores_case else w).encode("utf-8") for w in words]) == [self._ids(w) for w in words]
                and all(self._ids("word" + end) == self._ids("word") + self._ids(end) for end in ends))

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32).tobytes()

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words; plain ones are put together from their letters and the signs after them."""
        again = self.older.keys() & words
        self.known.update((word, self.older[word]) for word in again)
        words = [word for word in words if word not in again] if again else words
        if self.merger and words:
            text = b"\n".join(words).decode("utf-8")
            plain = _PLAIN_WORD.findall(text.lower() if self.ignores_case else text)
            cores = "\n".join([core for core, _ in plain]).encode("utf-8").split(b"\n")
            new = list(set(cores).difference(self.known, [b""]))
            self.known.update(zip(new, self.merger.encode(new)))
            for tail in {tail for _, tail in plain}.difference(self.tails):
                self.tails[tail] = self._ids(tail)
            known, tails = self.known, self.tails
            known.update([(word, known[core] + tails[tail]) for word, core, (_, tail) in zip(words, cores, plain)
                          if core and core != word])
            words = [word for word, core in zip(words, cores) if not core]
        if words:
            self._encode_words(words)

    def _encode_words(self, words: list[bytes]) -> None:
        texts = [w.decode("utf-8") for w in words]
        alone = texts
        if self.mark:
            # One call for all words: a special token, which no word contains, parts them.
            number, mark = self.mark
            plain = [(w, t) for w, t in zip(words, texts) if mark[0] not in t]
            ids = np.array(self.tokenizer.encode_batch_fast([mark.join(t for _, t in plain)],
                                                            add_special_tokens=False)[0].ids, dtype=np.uint32)
            cuts = np.flatnonzero(ids == number)
            begins, ends = np.append(0, cuts + 1), np.append(cuts, len(ids))
            raw = ids.tobytes()
            if plain:
                self.known.update((w, raw[4 * a:4 * b]) for (w, _), a, b in zip(plain, begins.tolist(), ends.tolist()))
            alone = [t for t in texts if mark[0] in t]
        for text in alone:
            self.known[text.encode("utf-8")] = self._ids(text)

    def encode_all(self, texts: pa.Array, end_id: int | None = None) -> list[np.ndarray]:
        """Encode a column of texts; a null text counts as empty."""
        return list(self.encode_each(texts, end_id))

    def encode_each(self, texts: pa.Array, end_id: int | None = None) -> Iterator[np.ndarray]:
        """Like :meth:`encode_all`, but holds the ids of some megabytes of text at a time."""
        texts = texts.fill_null("").cast(pa.binary())
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        end = b"" if end_id is None else int(end_id).to_bytes(4, "little")
        at, portion = 0, BYTES_PER_WORD * self.remembered
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + portion, side="right")))
            parts, numbers, firsts = distinct_parts(texts.slice(at, to - at), _SPACE, ~_SPACE)
            if len(self.known) > self.remembered:
                self.older, self.known = self.known, {}
            words = [part.strip() for part in parts]
            values = list(map(self.known.get, words))
            new = [i for i, value in enumerate(values) if value is None]
            if new:
                self._learn(list({words[i] for i in new}))
                for i in new:
                    values[i] = self.known[words[i]]
            joined = join_parts(values, numbers, firsts, end)
            cuts = np.frombuffer(joined.buffers()[1], dtype=np.int64) // 4
            ids = np.frombuffer(joined.buffers()[2] or b"", dtype=np.uint32, count=cuts[-1])
            cuts = cuts.tolist()
            yield from (ids[a:b] for a, b in zip(cuts, cuts[1:]))
            at = to


def encoder(path: str, remembered: int = REMEMBERED_WORDS) -> WordEncoder:
    """The process's encoder for a tokenizer file; it remembers so many words from now on."""
    collect_less()
    memory = process_memory()
    if path not in memory:
        memory[path] = WordEncoder(path)
    memory[path].remembered = remembered
    return memory[path]


def forget_words() -> None:
    """Empty the process's memory of words, for tasks that encode nothing."""
    for held in process_memory().values():
        if isinstance(held, WordEncoder):
            held.known, held.older = {}, {}
    free_memory()
