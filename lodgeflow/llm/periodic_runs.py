"""Stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with a smallest period ``q``: words
``q`` apart are identical, and no neighbouring word continues the pattern.
Runs come from squares, a block of words followed at once by its own copy.
:class:`SquareCatchers` finds those while a text grows, block size by block
size, in time that grows with the text's length times its logarithm.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_REPEATS = 4
MIN_WORDS = 6
# Words handed to the catchers at a time, which bounds what each step needs besides the words themselves.
APPENDED_WORDS = 1 << 16
BLOCK_BYTES = 4_000_000

_FOUND = "id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring windows from their own hashes."""
    both = left * np.uint64(0x9E3779B97F4A7C15) + right
    both ^= both >> np.uint64(29)
    both *= np.uint64(0xBF58476D1CE4E5B9)
    return both ^ (both >> np.uint64(32))


class _Level:
    """Catchers for periods from ``step`` to ``2 * step - 1``.

    Every completed block of ``step`` words sets a catcher: the hash of the
    ``2 * step`` words from the block's start on.  A later window of that size
    with the same hash, less than ``2 * step`` words on, closes a square.
    Only the hashes that coming words can still meet are kept.
    """

    def __init__(self, step: int):
        self.step = step
        self.first = 0  # start of the window that hashes[0] belongs to
        self.hashes = np.empty(0, dtype=np.uint64)

    def append(self, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add the hashes of the next windows; returns start and period of each square they close."""
        step, at = self.step, self.first + len(self.hashes)
        self.hashes = np.concatenate([self.hashes, new])
        windows = np.arange(max(at, step), at + len(new))
        caught = (windows // step - 1) * step
        same = self.hashes[windows - self.first] == self.hashes[caught - self.first]
        starts, periods = caught[same], windows[same] - caught[same]
        done = max(0, len(self.hashes) - 4 * step)
        self.first, self.hashes = self.first + done, self.hashes[done:]
        return starts, periods


class SquareCatchers:
    """Finds the runs of a word sequence that grows at its end.

    Words are whole numbers, equal for equal words.  After every
    :meth:`append`, :attr:`found` holds all runs of the words so far that go
    through their period four times or more (and some shorter ones).
    """

    def __init__(self):
        self.words = np.empty(0, dtype=np.int64)
        self.size = 0
        self.last = np.empty(0, dtype=np.uint64)
        self.levels: list[_Level] = []
        self.found: list[list[int]] = []  # start, end, period

    def _alike(self, at: int, period: int, back: bool = False) -> int:
        """How many words from ``at`` on (or before it) equal the word ``period`` further on."""
        words, total, step = self.words, 0, 64
        room = at if back else self.size - period - at
        while total < room:
            step = min(2 * step, room - total)
            lo = at - total - step if back else at + total
            differ = np.flatnonzero(words[lo:lo + step] != words[lo + period:lo + period + step])
            if len(differ):
                return total + int(step - 1 - differ[-1] if back else differ[0])
            total += step
        return total

    def append(self, words: np.ndarray) -> None:
        """Take the next words and merge the squares that they close into runs."""
        before, self.size = self.size, self.size + len(words)
        if self.size > len(self.words):
            grown = np.empty(max(self.size, 2 * len(self.words)), dtype=np.int64)
            grown[:before] = self.words[:before]
            self.words = grown
        self.words[before:self.size] = words
        for run in self.found:
            if run[1] == before:
                run[1] += self._alike(before - run[2], run[2])
        # Windows of one word are the words; each level's hashes join two windows of the level below.
        below_from, below = before - len(self.last), np.concatenate([self.last, self.words[before:self.size].view(np.uint64)])
        self.last = below[-2:]
        step = 1
        for number in range(self.size.bit_length() - 1):
            if number == len(self.levels):
                self.levels.append(_Level(step))
            level = self.levels[number]
            left = level.first + len(level.hashes) - below_from
            right = self.size - 2 * step + 1 - below_from
            new = _joined(below[left:right], below[left + step:right + step])
            below_from, below = level.first, np.concatenate([level.hashes, new])
            self._merge(*level.append(new), 2 * step)
            step *= 2

    def _merge(self, starts: np.ndarray, periods: np.ndarray, window: int) -> None:
        """Add the runs of new squares, unless a known run of no longer a period holds the whole square."""
        if not len(starts):
            return
        known = sorted(run for run in self.found if run[2] < window)
        if known:
            runs = np.array(known)
            reach = np.maximum.accumulate(runs[:, 1])
            at = np.searchsorted(runs[:, 0], starts, side="right") - 1
            fresh = (at < 0) | (reach[at] < starts + periods + window)
            starts, periods = starts[fresh], periods[fresh]
        ends: dict[int, int] = {}
        order = np.argsort(starts, kind="stable")
        for start, period in zip(starts[order].tolist(), periods[order].tolist()):
            if ends.get(period, 0) >= start + period + window:
                continue
            length = self._alike(start, period)
            if length >= window:  # else two different windows have the same hash
                end = ends[period] = start + length + period
                self.found.append([start - self._alike(start, period, back=True), end, period])

    def runs(self, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
        """Start, length and period of every run with enough repeats and words, by start and period."""
        return sorted((start, end - start, period) for start, end, period in self.found
                      if end - start >= max(min_words, min_repeats * period))


def runs_of_words(words: list, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a list of words."""
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    if len(numbers) == len(words):
        return []
    catchers = SquareCatchers()
    coded = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
    for at in range(0, len(coded), APPENDED_WORDS):
        catchers.append(coded[at:at + APPENDED_WORDS])
    return catchers.runs(min_repeats, min_words)


def _find(min_repeats: int, min_words: int):
    def table(rows):
        ids, counts, runs, texts = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()),
             pa.array([[dict(zip(("start", "length", "period"), run)) for run in r] for r in runs], pa.list_(_RUN)),
             pa.array(texts, pa.binary()).cast(pa.string())], names=["id", "n_words", "runs", "collapsed"])

    def run(batches):
        for batch in batches:
            rows, held = [], 0
            for doc, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                words = (text.as_py() or b"").split()
                found = runs_of_words(words, min_repeats, min_words)
                kept = words
                if found:
                    keep = np.ones(len(words), dtype=bool)
                    for start, length, period in found:
                        keep[start + period:start + length] = False
                    kept = [words[i] for i in np.flatnonzero(keep).tolist()]
                rows.append((doc.as_py(), len(words), found, b" ".join(kept)))
                held += len(rows[-1][3])
                if held > BLOCK_BYTES:
                    yield table(rows)
                    rows, held = [], 0
            if rows:
                yield table(rows)

    return run


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of every text, and the text with each run cut down to its first period.

    Returns the id, ``n_words``, ``runs`` (start word, length and period in
    words, by start and period) and ``collapsed`` (the kept words, joined by
    one space).  A word is kept unless some run holds it after the run's first
    period.  A run goes through its period ``min_repeats`` times or more
    (at least twice; fewer than four may miss some) and has ``min_words`` words.

    Texts of any length are searched whole.  A null, empty or blank text has
    no words and no runs; repeated rows are each searched; an empty table
    gives an empty one; a null id stays null; other columns are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_find(min_repeats, min_words), _FOUND).withColumnRenamed("id", id_col)


def longest_lasting(runs: Column) -> Column:
    """The run with the greatest length for its period; the first one on a tie, null without runs."""
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    return F.aggregate(runs, none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
