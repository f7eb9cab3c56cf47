"""Code length of texts under context-tree weighting, with word frequencies as a baseline.

Every byte is eight binary decisions.  A decision's context is the bits already
known of its byte and up to ``DEPTH`` bytes before it; each context estimates
the next bit by Krichevsky-Trofimov counts.  Context-tree weighting mixes the
estimates of all depths: a context's weight says how well it explains its
training data by itself, compared with its longer contexts.

Training counts byte runs of the whole corpus in one pass.  The finished tree is
handed to the tasks as tables with a fixed number of slots for each depth, so its
size does not grow with the corpus; contexts that meet in a slot share their
counts, which keeps every bit's probabilities adding up to one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.scratch import Scratch
from lodgeflow.llm.words import text_blocks, word_hashes

DEPTH = 5
SLOT_BITS = (8, 16, 20, 21, 22, 22)
COMMON_WORDS = 1_000_000
BLOCK_BYTES = 4_000_000
BLOCK_TEXTS = 1 << 16
RAREST = 1e-7
# A slot is cut from the sum of two products, one for each half of a decision's 48 bits; neither side of it overflows.
_FAR, _NEAR, _LOW, _PRODUCT_BITS = 0x2545F4914F, 0x1E3779B97F, 0xFFFFFF, 38
_CHUNK = 16_384
_COMPACT = 3_000_000
_COUNTS = "kind int, key long, n long"
_PARTS = "row long, doc_id long, held_out boolean, word long, n long, n_known long, base double, score double"


def byte_runs(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Each byte with the ``DEPTH`` bytes before it in its text, the byte itself lowest; 0 stands before a text."""
    runs = data.astype(np.uint64)
    for back in range(1, DEPTH + 1):
        runs[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
    for place in range(DEPTH):
        # What a text's first bytes took from the text before it goes again.
        at = offsets[:-1] + place
        runs[at[at < len(data)]] &= np.uint64((1 << 8 * (place + 1)) - 1)
    return runs


class _Tally:
    """Counts of keys, merged now and then so that memory follows the distinct keys."""

    def __init__(self):
        self.keys, self.counts, self.size = [], [], 0

    def add(self, keys: np.ndarray) -> None:
        found, n = np.unique(keys, return_counts=True)
        self.keys.append(found)
        self.counts.append(n)
        self.size += len(found)
        if self.size > _COMPACT and len(self.keys) > 8:
            found, n = self.total()
            self.keys, self.counts, self.size = [found], [n], 0

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.keys:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        keys, place = np.unique(np.concatenate(self.keys), return_inverse=True)
        return keys, np.bincount(place, weights=np.concatenate(self.counts), minlength=len(keys)).astype(np.int64)


def _count(batches):
    """Word counts (kind 0), byte run counts (kind 1) and the number of texts (kind 2) of a task."""
    words, runs, texts = _Tally(), _Tally(), 0
    for batch in batches:
        texts += len(batch)
        for _, offsets, data in text_blocks(batch.column(0), batch.column(0), BLOCK_BYTES):
            words.add(word_hashes(offsets, data)[0])
            runs.add(byte_runs(offsets, data))
    parts = [(0, *words.total()), (1, *runs.total()), (2, np.zeros(1, np.uint64), np.array([texts]))]
    for kind, keys, counts in parts:
        for at in range(0, len(keys), 100_000):
            part = keys[at:at + 100_000].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), kind, np.int32)), pa.array(part),
                                              pa.array(counts[at:at + 100_000])], names=["kind", "key", "n"])


def _log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for x >= 0.5 (Stirling's series after a shift by 6)."""
    x = x.cast("double")
    y = x + 6
    shift = F.log(x * (x + 1) * (x + 2)) + F.log((x + 3) * (x + 4) * (x + 5))
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - shift


def _evidence(zeros: Column, ones: Column) -> Column:
    """Log probability that the Krichevsky-Trofimov estimator gives to the counts."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - math.log(math.pi) - _log_gamma(zeros + ones + 1))


def _slot_column(depth: int, place: Column) -> Column:
    """Slot of a decision, the native form of what :func:`run_scores` computes."""
    if depth < 2:
        return place.cast("int")
    product = F.shiftright(place, 24) * _FAR + place.bitwiseAND(_LOW) * _NEAR
    return F.shiftright(product, _PRODUCT_BITS - SLOT_BITS[depth]).bitwiseAND((1 << SLOT_BITS[depth]) - 1).cast("int")


def build_tree(spark: SparkSession, runs: DataFrame, scratch: Scratch) -> list[np.ndarray]:
    """For each depth a table of slots: probability of a 1 (0 if never seen) and weight of stopping there.

    ``runs``: ``key`` (byte run) and ``n``.  Works from the longest contexts to
    the empty one; a context's children are the contexts one byte longer.  A
    decision's ``place`` holds its context's bytes and, lowest, the bits known of
    the byte behind a leading 1.
    """
    level = (runs.selectExpr("key", "n", "explode(sequence(0, 7)) as k")
             .selectExpr("key - (key & 255) + shiftleft(1L, k) + shiftright(key & 255, 8 - k) as place",
                         "if((shiftright(key, 7 - k) & 1) = 1, n, 0L) as ones", "n")
             .groupBy("place").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones"))
             .select("place", (F.col("n") - F.col("ones")).alias("zeros"), "ones"))
    tables, longer = [], None
    for depth in range(DEPTH, -1, -1):
        stored = scratch.save(level, f"depth-{depth}")
        if longer is not None:
            scratch.drop(longer)
        longer = stored
        level = stored.withColumn("own", _evidence(F.col("zeros"), F.col("ones")))
        level = level.withColumn("split", F.col("own")) if depth == DEPTH else level
        slots = scratch.save(level.groupBy(_slot_column(depth, F.col("place")).alias("slot"))
                             .agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "own", "split")])
                             # No bit is ever certain, so that every text has a finite score.
                             .selectExpr("slot", f"cast(greatest(least((ones + 0.5D) / (zeros + ones + 1), {1 - RAREST}D), {RAREST}D) as float) as one",
                                         "cast(1 / (1 + exp(least(split - own, 80D))) as float) as stop"), f"slots-{depth}")
        found = slots.toArrow()
        scratch.drop(slots)
        table = np.zeros((1 << SLOT_BITS[depth], 2), np.float32)
        at = found.column("slot").to_numpy()
        table[at, 0] = found.column("one").to_numpy()
        table[at, 1] = found.column("stop").to_numpy() if depth < DEPTH else 1
        tables.insert(0, table)
        # log(own / 2 + split / 2), computed from the larger of the two.
        high, low = F.greatest("own", "split"), F.least("own", "split")
        weighted = F.col("own") if depth == DEPTH else high + F.log1p(F.exp(low - high)) - math.log(2)
        level = (level.select(F.col("place").bitwiseAND((1 << 8 * max(depth, 1)) - 1).alias("place"), "zeros", "ones", weighted.alias("split"))
                 .groupBy("place").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "split")]))
    scratch.drop(longer)
    return tables


def run_scores(runs: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each run's last byte after the bytes before it.

    A context that training never saw ends the mixture at the longest one it saw.
    """
    total = np.zeros(len(runs))
    # Both numbers of a slot are fetched at once, for so many runs that the working arrays stay in the cache.
    pairs = [table.reshape(-1).view(np.complex64) for table in tables]
    for begin in range(0, len(runs), _CHUNK):
        part = runs[begin:begin + _CHUNK].astype(np.int64)
        byte, products = part & 255, []
        for depth in range(len(tables)):
            place = (part & ((1 << 8 * (depth + 1)) - 1)) - byte
            products.append(place if depth < 2 else (place >> 24) * _FAR + (place & _LOW) * _NEAR)
        for k in range(8):
            node = (1 << k) + (byte >> (8 - k))
            near = node * _NEAR
            one, left, last = np.zeros(len(part)), np.ones(len(part)), np.full(len(part), 0.5)
            for depth, product in enumerate(products):
                slot = product + node if depth < 2 else (
                    (product + near) >> (_PRODUCT_BITS - SLOT_BITS[depth])) & ((1 << SLOT_BITS[depth]) - 1)
                found = pairs[depth].take(slot)
                np.copyto(last, found.real, where=found.real > 0)
                use = left * found.imag
                one += use * found.real
                left -= use
            one += left * last
            total[begin:begin + _CHUNK] += np.log10(np.where((byte >> (7 - k)) & 1, one, 1 - one))
    return total


def text_scores(offsets: np.ndarray, data: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each text of a block of at most ``BLOCK_TEXTS``; equal byte runs are scored once."""
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    tagged = np.sort(byte_runs(offsets, data) << np.uint64(16) | owner)
    runs = tagged >> np.uint64(16)
    new = np.ones(len(runs), dtype=bool)
    new[1:] = runs[1:] != runs[:-1]
    scores = run_scores(runs[new], tables)
    return np.bincount((tagged & np.uint64(BLOCK_TEXTS - 1)).astype(np.int64), weights=scores[np.cumsum(new) - 1], minlength=len(offsets) - 1)


def _score(shared, unseen: float):
    """Per text its scores over common words, and one row for each other word."""
    def run(batches):
        common, logs, counted, tables = shared.value
        for batch in batches:
            names = pa.StructArray.from_arrays(batch.columns[:3], names=["row", "doc_id", "held_out"])
            for ids, offsets, data in text_blocks(names, batch.column(3), BLOCK_BYTES, BLOCK_TEXTS):
                docs = len(ids)
                score = text_scores(offsets, data, tables)
                words, _, firsts = word_hashes(offsets, data)
                owner = np.repeat(np.arange(docs), np.diff(firsts))
                at = np.minimum(np.searchsorted(common, words), len(common) - 1)
                hit = common[at] == words
                base = np.bincount(owner[hit], weights=logs[at[hit]], minlength=docs)
                known = np.bincount(owner[hit], weights=counted[at[hit]], minlength=docs).astype(np.int64)
                row, doc, held = (ids.field(k) for k in range(3))
                rest, far = owner[~hit], words[~hit].view(np.int64)
                none = lambda n, kind: pa.nulls(n, kind)
                yield pa.RecordBatch.from_arrays(
                    [row, doc, held, none(docs, pa.int64()), pa.array(np.diff(firsts)), pa.array(known), pa.array(base),
                     pa.array(score)], names=_names())
                for start in range(0, len(far), 200_000):
                    part = far[start:start + 200_000]
                    n = len(part)
                    yield pa.RecordBatch.from_arrays(
                        [row.take(pa.array(rest[start:start + n])), none(n, pa.int64()), none(n, pa.bool_()), pa.array(part),
                         *[none(n, kind) for kind in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]], names=_names())

    return run


def _names() -> list[str]:
    return [field.split()[0] for field in _PARTS.split(", ")]


def score_texts(spark: SparkSession, docs: DataFrame, held_out: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score all texts with models trained on the rows where ``held_out`` is false.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words
    and one end), ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word frequencies) and ``score``
    (log10 probability of the text's bytes by the context tree).  A null or
    empty text has only its end.  Repeated rows are counted and scored as often
    as they come; rows whose ``held_out`` is null are held out.
    """
    scratch = Scratch(spark, "context-tree")
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                         F.coalesce(held_out, F.lit(True)).alias("held_out"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    counts = scratch.save(source.where("not held_out").select("text").mapInArrow(_count, _COUNTS)
                          .groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")
    words = counts.where("kind = 0").select("key", "n")
    sizes = {r["kind"]: (r["n"], r["kinds"]) for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("n").alias("kinds")).collect()}
    texts = sizes.get(2, (0, 0))[0]
    tokens, kinds = sizes.get(0, (0, 0))[0] + texts, sizes.get(0, (0, 0))[1] + int(texts > 0)
    unseen = math.log10(tokens + kinds + 1)
    top = words.orderBy(F.desc("n"), "key").limit(COMMON_WORDS).toArrow()
    keys = top.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    n = top.column("n").to_numpy()[order].astype(np.float64)
    none = not len(keys)
    tables = build_tree(spark, counts.where("kind = 1").select("key", "n"), scratch)
    shared = spark.sparkContext.broadcast((np.zeros(1, np.uint64) if none else keys[order],
                                           np.full(1, -unseen) if none else np.log10(n + 1) - unseen,
                                           np.zeros(1) if none else np.ones(len(n)), tables))
    parts = scratch.save(source.mapInArrow(_score(shared, unseen), _PARTS), "parts")
    rare = (parts.where("word is not null").select("row", F.col("word").alias("key")).join(words, "key", "left")
            .groupBy("row").agg(F.count("n").alias("more_known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1) - unseen).alias("more_base")))
    whole = parts.where("word is null").join(rare, "row", "left")
    end = math.log10(texts + 1) - unseen
    return whole.select(
        "doc_id", "held_out", (F.col("n") + 1).alias("n_tokens"),
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) + end).alias("base_score"), "score")
