"""Rows with another label that are nearly as similar to an anchor as its positives.

Similarity is the exact inner product of whole-number vectors.  Several
candidates' components are packed into separate fields of one wide number, so
that one multiplication by an anchor's component serves them all.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.scratch import Scratch

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative's score lies between these hundredths of its positive's score.
LOWEST, HIGHEST = 30, 90
# Anchors are compared with all rows in passes; one pass sends at most about so many vector components to the tasks.
PASS_COMPONENTS = 2_000_000

# Whole numbers up to this many bits are exact in floating point, whose matrix product is the fastest.
_EXACT_BITS = 53
_WIDE_FIELDS = 16


def inner_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of all pairs of rows of two matrices of whole numbers.

    Components are shifted to be at least 0, which keeps each sum inside its
    field; the shift is taken off again at the end.  If two candidates do not
    fit into a floating-point number, Python's integers of any length hold
    them.  Products beyond 64 bits end at the greatest or smallest 64-bit value.
    """
    (n_anchors, size), n = anchors.shape, len(candidates)
    if not (n_anchors and n and size):
        return np.zeros((n_anchors, n), dtype=np.int64)
    low_a, low_c = int(anchors.min()), int(candidates.min())
    width = max(1, (size * (int(anchors.max()) - low_a) * (int(candidates.max()) - low_c)).bit_length())
    exact = 2 * width <= _EXACT_BITS and max(abs(low_a), abs(low_c)) < 1 << 24
    fields = _EXACT_BITS // width if exact else _WIDE_FIELDS
    kind = np.float64 if exact else object
    if not exact:
        anchors, candidates = (np.array([[int(x) for x in row] for row in m], dtype=object) for m in (anchors, candidates))
    a, c = (anchors - low_a).astype(kind), (candidates - low_c).astype(kind)
    groups = -(-n // fields)
    packed = np.zeros((groups, size), dtype=kind)
    for field in range(fields):
        part = c[field * groups:(field + 1) * groups]
        packed[:len(part)] += part * (1 << width * field)
    products = a @ packed.T
    if exact:
        products = products.astype(np.int64)
    out = np.concatenate([products >> width * field & (1 << width) - 1 for field in range(fields)], axis=1)[:, :n]
    out = out + low_c * a.sum(axis=1).astype(out.dtype)[:, None] + low_a * candidates.sum(axis=1).astype(out.dtype)
    return out if exact else np.clip(out, -1 << 63, (1 << 63) - 1).astype(np.int64)


class Leaders:
    """The ``places`` best entries of every group: highest score first, then smallest id."""

    def __init__(self, groups: int, places: int):
        self.places = places
        self.group, self.score, self.id = (np.empty(0, dtype=np.int64) for _ in range(3))
        self.bar = np.full(groups, np.iinfo(np.int64).min)  # scores below it cannot get a place any more

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(group):
            return
        group, score, ids = (np.concatenate(pair) for pair in ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -1 - score, group))  # -1 - score reverses the order without overflow
        group, score, ids = group[order], score[order], ids[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        kept = place < self.places
        self.group, self.score, self.id = group[kept], score[kept], ids[kept]
        full = place == self.places - 1
        self.bar[group[full]] = score[full]


def _vectors(batch: pa.RecordBatch, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and whole-number vectors of the usable rows; shorter vectors are filled up with zeros."""
    lists = batch.column(2)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    usable = np.ones(len(lengths), dtype=bool)
    usable[rows[~np.isfinite(values)]] = False
    matrix = np.zeros((len(lengths), int(lengths.max(initial=0))))
    matrix[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    ids, labels = (batch.column(i).to_numpy(zero_copy_only=False)[usable] for i in (0, 1))
    return ids, labels, np.floor(matrix[usable] * scale)


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(m if m.shape[1] == width else np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def _blocks(batches, scale: int):
    """Vectors in blocks that grow, so that good early entries keep most later ones out of the sorting."""
    size = 64
    for batch in batches:
        ids, labels, vectors = _vectors(batch, scale)
        at = 0
        while at < len(ids):
            yield ids[at:at + size], labels[at:at + size], vectors[at:at + size]
            at, size = at + size, min(2 * size, 4096)


def _positives(anchors, scale: int, places: int):
    """Each task's best rows of the anchor's own label."""
    def run(batches):
        ids, labels, vectors = anchors.value
        best = Leaders(len(ids), places)
        own = {label: np.flatnonzero(labels == label) for label in np.unique(labels).tolist()}
        for row_ids, row_labels, rows in _blocks(batches, scale):
            for label in np.unique(row_labels).tolist():
                if label in own:
                    mine, theirs = own[label], np.flatnonzero(row_labels == label)
                    scores = inner_products(*_same_width(vectors[mine], rows[theirs]))
                    a, r = np.nonzero((scores >= best.bar[mine][:, None]) & (ids[mine][:, None] != row_ids[theirs]))
                    best.add(mine[a], scores[a, r], row_ids[theirs[r]])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[best.group], best.id, best.score)],
                                         names=["anchor_id", "positive_id", "positive_score"])

    return run


def _negatives(anchors, pairs, scale: int, places: int, lowest: int, highest: int):
    """Each task's best rows of other labels for every anchor and positive."""
    def run(batches):
        ids, labels, vectors = anchors.value
        pair_anchor, positive_ids, positive_scores = pairs.value
        owner = np.searchsorted(ids, pair_anchor)
        low = np.array([-(-lowest * p // 100) for p in positive_scores.tolist()], dtype=np.int64)
        high = np.array([highest * p // 100 for p in positive_scores.tolist()], dtype=np.int64)
        best = Leaders(len(owner), places)
        turn = np.arange(len(owner)) - np.searchsorted(owner, owner)
        for row_ids, row_labels, rows in _blocks(batches, scale):
            scores = inner_products(*_same_width(vectors, rows))
            other = labels[:, None] != row_labels
            for k in range(int(turn.max(initial=-1)) + 1):
                mine = np.flatnonzero(turn == k)
                found = scores[owner[mine]]
                p, r = np.nonzero((found >= np.maximum(low, best.bar)[mine][:, None]) & (found <= high[mine][:, None])
                                  & other[owner[mine]])
                best.add(mine[p], found[p, r], row_ids[r])
        at = best.group
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (pair_anchor[at], positive_ids[at], positive_scores[at], best.id, best.score)],
            names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return run


def _first(found: DataFrame, group: list[str], score: str, row_id: str, places: int) -> DataFrame:
    """The best ``places`` rows of each group over all tasks, numbered from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), F.asc(row_id))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)


def mine_hard_negatives(spark: SparkSession, rows: DataFrame, is_anchor: Column, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label", scale: int = SCALE,
                        positives: int = POSITIVES, negatives: int = NEGATIVES,
                        lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    A component ``x`` counts as ``floor(scale * x)``.  Scores are inner
    products with the anchor, higher ones first, then smaller ids.  An
    anchor's positives are its first other rows with its label; the negatives
    of a positive are the first rows with another label whose score lies
    between ``lowest`` and ``highest`` hundredths of the positive's.

    Every anchor is compared with every row.  Anchors go to the tasks in
    passes of bounded size; each task returns only its best rows, so neither
    vectors nor scores are shuffled.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part.  Shorter vectors are filled up with zeros.  Rows
    that repeat an anchor's id are no positives of it; other repeated rows
    count as often as they come.  Anchors without positives, positives without
    negatives and an empty table give no rows.  Other columns are left out.
    """
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull())
    fields = [F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
              F.col(vector_col).cast("array<double>").alias("vector")]
    everything = usable.select(*fields)
    store = Scratch(spark, "hard-negatives")
    chosen = store.save(usable.where(is_anchor).select(*fields), "anchors")
    components = chosen.agg(F.sum(F.size("vector") + 16)).first()[0] or 0
    passes = max(1, math.ceil(components / PASS_COMPONENTS))
    results = []
    for number in range(passes):
        part = chosen.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).dropDuplicates(["id"]).orderBy("id")
        batch = part.toArrow().combine_chunks().to_batches()
        if not batch:
            continue
        anchors = spark.sparkContext.broadcast(_vectors(batch[0], scale))
        near = everything.mapInArrow(_positives(anchors, scale, positives),
                                     "anchor_id long, positive_id long, positive_score long")
        pairs = _first(near, ["anchor_id"], "positive_score", "positive_id", positives).orderBy("anchor_id", "rank").toArrow()
        sent = spark.sparkContext.broadcast(tuple(pairs.column(i).to_numpy() for i in range(3)))
        far = everything.mapInArrow(
            _negatives(anchors, sent, scale, negatives, lowest, highest),
            "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
        results.append(store.save(_first(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
                                  .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"),
                                  "negatives"))
        anchors.unpersist()
        sent.unpersist()
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
