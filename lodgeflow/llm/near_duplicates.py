"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A document is the set of its distinct runs of five lower-cased words (all its
words as one run if it has fewer).  Two documents are linked when their sets'
Jaccard similarity reaches the threshold; linked documents form components.

1. Documents with equal word sequences form one class; only one set per class
   goes on, so a text copied many times costs one row.
2. Each class gets ``COLLECTIONS`` small MinHash collections of ``HASHES``
   values.  Table keys are *pairs* of collections: 13 collections of 4 values
   stand for 78 tables of 8 values with 52 instead of 624 MinHash values.
   Two sets are compared if they agree in any two collections.  At similarity
   0.85 that misses one link in a thousand, at 0.9 one in 40,000.
3. Classes that meet in a table are gathered into clusters, which hold every
   candidate link.  A cluster is searched on the full sets: by breadth-first
   search over an inverted index, where a set leaves the index once it is
   reached, so pairs inside a component are not enumerated.
4. A large cluster is cut into blocks of ``BLOCK_SETS`` sets and every two
   blocks are searched together; a component's links across blocks are then
   joined.  No task ever holds more than two blocks.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.components import connected_components
from lodgeflow.llm.row_ids import with_own_ids
from lodgeflow.llm.scratch import Scratch
from lodgeflow.llm.words import mix, text_blocks, word_hashes
from lodgeflow.operators.skew import broadcast_if_small

SHINGLE_WORDS = 5
COLLECTIONS = 13
HASHES = 4
BLOCK_SETS = 128
BLOCK_SHINGLES = 1_000_000
MAX_BROADCAST_IDS = 2_000_000

_SKETCH = "id long, text_a long, text_b long, n_shingles long, sketch array<long>"
_STEPS = mix(np.arange(1, 2 * SHINGLE_WORDS + COLLECTIONS * HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the word runs of one text, in text order (one run for a short text)."""
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        total += words[k:k + count] * _STEPS[k]
    return mix(total)


def _sketches(batches):
    """Class key, set size and MinHash collections of each text."""
    seeds = _STEPS[2 * SHINGLE_WORDS:]
    for batch in batches:
        for ids, offsets, data in text_blocks(batch.column(0), batch.column(1)):
            hashes, _, firsts = word_hashes(offsets, data)
            rows = {"text_a": [], "text_b": [], "n_shingles": [], "sketch": []}
            for at, to in zip(firsts[:-1], firsts[1:]):
                if at == to:
                    for name, empty in (("text_a", None), ("text_b", None), ("n_shingles", 0), ("sketch", None)):
                        rows[name].append(empty)
                    continue
                words = hashes[at:to]
                shingles = np.unique(_shingles(words))
                place = mix(np.arange(1, len(words) + 1, dtype=np.uint64))
                lows = np.array([(shingles * seed).min() for seed in seeds], dtype=np.uint64)
                bands = mix(lows).reshape(COLLECTIONS, HASHES) * _STEPS[:HASHES]
                rows["text_a"].append(int((words * (place | np.uint64(1))).sum().view(np.int64)))
                rows["text_b"].append(int(mix(words ^ place).sum().view(np.int64)))
                rows["n_shingles"].append(len(shingles))
                rows["sketch"].append(mix(bands.sum(axis=1)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [ids.cast(pa.int64()), pa.array(rows["text_a"], pa.int64()), pa.array(rows["text_b"], pa.int64()),
                 pa.array(rows["n_shingles"], pa.int64()), pa.array(rows["sketch"], pa.list_(pa.int64()))],
                names=["id", "text_a", "text_b", "n_shingles", "sketch"])


def _full_sets(batches):
    """The sorted shingle hashes of each text, as bytes."""
    for batch in batches:
        for ids, offsets, data in text_blocks(batch.column(0), batch.column(1)):
            hashes, _, firsts = word_hashes(offsets, data)
            sets = [np.unique(_shingles(hashes[at:to])).tobytes() for at, to in zip(firsts[:-1], firsts[1:])]
            yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), pa.array(sets, pa.binary())],
                                             names=["rep", "shingles"])


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set of its component, by exact comparison.

    Sets are linked when ``100 * intersection >= percent * union``.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, values = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(values, kind="stable")
    postings, bounds = owner[order], np.searchsorted(values[order], np.arange(values.max() + 2))
    ends = np.cumsum(sizes)
    root = np.full(len(sets), -1)
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed], queue = seed, [seed]
        while queue:
            one = queue.pop()
            mine = values[ends[one] - sizes[one]:ends[one]]
            lists = [postings[bounds[v]:bounds[v + 1]] for v in mine if bounds[v + 1] - bounds[v] > 1]
            if not lists:
                continue
            common = np.bincount(np.concatenate(lists), minlength=len(sets))
            found = np.flatnonzero((root < 0) & (100 * common >= percent * (sizes[one] + sizes - common)))
            root[found] = seed
            queue.extend(found.tolist())
    return root


def _cluster_links(percent: int):
    def search(table: pa.Table) -> pa.Table:
        reps = table.column("rep").to_numpy()
        order = np.argsort(reps, kind="stable")
        blobs = table.column("shingles").to_pylist()
        root = linked_sets([np.frombuffer(blobs[i], dtype=np.uint64) for i in order], percent)
        reps = reps[order]
        apart = root != np.arange(len(root))
        return pa.table({"a": reps[root[apart]], "b": reps[apart]})

    return search


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` per cent similar.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, the document itself included) and
    ``kept`` (the document is its component's smallest).  Null, empty and blank
    texts have an empty set and are linked with nothing.  Repeated rows are
    returned as often as they come and share a component; rows with one id and
    different texts are compared by themselves.  A row without an id is compared
    with nothing and kept.  An empty table gives an empty one.  Texts of any
    length are compared whole.  Other columns of ``docs`` are ignored.
    """
    rows, key = with_own_ids(spark, docs, id_col)
    groups = _groups_by_id(spark, rows, key, text_col, percent)
    if key == id_col:
        return groups
    # Rows are numbered in order of their ids, so a component's first row has its smallest id.
    ids = rows.select(F.col(key).alias("doc_id"), F.col(id_col).cast("long").alias("id"))
    named = groups.where("doc_id is not null").join(ids, "doc_id").drop("doc_id").join(
        ids.select(F.col("doc_id").alias("component_id"), F.col("id").alias("smallest")), "component_id")
    return named.select(F.col("id").alias("doc_id"), "n_shingles", F.col("smallest").alias("component_id"),
                        (F.col("id") == F.col("smallest")).alias("kept")).unionByName(groups.where("doc_id is null"))


def _groups_by_id(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """The groups of a table in which no id repeats."""
    scratch = Scratch(spark, "near-duplicates")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = scratch.save(source.mapInArrow(_sketches, _SKETCH), "sketches")
    classes = scratch.save(
        sketches.where("id is not null and text_a is not null").groupBy("text_a", "text_b")
        .agg(F.min("id").alias("rep"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")),
        "classes")

    # Only collections that another class shares can form a useful table key.
    halves = classes.select("rep", F.posexplode("sketch").alias("part", "value"))
    shared = scratch.save(halves.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"))
                          .where("n > 1").select("part", "value"), "shared")
    parts = (halves.join(shared, ["part", "value"]).groupBy("rep")
             .agg(F.map_from_entries(F.collect_list(F.struct("part", "value"))).alias("parts")).where("size(parts) > 1"))
    pairs = F.array(*[F.when(F.col("parts")[i].isNotNull() & F.col("parts")[j].isNotNull(),
                             F.xxhash64(F.lit(i * COLLECTIONS + j), F.col("parts")[i], F.col("parts")[j]))
                      for i, j in combinations(range(COLLECTIONS), 2)])
    keys = scratch.save(parts.select("rep", F.explode(F.array_compact(pairs)).alias("key")), "keys")
    first = scratch.save(keys.groupBy("key").agg(F.min("rep").alias("lead"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").select("key", "lead"), "tables")
    meets = keys.join(first, "key").where("rep <> lead").select(F.col("rep").alias("a"), F.col("lead").alias("b"))
    clusters = connected_components(spark, meets, scratch)

    # A cluster's sets are split by a hash of the id; a set meets every block of its cluster once.
    members = clusters.join(classes.select(F.col("rep").alias("node"), "size"), "node")
    blocks = scratch.save(
        members.groupBy("label").agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_SETS),
                                                F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("n_blocks")), "blocks")
    wanted = scratch.save(clusters.select(F.col("node").alias("id"), "label"), "members")
    texts = source.join(broadcast_if_small(wanted.select("id"), MAX_BROADCAST_IDS), "id", "left_semi")
    sets = texts.mapInArrow(_full_sets, "rep long, shingles binary").dropDuplicates(["rep"])
    own = F.pmod(F.xxhash64("rep"), F.col("n_blocks"))
    other = F.explode(F.when(F.col("n_blocks") == 1, F.array(F.lit(0).cast("long")))
                      .otherwise(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    dealt = (scratch.save(sets, "sets").join(wanted.withColumnRenamed("id", "rep"), "rep").join(blocks, "label")
             .withColumn("own", own).withColumn("other", other)
             .select("label", "rep", "shingles", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    links = dealt.groupBy("label", "low", "high").applyInArrow(_cluster_links(percent), "a long, b long")
    groups = connected_components(spark, scratch.save(links, "found"), scratch)

    roots = scratch.save(classes.join(groups.withColumnRenamed("node", "rep"), "rep", "left")
                         .select("text_a", "text_b", F.coalesce("label", "rep").alias("root")), "roots")
    alone = F.col("id").isNull() | F.col("text_a").isNull()
    joined = sketches.where(~alone).join(roots, ["text_a", "text_b"]).select("id", "n_shingles", "root")
    result = joined.unionByName(sketches.where(alone).select("id", "n_shingles", F.col("id").alias("root")))
    return result.select(F.col("id").alias("doc_id"), "n_shingles", F.col("root").alias("component_id"),
                         F.coalesce(F.col("id") == F.col("root"), F.lit(True)).alias("kept"))
