"""Pack documents into fixed-length training sequences along a space-filling curve.

Each document's hashed word vector is projected to a few dimensions, whose
Hilbert curve index puts similar documents near each other in one total order.
The documents' tokens are laid end to end in that order and cut every
``length`` tokens, so a sequence holds neighbours on the curve and only the
last sequence of the whole table has padding.
"""

from __future__ import annotations

import zlib
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.scratch import Scratch
from lodgeflow.llm.tokens import REMEMBERED_WORDS, default_tokenizer, encoder, forget_words
from lodgeflow.llm.words import text_blocks, word_hashes
from lodgeflow.operators.skew import broadcast_if_small

SEQUENCE_TOKENS = 2048
# Small blocks, because a process also holds the words it remembers.
BLOCK_BYTES = 500_000
PIECE_BYTES = 4_000_000
DIMENSIONS = 4
BITS = 8
MAX_BROADCAST_DOCS = 1_000_000

_TOKENS = "row long, doc_id long, curve long, doc_tokens long, ids binary"
_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
           "offset long, ids binary")


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of integer points (one row each, ``bits`` bits a coordinate)."""
    axes = points.astype(np.int64).T.copy()
    dims = len(axes)
    # Undo each level's rotation and reflection, from the coarsest level down.
    for level in range(bits - 1, 0, -1):
        top, below = 1 << level, (1 << level) - 1
        for axis in range(dims):
            flip = (axes[axis] & top) != 0
            swap = np.where(flip, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] ^= np.where(flip, below, swap)
            axes[axis] ^= swap
    # Gray code across the axes.
    for axis in range(1, dims):
        axes[axis] ^= axes[axis - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= turn
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(dims):
            index = (index << 1) | ((axes[axis] >> level) & 1)
    return index


def curve_keys(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Hilbert index of each text of a block; texts without words lie at the curve's centre cell."""
    hashes, _, firsts = word_hashes(offsets, data)
    counts = np.diff(firsts)
    cells = np.full((len(counts), DIMENSIONS), 1 << (BITS - 1), dtype=np.int64)
    full = counts > 0
    for k in range(DIMENSIONS):
        signs = np.concatenate([[0], np.cumsum(((hashes >> np.uint64(8 * k)) & np.uint64(1)).astype(np.int64) * 2 - 1)])
        mean = (signs[firsts[1:]] - signs[firsts[:-1]])[full] / counts[full]
        # Means of word signs lie close to 0; the bend spends the cells where documents are.
        cells[full, k] = np.clip((np.tanh(4 * mean) + 1) * (1 << (BITS - 1)), 0, (1 << BITS) - 1)
    return hilbert_index(cells, BITS)


def _encode(tokenizer: str, end_id: int, remembered: int):
    def run(batches):
        words = encoder(tokenizer, remembered)
        narrow = words.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16
        for batch in batches:
            ids = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], names=["row", "doc_id"])
            encoded = iter(words.encode_each(batch.column(2), end_id))
            for names, offsets, data in text_blocks(ids, batch.column(2), BLOCK_BYTES):
                coded = list(islice(encoded, len(names)))
                yield pa.RecordBatch.from_arrays(
                    [names.field("row"), names.field("doc_id"), pa.array(curve_keys(offsets, data), pa.int64()),
                     pa.array([len(x) for x in coded], pa.int64()),
                     pa.array([(x.astype(np.uint16) if narrow else x).tobytes() for x in coded], pa.binary())],
                    names=["row", "doc_id", "curve", "doc_tokens", "ids"])

    return run


def _running_total(batches):
    """Number of tokens before each document within its sorted partition."""
    from pyspark import TaskContext

    part, total = TaskContext.get().partitionId(), 0
    for batch in batches:
        sizes = batch.column(1).to_numpy()
        ends = total + np.cumsum(sizes)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(ends - sizes, pa.int64()), batch.column(1), pa.array([part] * len(sizes), pa.int32())],
            names=["row", "before", "doc_tokens", "part"])
        total = int(ends[-1]) if len(ends) else total


def _cut(length: int):
    """Pieces of each document where the end-to-end layout crosses a sequence border."""
    def run(batches):
        forget_words()
        for batch in batches:
            pieces, held = [], 0
            for row in range(batch.num_rows):
                doc, size, raw, place = (batch.column(k)[row].as_py() for k in range(4))
                ids = np.frombuffer(raw, dtype=np.uint16 if len(raw) == 2 * size else np.uint32).astype("<u4")
                at = 0
                while at < size:
                    take = min(size - at, length - (place + at) % length)
                    piece = ids[at:at + take].tobytes()
                    pieces.append((doc, at, take, zlib.crc32(piece), size, (place + at) // length, (place + at) % length, piece))
                    at += take
                held += 4 * size
                if held > PIECE_BYTES:
                    yield _piece_batch(pieces)
                    pieces, held = [], 0
            if pieces:
                yield _piece_batch(pieces)

    return run


def _piece_batch(pieces: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in _PIECES.split(", ")]
    kinds = [pa.int64()] * 7 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)], names=names)


def pack_along_curve(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     length: int = SEQUENCE_TOKENS, tokenizer: str | None = None, end_id: int = 1,
                     remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """Pack every document's tokens into sequences of ``length`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of
    the document before the piece), ``length``, ``ids_crc32`` and ``ids`` (the
    piece as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  A null or empty text is
    the end token alone.  Repeated rows are packed as often as they come; a
    null id stays null.  Other columns of ``docs`` are ignored.  ``remembered_words``
    trades each Python process's memory for time; results do not depend on it.
    """
    scratch = Scratch(spark, "curve-packing")
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                         F.col(text_col).cast("string").alias("text"))
    encoded = scratch.save(source.mapInArrow(_encode(tokenizer or default_tokenizer(), end_id, remembered_words), _TOKENS), "tokens")
    # Only sizes and curve keys are sorted; the row number parts documents that share a key.
    order = encoded.select("curve", "row", "doc_tokens").orderBy("curve", "row").select("row", "doc_tokens")
    places = scratch.save(order.mapInArrow(_running_total, "row long, before long, doc_tokens long, part int"), "places")
    offsets, total = {}, 0
    for part in sorted(places.groupBy("part").agg(F.sum("doc_tokens").alias("n")).collect()):
        offsets[part["part"]], total = total, total + part["n"]
    starts = spark.createDataFrame(list(offsets.items()), "part int, earlier long")
    places = places.join(F.broadcast(starts), "part").select("row", (F.col("before") + F.col("earlier")).alias("place"))
    placed = encoded.join(broadcast_if_small(places, MAX_BROADCAST_DOCS), "row")
    return placed.select("doc_id", "doc_tokens", "ids", "place").mapInArrow(_cut(length), _PIECES)
