"""Token ids packed into fixed-length rows by best-fit decreasing, ready for binary training files.

Documents longer than a row are cut into full rows and one rest, without
losing a token.  The pieces of a group of documents are placed longest first,
each into the fullest row that still has room; a segment tree over free
capacities finds that row in logarithmic time.  Groups are the record batches
of a task: they are packed on their own, so no data is moved between tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.scratch import Scratch
from lodgeflow.llm.tokens import default_tokenizer, encoder

ROW_TOKENS = 2048

_ROWS = ("row_id long, token_ids binary, n_tokens int, cumulative_lengths array<int>, position_resets array<int>, "
         "doc_ids array<long>, doc_starts array<long>")


class CapacityTree:
    """Open rows by free capacity: smallest capacity that is at least a wanted size."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.width)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        self._change(free, 1)

    def _change(self, free: int, by: int) -> None:
        node = free + self.width
        while node:
            self.count[node] += by
            node //= 2

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (free, row) of the fullest row with ``size`` free places, if there is one."""
        node = size + self.width
        while not self.count[node]:
            while node & 1:  # nothing to the right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.width
        self._change(free, -1)
        return free, self.rows[free].pop()


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put items of at most ``capacity`` into rows; each row lists its items."""
    rows: list[list[int]] = []
    tree = CapacityTree(capacity)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        place = tree.take(sizes[item])
        if place is None:
            place = capacity, len(rows)
            rows.append([])
        free, row = place
        rows[row].append(item)
        if free > sizes[item]:
            tree.add(free - sizes[item], row)
    return rows


def _pack(tokenizer: str, capacity: int, end_id: int, pad_id: int):
    def run(batches):
        from pyspark import TaskContext

        next_row = TaskContext.get().partitionId() << 33
        words = encoder(tokenizer)
        for batch in batches:
            pieces = []
            for doc, ids in zip(batch.column(0).to_pylist(), words.encode_all(batch.column(1), end_id)):
                pieces.extend((doc, at, ids[at:at + capacity]) for at in range(0, len(ids), capacity))
            rows = best_fit_decreasing([len(p[2]) for p in pieces], capacity)
            for at in range(0, len(rows), 2000):
                out = []
                for row in rows[at:at + 2000]:
                    held = [pieces[i] for i in row]
                    ends = np.cumsum([len(ids) for _, _, ids in held])
                    line = np.full(capacity, pad_id, dtype="<u4")
                    line[:ends[-1]] = np.concatenate([ids for _, _, ids in held])
                    bounds = [0, *ends.tolist()]
                    out.append((next_row, line.tobytes(), bounds[-1], bounds, bounds[:-1],
                                [doc for doc, _, _ in held], [start for _, start, _ in held]))
                    next_row += 1
                names = [field.split()[0] for field in _ROWS.split(", ")]
                kinds = [pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()),
                         pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return run


def packed_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = ROW_TOKENS,
                tokenizer: str | None = None, end_id: int = 1, pad_id: int = 0) -> DataFrame:
    """Encode and pack all documents; one output row per packed row of ``capacity`` ids.

    ``token_ids`` holds the padded row as little-endian unsigned 32-bit ids,
    ``cumulative_lengths`` the segment borders (from 0), ``position_resets``
    where position numbering starts again, ``doc_ids`` and ``doc_starts`` each
    segment's document and the number of its tokens in earlier segments.  A
    null or empty text is the end token alone; repeated rows are packed as
    often as they come; a null id stays null.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_pack(tokenizer or default_tokenizer(), capacity, end_id, pad_id), _ROWS)


def write_packed(spark: SparkSession, docs: DataFrame, path: str | None = None, **options) -> DataFrame:
    """Write :func:`packed_rows` as a table at ``path`` (or in the shared scratch folder) and return it."""
    rows = packed_rows(docs, **options)
    if path is None:
        return Scratch(spark, "binary-packing").save(rows, "rows")
    rows.write.parquet(path)
    return spark.read.parquet(path)
