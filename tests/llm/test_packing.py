"""Packed tokens put back together give every text's tokens."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from lodgeflow.llm.binary_packing import best_fit_decreasing, packed_rows
from lodgeflow.llm.curve_packing import hilbert_index, pack_along_curve
from lodgeflow.llm.tokens import default_tokenizer
from tests.llm.rows import ODD, documents, prose

ROWS = ODD + [(i, prose(i, 30 * i + 1) + "\n Mixed CASE, (marks) 12.5% é ß 漢字.") for i in range(60)]


def expected() -> dict:
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in ROWS}


def test_curve_packing_round_trip(spark):
    wanted, found, sequences = expected(), defaultdict(list), defaultdict(list)
    for p in pack_along_curve(spark, documents(spark, ROWS)).collect():
        ids = np.frombuffer(p["ids"], dtype="<u4")
        assert len(ids) == p["length"] and zlib.crc32(p["ids"]) == p["ids_crc32"] and p["doc_tokens"] == len(wanted[p["doc_id"]])
        found[p["doc_id"]].append((p["start"], ids.tolist()))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert found.keys() == wanted.keys()
    for doc, pieces in found.items():
        joined = [x for _, ids in sorted(pieces) for x in ids]
        assert joined == wanted[doc] * (2 if doc == 904 else 1)
    fills = []
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        fills.append(at)
    assert sorted(fills)[1:] == [2048] * (len(fills) - 1)


def test_binary_rows_round_trip(spark):
    wanted, found = expected(), defaultdict(list)
    for r in packed_rows(documents(spark, ROWS)).collect():
        ids, ends = np.frombuffer(r["token_ids"], dtype="<u4"), r["cumulative_lengths"]
        assert len(ids) == 2048 and ends[-1] == r["n_tokens"] and not ids[ends[-1]:].any() and r["position_resets"] == ends[:-1]
        for doc, start, a, b in zip(r["doc_ids"], r["doc_starts"], ends, ends[1:]):
            found[doc].append((start, ids[a:b].tolist()))
    assert {d: [x for _, ids in sorted(p) for x in ids] for d, p in found.items()} == {
        d: ids * (2 if d == 904 else 1) for d, ids in wanted.items()}


def test_best_fit_takes_the_fullest_row_with_room():
    sizes = np.random.default_rng(3).integers(1, 101, 500).tolist()
    free: list[int] = []
    for size in sorted(sizes, reverse=True):
        fits = [f for f in free if f >= size]
        if fits:
            free[free.index(min(fits))] -= size
        else:
            free.append(100 - size)
    rows = best_fit_decreasing(sizes, 100)
    assert sorted(i for row in rows for i in row) == list(range(500))
    assert sorted(100 - sum(sizes[i] for i in row) for row in rows) == sorted(free)


def test_hilbert_neighbours_touch():
    grid = np.array(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1).T
    order = grid[np.argsort(hilbert_index(grid, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()
