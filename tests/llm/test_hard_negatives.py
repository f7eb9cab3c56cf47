"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgeflow.llm import hard_negatives as hn

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


@pytest.mark.parametrize("top", [3, 200, 70_000, 1 << 29])
def test_packed_products_are_exact(top):
    choose = np.random.default_rng(top)
    for n, m, size in [(1, 1, 1), (5, 7, 3), (4, 33, 64), (3, 0, 8)]:
        a, b = (choose.integers(-top, top, (k, size), endpoint=True) for k in (n, m))
        assert (hn.inner_products(a.astype(float), b.astype(float)) == a @ b.T).all()


def test_products_beyond_64_bits_end_at_the_limit():
    assert hn.inner_products(np.array([[1e30, 0.0]]), np.array([[1e30, 1.0], [-1e30, 2.0]])).tolist() == [[(1 << 63) - 1, -1 << 63]]


def all_pairs(rows: list[tuple]) -> list[tuple]:
    usable = [(i, np.floor(np.array(v, dtype=float) * 256), y) for i, v, y in rows
              if y is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for _, v, _ in usable)
    usable = [(i, np.pad(v, (0, width - len(v))), y) for i, v, y in usable]
    out = []
    for anchor, vector, label in usable:
        if anchor % 10:
            continue
        scored = sorted((-int(vector @ v), i, y) for i, v, y in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            negatives = [(s, i) for s, i, y in scored if y != label and 30 * -score <= 100 * -s <= 90 * -score][:10]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(negatives, 1)]
    return sorted(out)


@pytest.mark.parametrize("pass_components", [hn.PASS_COMPONENTS, 200])
def test_matches_all_pairs(spark, monkeypatch, pass_components):
    monkeypatch.setattr(hn, "PASS_COMPONENTS", pass_components)
    choose = np.random.default_rng(2)
    centre = choose.normal(0, 0.1, 8)
    # Few different values, so that many scores tie.
    rows = [(i, (np.round(centre + choose.normal(0, 0.1, 8), 1)).tolist(), int(choose.integers(0, 4))) for i in range(400)]
    rows += [(400, None, 1), (410, [0.1] * 8, None), (420, [0.1, None] + [0.1] * 6, 1), (430, [float("nan")] * 8, 1),
             (440, [float("inf")] + [0.0] * 7, 2), (450, [0.3, 0.2], 1), (460, [], 1), (470, [0.2] * 8, 99)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, id string, rank int")
    found = hn.mine_hard_negatives(spark, table.repartition(5), F.col("vec_id") % 10 == 0).select(*COLUMNS).collect()
    wanted = all_pairs(rows)
    assert wanted and sorted(map(tuple, found)) == wanted


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hn.mine_hard_negatives(spark, table, F.col("vec_id") % 100 == 0).count() == 0
