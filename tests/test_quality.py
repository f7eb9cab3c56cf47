"""Data-quality rules, counts, report and row tags."""

from __future__ import annotations

import os

import pytest


def test_value_counts_with_a_hot_value(spark):
    # One value holds most rows; the top-k set is forced to miss some values.
    rows = [("hot",)] * 500 + [(f"v{i % 40}",) for i in range(200)] + [(None,)] * 30
    df = spark.createDataFrame(rows, "v string").repartition(7)
    from lodgeflow.operators.skew import attach_value_counts
    out = attach_value_counts(df, "v", "n", top_k=3, salt_buckets=5).collect()
    assert len(out) == len(rows)
    for r in out:
        if r["v"] is None:
            assert r["n"] == 0
        elif r["v"] == "hot":
            assert r["n"] == 500
        else:
            assert r["n"] == 5
