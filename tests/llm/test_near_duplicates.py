"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from lodgeflow.llm.near_duplicates import near_duplicate_groups
from tests.llm.rows import ODD, VOCABULARY, documents, prose


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_all_pairs(rows: list[tuple], percent: int) -> dict:
    sets = {i: shingles(t) for i, t in rows if i is not None}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_matches_all_pairs(spark, percent):
    rng, rows = random.Random(5), list(ODD)
    for group in range(12):
        words = prose(group, 120).split()
        for copy in range(4):
            rows.append((group * 10 + copy, " ".join(words).title() if copy == 2 else " ".join(words)))
            words[rng.randrange(120)] = rng.choice(VOCABULARY)
    wanted = by_all_pairs(rows, percent)
    got = near_duplicate_groups(spark, documents(spark, rows), percent=percent).collect()
    assert len(got) == len(rows)
    for row in got:
        if row["doc_id"] is None:
            assert row["kept"]
        else:
            assert (row["n_shingles"], row["component_id"]) == wanted[row["doc_id"]]
            assert row["kept"] == (row["doc_id"] == row["component_id"])


def test_large_group_of_copies_is_one_component(spark):
    base = prose(1, 300).split()
    rows = []
    for i in range(400):
        words = list(base)
        words[i % 300] = f"changed{i}"
        rows.append((i, " ".join(words)))
    got = near_duplicate_groups(spark, documents(spark, rows)).where("kept").collect()
    assert [r["doc_id"] for r in got] == [0]
