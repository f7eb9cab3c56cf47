"""Periodic runs against a search over every period."""

from __future__ import annotations

import random

from lodgeflow.llm import periodic_runs as pr
from lodgeflow.llm.queries import periodic_run_report
from tests.llm.rows import ODD, documents, prose


def every_period(words: list, min_repeats: int = 4, min_words: int = 6) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            inside = any(a <= start and start + length <= a + size for a, size, p in found)
            if end > start and length >= max(min_words, min_repeats * period) and not inside:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def test_runs_match_a_search_over_every_period(monkeypatch):
    choose = random.Random(5)
    for _ in range(1500):
        words = choose.choices(range(choose.choice([1, 2, 2, 3, 6])), k=choose.randint(0, 90))
        if len(words) > 5 and choose.random() < 0.6:
            start = choose.randrange(len(words))
            period = choose.randint(1, 1 + (len(words) - start) // 3)
            words = words[:start] + [words[start + i % period] for i in range(len(words) - start)]
        # The words may come in portions of any size.
        monkeypatch.setattr(pr, "APPENDED_WORDS", choose.choice([1, 3, 7, 16, 1000]))
        assert pr.runs_of_words(words) == every_period(words), words


def test_texts_are_cut_down_to_one_period(spark):
    chant, long_one = "na " * 9 + "hey", prose(1, 30) + " " + "tick tock boom " * 40_000
    rows = [*ODD, (1, chant), (2, prose(2, 50)), (3, long_one), (4, "Na na " * 2 + "Na")]
    found = {r["doc_id"]: r for r in pr.periodic_runs(documents(spark, rows)).collect()}
    assert found.keys() == {i for i, _ in rows}
    assert [tuple(r) for r in found[1]["runs"]] == [(0, 9, 1)] and found[1]["collapsed"] == "na hey"
    assert found[2]["runs"] == [] and found[2]["collapsed"] == prose(2, 50)
    assert [tuple(r) for r in found[3]["runs"]] == [(30, 120_000, 3)] and found[3]["collapsed"].endswith("tick tock boom")
    assert found[4]["runs"] == []  # five words are too few
    assert all(found[i]["n_words"] == 0 and found[i]["collapsed"] == "" for i in (901, 902, 903))


def test_the_longest_lasting_run_is_reported(spark):
    text = "a b " * 5 + "x y z " + "c " * 7 + "q " + "d " * 7 + "end"
    row = periodic_run_report(documents(spark, [(1, text), (2, None)])).orderBy("doc_id").collect()
    assert (row[0]["n_runs"], row[0]["start"], row[0]["length"], row[0]["period"], row[0]["exponent_milli"]) == (3, 13, 7, 1, 7000)
    assert row[1]["n_runs"] == 0 and row[1]["start"] is None and row[1]["exponent_milli"] is None
    assert row[1]["runs_sha256"] == row[1]["collapsed_sha256"] is not None
