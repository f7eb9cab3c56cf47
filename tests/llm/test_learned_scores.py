"""The language model adds up and learns; toxicity is found in texts kept out of training; leaks are found."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lodgeflow.llm.context_tree import build_tree, byte_runs, run_scores, score_texts
from lodgeflow.llm.decontamination import benchmark_leaks
from lodgeflow.llm.scratch import Scratch
from lodgeflow.llm.toxic_spans import chain_odds, fit_toxicity, toxicity_scores
from tests.llm.rows import ODD, documents, prose


def test_word_baseline_and_learning(spark):
    rows = [*ODD, *[(i, prose(i, 60)) for i in range(80)], (500, "qzjx vwkq xjzq " * 20)]
    held = {i: i is None or i % 4 == 0 for i, _ in rows}
    train = Counter(w for i, t in rows if not held[i] for w in [*(t or "").lower().split(), None])
    total, kinds = sum(train.values()), len(train)
    got = score_texts(spark, documents(spark, rows), F.col("doc_id") % 4 == 0).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        words = [*(texts[r["doc_id"]] or "").lower().split(), None]
        base = sum(math.log10((train[w] + 1) / (total + kinds + 1)) for w in words)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[r["doc_id"]], len(words), sum(w in train for w in words), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9, abs_tol=1e-9)
    score = {r["doc_id"]: r["score"] / max(1, len(texts[r["doc_id"]] or "")) for r in got}
    assert score[4] > -0.75 and score[500] < 2 * score[4]


def test_probabilities_of_the_next_byte_add_up_to_one(spark):
    data = np.frombuffer(prose(1, 500).encode(), dtype=np.uint8)
    keys, n = np.unique(byte_runs(np.array([0, len(data)]), data), return_counts=True)
    runs = spark.createDataFrame([(int(k), int(c)) for k, c in zip(keys, n)], "key long, n long")
    tables = build_tree(spark, runs, Scratch(spark, "test"))
    for before in (keys[0], keys[200], np.uint64(0), np.uint64(0xFFFFFFFFFF00)):
        every = (before & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
        assert math.isclose((10 ** run_scores(every, tables)).sum(), 1, rel_tol=1e-4)


def test_marginals_match_all_taggings():
    force, steps = np.array([0.3, -1.2, 2.0, 0.5]), np.array([[0.2, -0.5], [0.1, 0.9]])
    weight = {}
    for code in range(16):
        tags = [code >> k & 1 for k in range(4)]
        weight[code] = math.exp(sum(f for f, t in zip(force, tags) if t) + sum(steps[a, b] for a, b in zip(tags, tags[1:])))
    ahead, back = chain_odds(force, np.array([0]), steps)
    for k in range(4):
        share = sum(w for code, w in weight.items() if code >> k & 1) / sum(weight.values())
        assert math.isclose(ahead[k] * back[k] / (1 + ahead[k] * back[k]), share, rel_tol=1e-9)


def test_toxicity_of_unseen_documents(spark):
    # The words that mark toxic texts are made up for the test.
    rng, rows = random.Random(3), list(ODD)
    for i in range(300):
        words = prose(i, rng.randrange(20, 80)).split()
        if i % 3 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["grumblewort", "snarkfang", "vilespit"]))
        rows.append((i, " ".join(words)))
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(5000, 1), (901, None)], "doc_id long, toxic int")
    got = toxicity_scores(docs, fit_toxicity(docs, labels)).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    texts = dict(rows)
    for r in got:
        if r["doc_id"] is not None and 200 <= r["doc_id"] < 300:
            assert (r["score"] >= 0.5) == (r["doc_id"] % 3 == 0)
            assert {texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]} <= {"grumblewort", "snarkfang", "vilespit"}
        elif r["doc_id"] is None or r["doc_id"] > 300:
            assert r["score"] < 0.5


def test_inflected_toxic_words_are_known_by_their_stem(spark):
    # The stem is made up for the test; each ending comes only once or twice.
    rows = [(i, prose(i, 40) + (f" snarkf{prose(i + 7000, 1)} {prose(i, 5)}" if i % 3 == 0 else "")) for i in range(300)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] >= 0.5 for r in toxicity_scores(docs, fit_toxicity(docs, labels)).collect()}
    assert sum(got[i] == (i % 3 == 0) for i in range(200, 300)) >= 99


def test_balanced_labels_still_find_toxic_words(spark):
    rows = [(i, prose(i, 30) + (" grumblewort" if i % 2 else "")) for i in range(200)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] >= 0.5 for r in toxicity_scores(docs, fit_toxicity(docs, labels)).collect()}
    assert all(got[i] == bool(i % 2) for i in range(150, 200))


def test_benchmark_items_with_other_values(spark):
    item = "Anna has 12 apples and gives 5 apples to Ben before they walk home, so how many apples does Anna still have after that walk"
    other = "the quick brown fox jumps over the lazy dog while seven small cats watch from an old wooden fence nearby"
    benchmark = spark.createDataFrame([(1, item), (2, other), (2, other), (3, None), (4, "too short"), (None, other)], "item_id long, text string")
    renamed = item.replace("Anna", "Clara").replace("Ben", "Omar").replace("12", "31").replace("5", "8")
    mixed = "Anna has 12 apples and gives 5 apples to Ben before they walk home, so how many apples does Zoe still have after that walk"
    rows = [*ODD, (1, prose(1, 50) + " " + item + " " + prose(2, 50)), (2, prose(3, 20) + " " + renamed), (3, prose(4, 200)),
            (4, "Intro. " + other.upper()), (5, "Intro. " + other + "."), (6, mixed)]
    got = benchmark_leaks(spark, documents(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} >= {(1, 1), (2, 1), (5, 2)}
    assert not {r["doc_id"] for r in got} & {3, 901, 902, 903, 904, 905, None}
    assert {r["doc_id"]: r["start"] for r in got}[1] == 50


def test_items_with_values_of_other_lengths_are_found(spark):
    # Made-up questions.
    asked = "{0} has {1} apples and pays {2} coins for each box while {0} sells {1} pears at {2} coins, so what is left"
    river = "the slow river turns east below the ancient stone{} bridge before it reaches the wide northern harbour town"
    benchmark = spark.createDataFrame([(1, asked.format("Tom", "40", "3")), (2, river.format(""))], "item_id long, text string")
    rows = [(1, "we read that " + asked.format("Mary Ann", "1,250", "3.50") + " again"), (2, river.format(" and mossy")), (3, prose(5, 80))]
    got = benchmark_leaks(spark, documents(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 1), (2, 2)}


def test_short_items_and_other_letter_cases_are_found(spark):
    # Made-up questions.
    short, dense = "What is the capital of Australia?", "Add 3 kg, 4 km, Tom, 5 cm, Ann, 6 mm, Bob and 7 days"
    long = "Anna walks from the old mill to the harbour and then back along the river before Ben closes the gate"
    benchmark = spark.createDataFrame([(1, short), (2, dense), (3, long)], "item_id long, text string")
    rows = [(1, "so " + short), (2, "now " + dense + " more"), (3, "INTRO. " + long.upper()), (4, "what is the capital of austria"), (5, short.upper())]
    got = benchmark_leaks(spark, documents(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 1), (2, 2), (3, 3), (5, 1)}
