"""Rows that share an id but not a text are judged by themselves."""

from __future__ import annotations

import corpus_pipeline
from lodgeflow.llm.decontamination import benchmark_leaks
from lodgeflow.llm.near_duplicates import near_duplicate_groups
from lodgeflow.llm.repeated_lines import delete_repeated_runs
from tests.llm.rows import documents, prose


def near(text: str) -> str:
    return text.replace(" ", " changed ", 1)


def test_groups_of_similar_texts_under_one_id(spark):
    a, b, c = prose(1, 200), prose(2, 200), prose(3, 200)
    rows = [(7, a), (7, near(a)), (7, b), (8, near(b)), (9, c), (9, c), (None, a)]
    found = near_duplicate_groups(spark, documents(spark, rows)).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1, r["kept"]) for r in found) == [
        (-1, -1, True), (7, 7, True), (7, 7, True), (7, 7, True), (8, 7, False), (9, 9, True), (9, 9, True)]


def test_lines_of_other_texts_under_one_id_stay(spark):
    passage = "\n".join(prose(50 + i, 10) for i in range(4))
    rows = [(i, passage) for i in range(1, 4)]
    alone = [(i, "\n".join(prose(100 * i + k, 10) for k in range(4))) for i in range(1, 4)]
    docs = documents(spark, rows + alone).withColumnRenamed("words", "deleted_lines")
    found = delete_repeated_runs(spark, docs)
    assert found.columns.count("deleted_lines") == 1
    assert sorted((r["doc_id"], r["text"]) for r in found.collect()) == sorted([(1, passage), (2, ""), (3, ""), *alone])


def test_pipeline_stages_keep_one_row_of_each_text(spark):
    rows = [(1, prose(1, 80)), (1, prose(2, 80)), (1, prose(2, 80)), (2, prose(3, 80)), (None, prose(4, 80))]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "")
    assert kept.columns == documents(spark, []).columns
    assert sorted(r["text"] for r in kept.collect()) == sorted(prose(i, 80) for i in range(1, 5))


def test_very_short_items_match_nothing(spark):
    items = spark.createDataFrame([(1, "Yes"), (2, "What is the capital of Australia?")], "item_id long, text string")
    docs = documents(spark, [(1, "Yes, he said, " + prose(1, 40)), (2, prose(2, 9) + ". What is the capital of Australia? " + prose(3, 9))])
    assert [(r["doc_id"], r["item_id"]) for r in benchmark_leaks(spark, docs, items).collect()] == [(2, 2)]
