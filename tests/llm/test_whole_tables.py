"""Empty tables through every operator, and the pipeline over planted cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodgeflow.llm import queries
from tests.llm.rows import ODD, documents, prose

QUERIES = [queries.near_duplicate_documents, queries.language_model_scores, queries.documents_with_benchmark_items,
           queries.curve_packed_documents, queries.documents_without_repeated_lines, queries.document_quality,
           queries.document_licenses, queries.toxicity_of_documents, queries.binary_packed_documents]

ITEM = "a train leaves the old station at noon and reaches the harbour after three hours, how far away is the harbour from there"


def write_tables(spark, folder: str, rows: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 0, int("snarkfang" in (t or ""))) for i, t in rows], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("empty")), [])


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables_give_no_rows(spark, empty, query):
    assert query(spark, empty).count() == 0


def test_pipeline_on_empty_tables(spark, empty):
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_pipeline_drops_planted_cases_and_keeps_the_rest(spark, tmp_path):
    clean = [(i, prose(i, 90)) for i in range(60)]
    toxic = [(100 + i, prose(100 + i, 40) + " snarkfang " + prose(200 + i, 40) + " snarkfang") for i in range(20)]
    near = clean[7][1].split()
    near[45] = "changed"
    passage = prose(77, 60)
    rows = [*ODD, *clean, *toxic, (300, clean[5][1]), (301, " ".join(near)), (302, prose(302, 50) + " " + ITEM),
            (303, prose(303, 50) + "\n" + passage), (304, passage + "\n" + prose(304, 50))]
    folder = write_tables(spark, str(tmp_path), rows)
    docs = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == documents(spark, []).columns, name
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    gone = {*range(100, 120), 300, 301, 302}
    assert texts.keys() == {i for i, _ in rows} - gone
    assert texts[304] == prose(304, 50)
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select(F.countDistinct("doc_id")).first()[0] == len(texts) - 1
