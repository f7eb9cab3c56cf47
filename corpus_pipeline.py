"""Prepare a document collection for training: filter, deduplicate, decontaminate, pack.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder), works on all
documents that the step before kept, and returns a table.  ``run`` writes every
step's result under the shared checkpoint folder and hands it to the next, so a
lost executor never costs more than the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.curve_packing import pack_along_curve
from lodgeflow.llm.decontamination import benchmark_leaks
from lodgeflow.llm.near_duplicates import near_duplicate_groups
from lodgeflow.llm.repeated_lines import delete_repeated_runs
from lodgeflow.llm.row_ids import ROW_ID, with_own_ids
from lodgeflow.llm.scratch import Scratch
from lodgeflow.llm.toxic_spans import fit_toxicity, toxicity_scores
from lodgeflow.llm.words import split_words
from lodgeflow.operators.skew import broadcast_if_small
from lodgeflow.sources.tables import read_table

MAX_BROADCAST_IDS = 2_000_000
# Share of a benchmark item's word windows that makes a document a leak.
MIN_COVERED = 0.2
# Executors still hold memory from the stages before packing, so its processes remember fewer words than by default.
REMEMBERED_WORDS = 100_000


def _without(spark: SparkSession, docs: DataFrame, key: str, rejected: DataFrame, label: str) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in ``rejected`` (one column); rows without a key stay."""
    ids = Scratch(spark, label).save(rejected.toDF("_rejected").distinct(), "rejected")
    kept = docs.join(broadcast_if_small(ids, MAX_BROADCAST_IDS), F.col(key) == F.col("_rejected"), "left_anti")
    return kept.drop(ROW_ID)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity; null and empty texts too.

    Rows with one id and different texts are judged by themselves.
    """
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    rows, key = with_own_ids(spark, docs, "doc_id")
    scores = toxicity_scores(rows, model, id_col=key)
    return _without(spark, rows, key, scores.where("score >= 0.5").select(scores.columns[0]), "toxic")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without line runs that an earlier one has; those left without a word go.

    Texts that were null, empty or blank before stay.
    """
    cleaned = delete_repeated_runs(spark, docs).where(F.col("deleted_lines").eqNullSafe(0) | (F.size(split_words(F.col("text"))) > 0))
    cleaned = cleaned.drop("deleted_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates (similarity 0.8 or more).

    Rows with one id are compared like all others: different texts stay, and of
    repeated rows one does.  Null, empty and blank texts and rows without an id
    are no duplicates.
    """
    rows, key = with_own_ids(spark, docs, "doc_id")
    groups = near_duplicate_groups(spark, rows, id_col=key, percent=80)
    return _without(spark, rows, key, groups.where("not kept").select("doc_id"), "near-duplicates")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold less than ``MIN_COVERED`` of any benchmark item; null and empty texts hold nothing.

    Rows with one id and different texts are judged by themselves.
    """
    rows, key = with_own_ids(spark, docs, "doc_id")
    leaks = benchmark_leaks(spark, rows, read_table(spark, folder, "benchmark"), id_col=key)
    return _without(spark, rows, key, leaks.where(F.col("covered") >= MIN_COVERED).select("doc_id"), "benchmark")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: one row per piece of a document, with its token ids.

    Null and empty texts take one end token; repeated rows are packed as often as they come.
    """
    return pack_along_curve(spark, docs, remembered_words=REMEMBERED_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs, stored = read_table(spark, folder, "documents"), Scratch(spark, "pipeline")
    for name, stage in STAGES:
        before, docs = docs, stored.save(stage(spark, docs, folder), name.replace(" ", "-"))
        stored.drop(before)
    return docs
