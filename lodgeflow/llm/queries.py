"""The operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.binary_packing import write_packed
from lodgeflow.llm.context_tree import score_texts
from lodgeflow.llm.curve_packing import pack_along_curve
from lodgeflow.llm.decontamination import benchmark_leaks
from lodgeflow.llm.license_scan import scan_licenses
from lodgeflow.llm.near_duplicates import near_duplicate_groups
from lodgeflow.llm.periodic_runs import longest_lasting, periodic_runs
from lodgeflow.llm.quality_outliers import judge_quality
from lodgeflow.llm.repeated_lines import delete_repeated_runs
from lodgeflow.llm.toxic_spans import fit_toxicity, toxicity_scores
from lodgeflow.llm.trie_bpe import encode_texts
from lodgeflow.llm.url_filter import judge_urls
from lodgeflow.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicate_groups(spark, read_table(spark, folder, "documents"))


def curve_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences, similar documents side by side."""
    return pack_along_curve(spark, read_table(spark, folder, "documents")).drop("ids")


def binary_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packed token rows of all documents: borders, members and a checksum of each row's ids."""
    rows = write_packed(spark, read_table(spark, folder, "documents"))
    return rows.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def _in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fixed fold, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of a fifth of the documents are never learned."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(~_in_fold("doc_id", 5, 0)))
    scores = toxicity_scores(docs, model)
    return scores.select("doc_id", _in_fold("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, folder, "pages", ["page_id", "url"]), URL_RULES)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Context-tree and word-frequency score of every document; a seventh of them is never learned from."""
    return score_texts(spark, read_table(spark, folder, "documents"), _in_fold("doc_id", 7, 2))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return judge_quality(spark, read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return scan_licenses(spark, read_table(spark, folder, "documents"))


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    return benchmark_leaks(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every document after deleting line runs that an earlier document has."""
    cleaned = delete_repeated_runs(spark, read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "deleted_lines")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per text: number of periodic runs, the one that repeats most often, and checksums of runs and shortened text."""
    found = periodic_runs(docs).withColumn("best", longest_lasting(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def byte_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of byte-level tokens of every document, and checksums of its ids and of the text decoded from them."""
    coded = encode_texts(read_table(spark, folder, "documents"), with_decoded=True)
    return coded.select("doc_id", F.expr("length(token_ids) div 4").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
