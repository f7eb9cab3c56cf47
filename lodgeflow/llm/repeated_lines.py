"""Delete runs of lines that an earlier document already has.

Every line gets an id by its content.  Prefix doubling names longer and longer
line runs: the run of 2n lines at a place is named by the names of the two runs of
n lines in it, so equal runs have equal names, and the suffixes that share a name
form an interval of the suffix array.  Going back from the longest names to the
shortest, each place finds the longest run that also starts at an earlier place,
the depth of its deepest interval with an earlier suffix.  The earliest suffix of an
interval takes part in all steps below it, so a run of any length is found whole,
also if it comes only twice.  Runs of enough words are deleted wherever they come
again; the first copy stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.arrays import bind
from lodgeflow.llm.row_ids import with_own_ids
from lodgeflow.llm.scratch import Scratch
from lodgeflow.llm.words import split_words
from lodgeflow.operators.skew import broadcast_if_small

MIN_RUN_WORDS = 30
MAX_BROADCAST_DOCS = 1_000_000


def repeated_runs(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Line runs to delete: ``doc_id`` and ``runs``, an array of (``first``, ``last``) line numbers from 0.

    Documents are in order of their ids; a run is deleted if it has at least
    ``min_words`` words and also starts at an earlier place, in this or another
    document.  Lines without a word neither count nor end a run; between deleted
    lines they go too.  Documents
    without such runs, null texts and rows without an id are not returned.  No
    id may repeat (:func:`delete_repeated_runs` sees to that).
    """
    scratch = Scratch(spark, "repeated-lines")
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    listed = F.transform(F.split("text", "\n"), lambda x, i: F.struct(F.xxhash64(x).alias("name"), F.size(split_words(x)).alias("words"), i.alias("line")))
    # ``at`` numbers the lines that have a word, ``line`` all lines.
    lines = scratch.save(texts.select("doc", F.posexplode(F.filter(listed, lambda x: x["words"] > 0)).alias("at", "x"))
                         .select("doc", "at", "x.*"), "lines")
    again = scratch.save(lines.groupBy("name").agg(F.min(F.struct("doc", "at")).alias("first"), F.max(F.struct("doc", "at")).alias("end"))
                         .where("first <> end").select("name"), "repeated")
    lines = scratch.save(lines.join(again, "name").select("doc", "at", "name", "words", "line"), "candidates")

    longest = lines.groupBy("doc").count().agg(F.max("count")).first()[0] or 0
    order = Window.partitionBy("doc").orderBy("at")
    names = lines.withColumn("total", F.sum("words").over(order)).withColumn("n0", F.col("name"))
    levels = max(int(longest).bit_length() - 1, 0)
    for k in range(levels):
        half = 1 << k
        behind = F.lead(f"n{k}", half).over(order)
        # Both halves must be whole: no gap between them, and neither cut short by the text's end.
        whole = (F.lead("at", half).over(order) == F.col("at") + half) & F.col(f"n{k}").isNotNull() & behind.isNotNull()
        names = names.withColumn(f"n{k + 1}", F.when(whole, F.xxhash64(F.lit(k), f"n{k}", behind)))
    names = scratch.save(names.drop("name"), "names")

    state = names.select("doc", "at", F.lit(0).alias("length"), F.lit(0).cast("long").alias("prefix"))
    # The first place of each run that was found stays shorter than the run, so it stands here for the next steps.
    heads = state.limit(0)
    for k in range(levels, -1, -1):
        ahead = names.select("doc", F.col("at").alias("next"), F.col(f"n{k}").alias("more")).where("more is not null")
        both = state.withColumn("head", F.lit(False)).unionByName(heads.withColumn("head", F.lit(True)))
        tried = (both.withColumn("next", F.col("at") + F.col("length")).join(ahead, ["doc", "next"], "left")
                 .withColumn("longer", F.when(F.col("more").isNotNull(), F.xxhash64("prefix", "more", "length"))).drop("next", "more"))
        tried = scratch.save(tried, "tried")
        first = scratch.save(tried.where("longer is not null").groupBy("longer")
                             .agg(F.min(F.struct("doc", "at")).alias("first"), F.first("length").alias("before"), F.count(F.lit(1)).alias("n"))
                             .where("n > 1").drop("n"), "first")
        later = F.coalesce(F.struct("doc", "at") > F.col("first"), F.lit(False))
        # A name that comes once needs no partner in the join, and neither does a missing one.
        state = (tried.where("not head").join(first.drop("before"), "longer", "left")
                 .select("doc", "at", F.when(later, F.col("length") + (1 << k)).otherwise(F.col("length")).alias("length"),
                         F.when(later, F.col("longer")).otherwise(F.col("prefix")).alias("prefix")))
        state = scratch.save(state, "state")
        heads = heads.unionByName(first.select("first.doc", "first.at", (F.col("before") + (1 << k)).alias("length"), F.col("longer").alias("prefix")))
        scratch.drop(tried)

    last = names.select("doc", F.col("at").alias("end"), F.col("total").alias("upto"), F.col("line").alias("last"))
    runs = (state.where("length > 0").withColumn("end", F.col("at") + F.col("length") - 1)
            .join(names.select("doc", "at", "words", "total", F.col("line").alias("first")), ["doc", "at"]).join(last, ["doc", "end"])
            .where(F.col("upto") - F.col("total") + F.col("words") >= min_words))
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (runs.withColumn("new", F.when(F.col("at") <= F.coalesce(reach, F.lit(-1)) + 1, 0).otherwise(1))
            .withColumn("island", F.sum("new").over(order)).groupBy("doc", "island").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy(F.col("doc").alias("doc_id")).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs")))


def delete_repeated_runs(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``docs`` without repeated line runs, and ``deleted_lines``: how many lines each text lost.

    All columns and rows stay, in their order of columns; a text whose lines all
    go becomes ''.  Rows that repeat an id are documents of their own, one after
    the other.  A null text and a row without an id stay as they are; an empty
    table gives an empty one; texts of any length are searched whole.  A column
    ``deleted_lines`` of ``docs`` is replaced.
    """
    columns = [c for c in docs.columns if c != "deleted_lines"]
    docs, key = with_own_ids(spark, docs, id_col)
    runs = repeated_runs(spark, docs, key, text_col, min_words)
    runs = Scratch(spark, "repeated-runs").save(runs.select(F.col("doc_id").alias("_run_doc"), F.col("runs").alias("_runs")), "runs")
    joined = docs.join(broadcast_if_small(runs, MAX_BROADCAST_DOCS), F.col(key).cast("long") == F.col("_run_doc"), "left")
    kept = bind(F.col("_runs"), lambda runs: F.filter(
        F.split(F.col(text_col), "\n"), lambda line, i: ~F.exists(runs, lambda r: (i >= r["first"]) & (i <= r["last"]))))
    text = F.when(F.col("_runs").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    lost = F.coalesce(F.aggregate("_runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1), F.lit(0))
    return joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in columns], lost.alias("deleted_lines"))
