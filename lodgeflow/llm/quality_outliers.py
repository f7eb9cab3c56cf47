"""Quality rules on text statistics, and robust multivariate outliers per language and source.

Simple limits reject texts with too few or too repetitive words.  The others
are compared with their language and source: the minimum-covariance-determinant
estimate fits a mean and a covariance to the tightest three quarters of a group's
statistics, so bad texts do not widen it, and a text far outside in Mahalanobis
distance is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.arrays import bind, window_hashes
from lodgeflow.llm.scratch import Scratch
from lodgeflow.llm.words import split_words
from lodgeflow.operators.skew import broadcast_if_small

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
CORE_SHARE = 0.75
STEPS = 4
MIN_GROUP = 100
# Squared distance beyond which a text is rejected, in units of the core's typical (median) distance.
CUTOFF = 25.0
# Smallest spread of each statistic, so that a group with one constant value rejects no slight deviation.
FLOOR = 0.02
_WHITE = " \t\n\x0b\x0c\r"
_STATS = ["x0", "x1", "x2", "x3"]


def repeated_words(words: Column) -> Column:
    """Number of words inside runs of ``WINDOW`` words that occur at least twice in the text."""
    def covered(runs: Column) -> Column:
        again = F.filter(runs, lambda x, k: (x["run"] == F.get(runs, k - 1)["run"]) | (x["run"] == F.get(runs, k + 1)["run"]))
        places = F.sort_array(F.transform(again, lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(places, start, lambda a, at: F.struct(
            (a["total"] + F.least(F.lit(WINDOW), at - a["last"])).alias("total"), at.alias("last")), lambda a: a["total"])

    tagged = F.transform(window_hashes(words, WINDOW), lambda h, i: F.struct(h.alias("run"), i.alias("at")))
    return bind(F.sort_array(tagged), covered)


def text_statistics(text: Column) -> dict[str, Column]:
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, _WHITE, "") != "")
    return {
        "word_chars": F.length(F.translate(text, _WHITE, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, "#*$%&|<>", "")),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
    }


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group's statistics."""
    n = len(_STATS)
    sums = rows.groupBy("team").agg(
        *[F.avg(x).alias(f"m{i}") for i, x in enumerate(_STATS)],
        *[F.covar_pop(_STATS[i], _STATS[j]).alias(f"c{i}{j}") for i in range(n) for j in range(i + 1)])
    for i in range(n):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") + (FLOOR if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            sums = sums.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    return sums.drop(*[f"c{i}{j}" for i in range(n) for j in range(i + 1)])


def _distances(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """Add each row's squared Mahalanobis distance, by forward substitution."""
    out, total = rows.join(broadcast_if_small(fit), "team"), F.lit(0.0)
    for i in range(len(_STATS)):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"z{j}")
        out = out.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
        total = total + F.col(f"z{i}") * F.col(f"z{i}")
    return out.select(*rows.columns, total.alias("distance"))


def judge_quality(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Statistics and verdict of every document, one row per input row.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and the robust
    ``distance`` (null where ``base_failed``).  A null text has no words and
    fails.  Null languages and sources are groups of their own; a group with
    fewer than ``MIN_GROUP`` texts is judged with all small groups together.
    """
    scratch = Scratch(spark, "quality")
    text = F.col("text")
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                         F.xxhash64(F.col(lang_col), F.col(source_col)).alias("team"))
    counts = bind(split_words(text), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    stats = text_statistics(text)
    rows = source.select("doc_id", "team", counts.alias("counts"), *[c.cast("long").alias(k) for k, c in stats.items()])
    rows = rows.select("doc_id", "team", F.col("counts.n_words").cast("long").alias("n_words"), *stats,
                       F.coalesce("counts.n_repeat_words", F.lit(0)).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    words = F.greatest("n_words", F.lit(1))
    measured = scratch.save(rows.withColumns({
        "base_failed": failed,
        "x0": F.log(words) / 2, "x1": 5 * F.log((F.col("word_chars") + 1) / words),
        "x2": 4 * F.sqrt(F.col("n_symbols") / words), "x3": F.sqrt(F.col("n_repeat_words") / words)}), "statistics")

    passed = measured.where("not base_failed")
    small = passed.groupBy("team").count().where(F.col("count") >= MIN_GROUP).select("team", F.lit(True).alias("large"))
    grouped = scratch.save(measured.join(broadcast_if_small(small), "team", "left")
                           .withColumn("team", F.when(F.col("large"), F.col("team")).otherwise(0)).drop("large"), "groups")
    passed = grouped.where("not base_failed").select("team", *_STATS)
    core, fit = passed, None
    for step in range(STEPS):
        fit = scratch.save(_estimate(core), f"fit-{step}")
        measured_rows = _distances(passed, fit)
        limits = scratch.save(measured_rows.groupBy("team").agg(
            F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"),
            F.percentile_approx("distance", 0.5, 1000).alias("typical")), f"limits-{step}")
        core = measured_rows.join(broadcast_if_small(limits), "team").where("distance <= limit").select("team", *_STATS)
    judged = (_distances(grouped, fit).join(broadcast_if_small(limits), "team")
              .withColumn("distance", F.when(~F.col("base_failed"), F.col("distance") / F.greatest("typical", F.lit(1e-3)))))
    missing = grouped.join(broadcast_if_small(fit.select("team")), "team", "left_anti").withColumn("distance", F.lit(None).cast("double"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance"]
    result = judged.select(*columns).union(missing.select(*columns))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)
    return result.select(*columns[:-1], kept.alias("kept"), "distance")
