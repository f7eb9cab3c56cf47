"""Skew-safe helpers: per-value occurrence counts and size-checked broadcasts.

A column may hold one value in a third of all rows (a kiosk address, a
placeholder e-mail).  Joining per-value counts back to the rows on that value
would send all of those rows to one task.  :func:`attach_value_counts` avoids
this:

1. counts are a ``groupBy`` aggregate, so the map side pre-aggregates and the
   hot value costs one row per input partition in the shuffle;
2. the ``top_k`` most frequent values form a set of at most ``top_k`` rows -
   a proven size bound - and are broadcast;
3. every other value holds at most ``total / (top_k + 1)`` rows, so the
   shuffle join for them is balanced; rows of the hot values take a salted
   join key that matches nothing and spreads them over ``salt_buckets``
   hash partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_TOP_K = 1024
DEFAULT_SALT_BUCKETS = 256
# Largest dimension, in rows, that the enrichment joins broadcast.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the row count against a bound.

    Beyond the bound the plain DataFrame is returned and Spark shuffles (or
    adaptive execution picks a broadcast from measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def attach_value_counts(df: DataFrame, column: str, out_col: str,
                        top_k: int = DEFAULT_TOP_K,
                        salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Add ``out_col``: how many rows of ``df`` hold this row's value of ``column``.

    NULL values get a count of 0.  Rows and their order are otherwise
    unchanged (no row is dropped or added).
    """
    key = F.col(column)
    counts = (df.where(key.isNotNull())
              .groupBy(key.alias("_vc_value"))
              .agg(F.count(F.lit(1)).alias("_vc_n")))
    hot = F.broadcast(counts.orderBy(F.desc("_vc_n"), F.asc("_vc_value")).limit(top_k)
                      .select(F.col("_vc_value").alias("_vc_hot_value"),
                              F.col("_vc_n").alias("_vc_hot_n")))
    flagged = df.join(hot, key == F.col("_vc_hot_value"), "left")
    is_hot = F.col("_vc_hot_n").isNotNull()
    # Hot rows and NULL rows: salt 1..buckets, which never matches the salt-0
    # count rows and spreads them instead of hashing them to one partition.
    spread = is_hot | key.isNull()
    salted = flagged.withColumns({
        "_vc_key": key,
        "_vc_salt": F.when(spread, F.pmod(F.monotonically_increasing_id(), F.lit(salt_buckets)) + 1)
                     .otherwise(F.lit(0)),
    })
    cold = counts.select(F.col("_vc_value").alias("_vc_key"), F.lit(0).alias("_vc_salt"),
                         F.col("_vc_n").alias("_vc_cold_n"))
    joined = salted.join(cold, ["_vc_key", "_vc_salt"], "left")
    out = joined.withColumn(out_col, F.coalesce("_vc_hot_n", "_vc_cold_n", F.lit(0)).cast("bigint"))
    return out.drop("_vc_key", "_vc_salt", "_vc_cold_n", "_vc_hot_value", "_vc_hot_n")
