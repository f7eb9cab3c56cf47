"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.scratch import Scratch


def connected_components(spark: SparkSession, links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``: long) with its component's smallest node.

    Each pass gives a node the smallest label among its neighbours and then
    follows that label's own label, which halves the remaining distance; the
    number of passes grows with the logarithm of the longest chain.  Both steps
    join stored tables, so adaptive execution can split a node that has very
    many links.  Returns a stored table (``node``, ``label``).
    """
    both = scratch.save(links.where("a <> b").select("a", "b")
                        .union(links.where("a <> b").select(F.col("b"), F.col("a"))).distinct(), "links")
    labels = scratch.save(both.groupBy(F.col("a").alias("node"))
                          .agg(F.least(F.min("b"), F.col("node")).alias("label")), "labels")
    while True:
        far = labels.select(F.col("node").alias("b"), F.col("label").alias("far"))
        near = (both.join(far, "b").select(F.col("a").alias("node"), F.col("far").alias("label"))
                .union(labels).groupBy("node").agg(F.min("label").alias("label")))
        near = scratch.save(near, "near")
        ends = near.select(F.col("node").alias("label"), F.col("label").alias("end"))
        after = scratch.save(near.join(ends, "label").select("node", F.col("end").alias("label")), "labels")
        changed = after.join(labels.withColumnRenamed("label", "was"), "node").where("label <> was")
        done = changed.isEmpty()
        scratch.drop(near, labels)
        labels = after
        if done:
            scratch.drop(both)
            return labels
