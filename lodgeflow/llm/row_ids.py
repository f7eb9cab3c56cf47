"""One number for every row of a table whose ids may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.scratch import Scratch

ROW_ID = "_row_id"


def with_own_ids(spark: SparkSession, docs: DataFrame, id_col: str) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that tells its rows apart; rows without an id have none there either.

    That column is ``id_col`` if no id repeats.  Otherwise the rows are
    numbered in order of their ids, and stored so that the numbers stay.
    """
    repeated = docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1")
    if repeated.isEmpty():
        return docs, id_col
    number = F.when(F.col(id_col).isNotNull(), F.monotonically_increasing_id())
    return Scratch(spark, "row-ids").save(docs.orderBy(F.col(id_col).cast("long")).withColumn(ROW_ID, number), "rows"), ROW_ID
