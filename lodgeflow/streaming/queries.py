"""Streaming jobs run to completion over a folder of tables.

Each function reads a table as a stream (``availableNow``: everything present
now, in as many micro-batches as the source's limits give), waits for the
stream to drain, and returns what its sink holds.  Checkpoints and sinks go
to a fresh folder under the cluster's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.session import new_run_dir
from lodgeflow.sources.tables import read_table, table_path, table_schema


def _stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream: its folder, filtered to the table's file name."""
    reader = (spark.readStream.schema(table_schema(spark, data_dir, name))
              .option("pathGlobFilter", table_path(data_dir, name).rsplit("/", 1)[1]))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(data_dir)
