"""Reading the landing tables.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``.  Readers
return lazy DataFrames; column selection and filters applied afterwards reach
the Parquet scan (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table, optionally only the named columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def table_schema(spark: SparkSession, data_dir: str, name: str):
    """The stored schema of a table (used to declare streaming sources)."""
    return spark.read.parquet(table_path(data_dir, name)).schema
