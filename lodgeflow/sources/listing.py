"""File listings and line counts of a storage folder, read by Spark.

``list_files`` uses the ``binaryFile`` source without its ``content`` column,
so only file metadata is read; the listing itself is distributed for large
folders.  ``count_lines`` counts lines per file with the ``text`` source,
grouped by the hidden ``_metadata.file_path`` column.

Spark's file scans skip zero-byte files, so empty files are not listed.  The
load audit counts empty files nowhere, so nothing it computes from a listing
depends on them, except that an empty file alone cannot add a source system
to a table's list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """``Key`` (path), ``Size`` (bytes) and ``LastModified`` of every file under ``folder``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(folder)
    return df.select(F.col("path").alias("Key"), F.col("length").alias("Size"),
                     F.col("modificationTime").alias("LastModified"))


def count_lines(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Lines per file (header lines included).  Empty files do not appear."""
    reader = spark.read.format("text").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(folder)
    return (df.select(F.col("_metadata.file_path").alias("Key"))
            .groupBy("Key").agg(F.count(F.lit(1)).alias("linecount")))


def listing_with_lines(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """The listing with each file's line count (NULL for empty files)."""
    return list_files(spark, folder, glob).join(count_lines(spark, folder, glob), "Key", "left")
