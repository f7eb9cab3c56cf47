"""Intermediate tables of one operator run, kept in the cluster's shared folder.

Iterative operators cut their lineage by writing a table and reading it back.
A written table also survives lost executors.  :class:`Scratch` only removes
folders that it wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.session import new_run_dir

# Settings while a table is written: a statement's shuffle files go when it ends instead of when the driver next
# collects garbage, and Python gets whole texts in portions of some megabytes instead of ten thousand at once.
_WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}


class Scratch:
    """Writes tables under one fresh folder and drops them when asked."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_run_dir(spark, label)
        self._tables: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the stored table; nothing needs the shuffle files behind it any more."""
        path = f"{self.root}/{len(self._tables):03d}-{name}"
        before = {name: self.spark.conf.get(name, None) for name in _WHILE_WRITING}
        try:
            for name, value in _WHILE_WRITING.items():
                self.spark.conf.set(name, value)
            df.write.parquet(path)
        finally:
            for name, value in before.items():
                if value is None:
                    self.spark.conf.unset(name)
                else:
                    self.spark.conf.set(name, value)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append((stored, path))
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that :meth:`save` returned and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        for stored, path in self._tables:
            if any(stored is table for table in tables):
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
