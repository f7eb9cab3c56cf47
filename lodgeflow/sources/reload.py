"""Loaded tables that can be cleared and replayed from their files, and survive being stopped halfway.

All tables lie in one folder, cut into numbered parts.  A part counts only once
the log beside it names it, and the log is written after the part: what a
stopped run left behind is never read, and the next run repeats just that step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators.skew import broadcast_if_small
from lodgeflow.sources.delivery import path_exists
from lodgeflow.sources.sinks import stage

FILES_PER_STEP = 10_000
_LOG = "part long, table string, filepath string, step string"


class LoadedTables:
    """Rows of loaded tables (columns ``table``, ``filepath``, ``time`` and any others) under one folder.

    Rows with a ``time`` above 0 were loaded from files; others were entered by
    hand and outlive every clearing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def log(self) -> DataFrame:
        """Every finished step: ``add`` and ``clear`` of a table, ``load`` of a file."""
        path = f"{self.root}/log"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], _LOG)
        return self.spark.read.schema(_LOG).parquet(path)

    def _commit(self, rows: DataFrame, entries: DataFrame) -> None:
        """Write a part, then name it in the log; ``entries`` has table, filepath and step."""
        number = int(self.spark.sql("select unix_micros(current_timestamp())").first()[0])
        newest = self.log().agg(F.max("part")).first()[0]
        number = max(number, (newest or 0) + 1)
        rows.write.parquet(f"{self.root}/parts/part={number}")
        # One file, so that the step is either logged as a whole or not at all.
        entries.select(F.lit(number).cast("long").alias("part"), "table", "filepath", "step").coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def add(self, rows: DataFrame) -> None:
        """Add rows to their tables as they are."""
        none = F.lit(None).cast("string")
        self._commit(rows, rows.select("table").distinct().select("table", none.alias("filepath"), F.lit("add").alias("step")))

    def read(self) -> DataFrame:
        """The rows that all tables hold now."""
        log = self.log()
        parts = [r[0] for r in log.select("part").distinct().collect()]  # one for each step, not for each file
        if not parts:
            raise FileNotFoundError(f"no loaded tables under {self.root}")
        rows = self.spark.read.option("basePath", f"{self.root}/parts").parquet(*[f"{self.root}/parts/part={p}" for p in sorted(parts)])
        cleared = log.where("step = 'clear'").groupBy(F.col("table").alias("_cleared")).agg(F.max("part").alias("_since"))
        return (rows.join(broadcast_if_small(cleared), F.col("table") == F.col("_cleared"), "left")
                .where("_since is null or part >= _since").drop("part", "_cleared", "_since"))

    def reload(self, schedule: DataFrame, load: Callable[[DataFrame], DataFrame], files_per_step: int = FILES_PER_STEP) -> int:
        """Clear and replay tables; returns the number of steps taken.

        ``schedule`` names the tables (``table``, ``clear_table``) and the
        files to replay (``filepath``, ``seq``; null for none).  A table is
        cleared once, a file is loaded once into each table, in order of
        ``seq``; both also hold if the reload was stopped and is started
        again.  ``load`` turns a table of files (``table``, ``filepath``) into
        their rows; one call takes up to ``files_per_step`` files.
        """
        steps = 0
        clear = schedule.where("clear_table").select("table").distinct()
        clear = clear.join(self.log().where("step = 'clear'").select("table"), "table", "left_anti")
        if not clear.isEmpty():
            none = F.lit(None).cast("string")
            kept = self.read().join(broadcast_if_small(clear), "table", "left_semi").where(~F.coalesce(F.col("time") > 0, F.lit(False)))
            self._commit(kept, clear.select("table", none.alias("filepath"), F.lit("clear").alias("step")))
            steps += 1
        files = schedule.where("filepath is not null").groupBy("table", "filepath").agg(F.min("seq").alias("seq"))
        while True:
            done = self.log().where("step = 'load'").select("table", "filepath")
            due = files.join(done, ["table", "filepath"], "left_anti").orderBy("seq", "table", "filepath").limit(files_per_step)
            due = stage(due, f"{self.root}/due")
            if due.isEmpty():
                return steps
            self._commit(load(due), due.select("table", "filepath", F.lit("load").alias("step")))
            steps += 1
