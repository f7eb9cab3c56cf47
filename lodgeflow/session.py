"""Session construction and the shared scratch area.

Jobs that write intermediate tables (outboxes, ledgers, clean and dirty
copies, stream checkpoints) place them under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors.  Nothing is
ever written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SCRATCH_SUBDIR = "lodgeflow"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "lodgeflow", extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here relies on.

    Adaptive execution re-plans joins and coalesces small partitions at run
    time, and splits skewed join partitions; the session time zone is UTC so
    that timestamps never shift with the machine's zone.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or a directory set on the
    SparkContext).  Raises when neither is set: a job must not guess a
    local path on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{SCRATCH_SUBDIR}/{label}-{uuid.uuid4().hex[:12]}"
