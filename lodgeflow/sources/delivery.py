"""Delivery through an outbox table.

Each message or batch carries a stable ``delivery_key``.  A delivery run:

1. drops keys the outbox already records as ``sent`` (an anti join), so a
   rerun or a retried job sends nothing twice;
2. calls the transport on the executors, one Arrow batch of requests at a
   time (concurrency is bounded by the number of partitions);
3. appends every attempt - ``sent`` or ``failed`` with its error - to the
   outbox in the same job.

Failed keys are retried by the next run.  Spark may re-run a task whose
executor was lost after it sent; the receiver can drop such repeats by the
delivery key, so delivery is at least once and keyed.

The transport is injected: any picklable object with
``send(key, payload) -> (ok, error)``.  :class:`AcceptingTransport` accepts
every request (the outbox itself is then the record of what was released);
:class:`FailingTransport` fails chosen keys, for tests of failure handling.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.operators.skew import broadcast_if_small

OUTBOX_SCHEMA = T.StructType([
    T.StructField("delivery_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("attempted_at", T.TimestampType()),
])

SENT = "sent"
FAILED = "failed"


class AcceptingTransport:
    """Accepts every request."""

    def send(self, key: str, payload: str) -> tuple[bool, str | None]:
        return True, None


class FailingTransport:
    """Fails the given keys and accepts the rest."""

    def __init__(self, failing_keys):
        self.failing_keys = frozenset(failing_keys)

    def send(self, key: str, payload: str) -> tuple[bool, str | None]:
        if key in self.failing_keys:
            return False, "rejected by receiver"
        return True, None


class DeliveryError(RuntimeError):
    """Raised after a run in which some deliveries failed (they stay retryable)."""


def _sender(transport, run_id: str):
    def send_batches(batches):
        import pandas as pd

        for batch in batches:
            statuses, errors = [], []
            for key, payload in zip(batch["delivery_key"], batch["payload"]):
                try:
                    ok, err = transport.send(key, payload)
                except Exception as exc:
                    ok, err = False, f"{type(exc).__name__}: {exc}"
                statuses.append(SENT if ok else FAILED)
                errors.append(None if ok else (err or "failed"))
            yield pd.DataFrame({
                "delivery_key": batch["delivery_key"],
                "payload": batch["payload"],
                "status": statuses,
                "error": errors,
                "run_id": run_id,
                "attempted_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)),
            })

    return send_batches


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_outbox(spark: SparkSession, outbox_path: str) -> DataFrame:
    if not path_exists(spark, outbox_path):
        return spark.createDataFrame([], OUTBOX_SCHEMA)
    return spark.read.schema(OUTBOX_SCHEMA).parquet(outbox_path)


def deliver(spark: SparkSession, requests: DataFrame, outbox_path: str, transport=None,
            parallelism: int | None = None, raise_on_failure: bool = True) -> str:
    """Send each request (``delivery_key``, ``payload``) not yet sent; return the run id.

    ``requests`` must hold one row per key; they are sent by ``parallelism``
    tasks side by side (the cluster's default parallelism if not given).  Raises :class:`DeliveryError`
    after the outbox is written when a request failed.
    """
    transport = transport or AcceptingTransport()
    run_id = uuid.uuid4().hex
    pending = requests.select("delivery_key", "payload")
    # The outbox only grows; the sent keys are first matched against this
    # run's keys (broadcast after a size check) where the outbox is read, so
    # a run does not shuffle every key ever sent.
    wanted = broadcast_if_small(pending.select(F.col("delivery_key").alias("_p_key")).distinct())
    sent = (read_outbox(spark, outbox_path).where(F.col("status") == SENT).select("delivery_key")
            .join(wanted, F.col("delivery_key") == F.col("_p_key"), "left_semi"))
    pending = pending.join(sent, "delivery_key", "left_anti")
    pending = pending.repartition(parallelism or spark.sparkContext.defaultParallelism, "delivery_key")
    results = pending.mapInPandas(_sender(transport, run_id), OUTBOX_SCHEMA)
    results.write.mode("append").parquet(outbox_path)
    if raise_on_failure:
        failed = (read_outbox(spark, outbox_path)
                  .where((F.col("run_id") == run_id) & (F.col("status") == FAILED))
                  .select("delivery_key").limit(20).collect())
        if failed:
            keys = ", ".join(r["delivery_key"] for r in failed)
            raise DeliveryError(f"deliveries failed in run {run_id} (first keys: {keys})")
    return run_id


def delivered(spark: SparkSession, outbox_path: str) -> DataFrame:
    """The outbox as released: one row per sent key with its payload."""
    return (read_outbox(spark, outbox_path).where(F.col("status") == SENT)
            .groupBy("delivery_key")
            .agg(F.min_by("payload", "attempted_at").alias("payload"))
            .select("delivery_key", "payload", F.lit(SENT).alias("status")))
