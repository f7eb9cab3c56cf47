"""Outbound feed jobs over a folder of tables (``form_submissions``,
``quiz_submissions``, ``sms_ledger``).

Message feed: ``run_message_feed`` writes one outbox row per message of the
lookback window and delivers it.  Subscription feed:
``run_subscription_feed`` stages the run's rows, delivers one request per
batch and appends the sent phones to the ledger only after delivery.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions import contact as fc
from lodgeflow.functions.times import epoch_seconds, local_minute_text
from lodgeflow.operators import feeds as fd
from lodgeflow.session import new_run_dir
from lodgeflow.sources import delivery as dl
from lodgeflow.sources.tables import read_table

DEFAULT_AS_OF = 1719792000  # 2024-07-01T00:00:00Z
DEFAULT_LOOKBACK_MINUTES = 5


def _forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "form_submissions")


def _quiz(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quiz_submissions")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sms_ledger")


# --- message feed ---------------------------------------------------------

def contactable_email_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form submissions whose raw e-mail is contactable."""
    return fd.contactable(_forms(spark, data_dir))


def normalize_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact fields of every form submission as the feeds send them."""
    return fd.normalized_contacts(_forms(spark, data_dir))


def local_time_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission times as New York local time to the minute."""
    forms = read_table(spark, data_dir, "form_submissions", ["time"])
    return forms.select("time", local_minute_text("time").alias("SubmissionDate"))


def email_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """A UUID-shaped key per contactable submission e-mail."""
    kept = fd.normalized_contacts(fd.contactable(_forms(spark, data_dir)))
    return kept.select("email", "time", fc.email_uuid("email").alias("email_uuid"))


def message_feed(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                 lookback_minutes: int = DEFAULT_LOOKBACK_MINUTES,
                 campaign: fd.Campaign = fd.Campaign()) -> DataFrame:
    """Deliver a message for each valid submission of the last ``lookback_minutes`` before ``as_of``; returns them."""
    forms = _forms(spark, data_dir)
    run_message_feed(spark, forms, f"{new_run_dir(spark, 'message-feed')}/outbox", as_of, lookback_minutes, campaign)
    return fd.message_feed(forms, epoch_seconds(as_of), lookback_minutes, campaign)


def message_payload(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    lookback_minutes: int = DEFAULT_LOOKBACK_MINUTES,
                    campaign: fd.Campaign = fd.Campaign()) -> DataFrame:
    """The JSON body of each message of the feed."""
    msgs = fd.message_feed(_forms(spark, data_dir), epoch_seconds(as_of), lookback_minutes, campaign)
    return msgs.select("email", "time", "payload")


def run_message_feed(spark: SparkSession, forms: DataFrame, outbox_path: str, as_of=DEFAULT_AS_OF,
                     lookback_minutes: int = DEFAULT_LOOKBACK_MINUTES, campaign: fd.Campaign = fd.Campaign(),
                     transport=None) -> str:
    """Deliver the window's messages through the outbox; returns the run id."""
    msgs = fd.message_feed(forms, epoch_seconds(as_of), lookback_minutes, campaign)
    return dl.deliver(spark, fd.message_delivery_keys(msgs), outbox_path, transport)


def row_delivery(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The outbox after delivering one window's messages, run twice (the rerun adds nothing)."""
    outbox = f"{new_run_dir(spark, 'message-outbox')}/outbox"
    forms = _forms(spark, data_dir)
    run_message_feed(spark, forms, outbox, as_of)
    run_message_feed(spark, forms, outbox, as_of)
    return dl.delivered(spark, outbox)


# --- subscription feed ----------------------------------------------------

def consent_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email and SMS consent flags of every quiz submission."""
    quiz = read_table(spark, data_dir, "quiz_submissions", ["marketing_consent", "sms_opt_in", "time"])
    return quiz.select("marketing_consent", "sms_opt_in", "time",
                       fc.consent_flag("marketing_consent").alias("email_consent_flag"),
                       F.col("sms_opt_in").alias("sms_consent_flag"))


def us_phone_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiz phones kept only when they look like US international numbers."""
    quiz = read_table(spark, data_dir, "quiz_submissions", ["phone_number", "time"])
    return quiz.select("phone_number", "time", fc.us_phone_gate("phone_number").alias("phone"))


def distinct_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised contactable quiz submissions."""
    return fd.distinct_submissions(_quiz(spark, data_dir))


def sms_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMS subscriber candidates keyed by phone."""
    return fd.sms_subscribers(fd.distinct_submissions(_quiz(spark, data_dir)))


def ledger_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber rows the ledger has not seen."""
    subs = sms_subscribers(spark, data_dir)
    return fd.unseen_by_ledger(subs, _ledger(spark, data_dir))


def ledger_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each unseen phone's newest time to a copy of the ledger; returns the appended rows."""
    run_dir = new_run_dir(spark, "ledger-advance")
    ledger_path, rows_path = f"{run_dir}/ledger", f"{run_dir}/rows"
    _ledger(spark, data_dir).write.parquet(ledger_path)
    (fd.ledger_advance(ledger_anti_join(spark, data_dir)).select("x_value", "record_time", "other_x_value")
     .write.parquet(rows_path))
    rows = spark.read.parquet(rows_path)
    rows.select("x_value", "record_time").write.mode("append").parquet(ledger_path)
    return rows


def batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All subscriber rows cut into batches of 50, newest first."""
    return fd.batch_rows(sms_subscribers(spark, data_dir))


def subscription_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe the unseen phones, against a copy of the ledger; returns their rows with batch numbers."""
    run_dir, quiz = new_run_dir(spark, "subscription-feed"), _quiz(spark, data_dir)
    _ledger(spark, data_dir).write.parquet(f"{run_dir}/ledger")
    run_subscription_feed(spark, quiz, f"{run_dir}/ledger", f"{run_dir}/outbox")
    feed = fd.subscription_feed(quiz, _ledger(spark, data_dir))
    return feed.select("x_value", "other_x_value", "time", "batch")


def subscription_payload(spark: SparkSession, data_dir: str,
                         target: fd.SubscriptionTarget = fd.SubscriptionTarget()) -> DataFrame:
    """One bulk-subscription request body per batch."""
    feed = fd.subscription_feed(_quiz(spark, data_dir), _ledger(spark, data_dir))
    return fd.subscription_payloads(feed, target)


def settle_subscriptions(spark: SparkSession, ledger_path: str, outbox_path: str) -> None:
    """Record in the ledger what earlier runs sent but did not record, for example after a crash.

    ``<outbox_path>_planned`` holds each run's phones by delivery key and
    ``<outbox_path>_settled`` the runs whose sent phones are in the ledger.
    """
    planned_path, settled_path = f"{outbox_path}_planned", f"{outbox_path}_settled"
    if not dl.path_exists(spark, planned_path):
        return
    planned = spark.read.parquet(planned_path)
    settled = (spark.read.parquet(settled_path) if dl.path_exists(spark, settled_path)
               else spark.createDataFrame([], "plan string"))
    unsettled = [r["plan"] for r in planned.select("plan").distinct().join(settled, "plan", "left_anti").collect()]
    if not unsettled:
        return
    sent = dl.read_outbox(spark, outbox_path).where(F.col("status") == dl.SENT).select("delivery_key")
    rows = (planned.where(F.col("plan").isin(unsettled)).join(sent, "delivery_key", "left_semi")
            .select("x_value", "record_time").distinct())
    recorded = spark.read.parquet(ledger_path).select("x_value", "record_time")
    stage = f"{new_run_dir(spark, 'subscription-settled')}/rows"
    rows.join(recorded, ["x_value", "record_time"], "left_anti").write.parquet(stage)
    spark.read.parquet(stage).write.mode("append").parquet(ledger_path)
    spark.createDataFrame([(p,) for p in unsettled], "plan string").write.mode("append").parquet(settled_path)


def run_subscription_feed(spark: SparkSession, quiz: DataFrame, ledger_path: str, outbox_path: str,
                          target: fd.SubscriptionTarget = fd.SubscriptionTarget(), transport=None,
                          batch_size: int = fd.SUBSCRIPTION_BATCH_SIZE) -> str:
    """One subscription run; returns its run id.

    The run's rows are staged first, so batch numbers and payloads stay fixed
    while they are delivered.  A batch's delivery key is made of its phones and
    their times, so a phone that comes again later is sent again.  The ledger
    gains the phones of sent batches only, after delivery; what an interrupted
    run sent is recorded before the next one plans its batches.  ``<outbox_path>_batches`` logs every run's
    batches (run_id, batch, delivery_key, payload, status).  Failed batches
    raise :class:`DeliveryError` once the ledger holds the sent ones.
    """
    settle_subscriptions(spark, ledger_path, outbox_path)
    stage = f"{new_run_dir(spark, 'subscription-stage')}/feed"
    ledger = spark.read.parquet(ledger_path)
    fd.subscription_feed(quiz, ledger, batch_size).write.parquet(stage)
    feed = spark.read.parquet(stage)
    members = F.sort_array(F.collect_list(F.struct("x_value", "time")))
    keys = feed.groupBy("batch").agg(F.sha2(F.to_json(members), 256).alias("delivery_key"))
    (feed.join(keys, "batch").select(F.lit(uuid.uuid4().hex).alias("plan"), "delivery_key", "x_value",
                                     F.col("time").alias("record_time"))
     .write.mode("append").partitionBy("plan").parquet(f"{outbox_path}_planned"))
    payloads = fd.subscription_payloads(feed, target).join(keys, "batch")
    run_id = dl.deliver(spark, payloads, outbox_path, transport, raise_on_failure=False)
    attempts = dl.read_outbox(spark, outbox_path).where(F.col("run_id") == run_id)
    results = payloads.join(attempts.select("delivery_key", "status"), "delivery_key")
    (results.select(F.lit(run_id).alias("run_id"), "batch", "delivery_key", "payload", "status")
     .write.mode("append").parquet(f"{outbox_path}_batches"))
    logged = spark.read.parquet(f"{outbox_path}_batches").where(F.col("run_id") == run_id)
    settle_subscriptions(spark, ledger_path, outbox_path)
    if logged.where(F.col("status") == dl.FAILED).limit(1).count():
        raise dl.DeliveryError(f"some subscription batches failed in run {run_id}")
    return run_id


def run_batches(spark: SparkSession, outbox_path: str, run_id: str) -> DataFrame:
    """The batches one subscription run attempted, with their delivery status."""
    log = f"{outbox_path}_batches"
    if not dl.path_exists(spark, log):
        return spark.createDataFrame([], "batch int, payload string, status string")
    return (spark.read.parquet(log).where(F.col("run_id") == run_id)
            .select("batch", "payload", "status"))


def batch_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox of one subscription run against a copy of the ledger; a rerun then sends nothing."""
    run_dir = new_run_dir(spark, "subscription-run")
    ledger_path, outbox_path = f"{run_dir}/ledger", f"{run_dir}/outbox"
    _ledger(spark, data_dir).write.parquet(ledger_path)
    quiz = _quiz(spark, data_dir)
    first = run_subscription_feed(spark, quiz, ledger_path, outbox_path)
    run_subscription_feed(spark, quiz, ledger_path, outbox_path)
    return run_batches(spark, outbox_path, first)
