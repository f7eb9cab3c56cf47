"""Outbound feed operators: the newsletter message feed and the SMS subscription feed.

Message feed: valid newsletter submissions of a lookback window become one
e-mail message each.  Subscription feed: consenting US SMS subscribers that
the delivery ledger has not seen are sent in batches, and the ledger then
records each newly sent phone.

The ledger is kept small by a per-phone high-water mark (the greatest
recorded time), so the "seen" test is an anti join on phone against one row
per phone, never a join against every recorded time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import contact as fc
from lodgeflow.functions.text import lower_strip
from lodgeflow.functions.times import local_minute_text
from lodgeflow.operators.ordering import global_rank

SUBSCRIPTION_BATCH_SIZE = 50


@dataclass(frozen=True)
class Campaign:
    """Constants of the welcome e-mail campaign carried in each message."""

    definition_key: str = "welcome_v1"
    brand_name: str = "brand"
    mid: str = "0"
    consent_language: str = "yes"
    campaign_name: str = "welcome"
    local_zone: str = "America/New_York"


@dataclass(frozen=True)
class SubscriptionTarget:
    """Where bulk SMS subscriptions go: the source label and the list id."""

    custom_source: str = "web_quiz"
    list_id: str = "list0"


# --- message feed ---------------------------------------------------------

def contactable(df: DataFrame, email_col: str = "email") -> DataFrame:
    """Rows whose raw e-mail passes the feeds' address test."""
    return df.where(fc.contactable_email(email_col))


def normalized_contacts(df: DataFrame) -> DataFrame:
    """email, FirstName, LastName stripped and lower-cased; time carried."""
    return df.select(lower_strip("email").alias("email"),
                     lower_strip("first_name").alias("FirstName"),
                     lower_strip("last_name").alias("LastName"),
                     F.col("time"))


def in_lookback(df: DataFrame, as_of_epoch: int, minutes: int, time_col: str = "time") -> DataFrame:
    """Rows with ``as_of - 60 * minutes <= time < as_of`` (pushed down to the scan)."""
    t = F.col(time_col)
    return df.where((t >= F.lit(as_of_epoch - 60 * minutes)) & (t < F.lit(as_of_epoch)))


def message_payload(campaign: Campaign = Campaign()) -> F.Column:
    """JSON body of one message; NULL fields are written as null."""
    email = F.col("email")
    body = F.struct(
        F.lit(campaign.definition_key).alias("definitionKey"),
        F.struct(
            email.alias("contactKey"),
            email.alias("to"),
            F.struct(
                F.col("FirstName").alias("FirstName"),
                F.col("LastName").alias("LastName"),
                email.alias("SubscriberKey"),
                email.alias("EmailAddress"),
                F.col("OptIN").alias("OptIN"),
                F.col("SubmissionDate").alias("SubmissionDate"),
                F.lit(campaign.brand_name).alias("BrandName"),
                F.lit(campaign.mid).alias("MID"),
                F.lit(campaign.consent_language).alias("ConsentLanguage"),
                F.lit(campaign.campaign_name).alias("CampaignName"),
            ).alias("attributes"),
        ).alias("recipient"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def messages(forms: DataFrame, campaign: Campaign = Campaign()) -> DataFrame:
    """One message row per contactable submission (no time filter here)."""
    kept = contactable(forms)
    out = kept.select(
        lower_strip("email").alias("email"),
        lower_strip("first_name").alias("FirstName"),
        lower_strip("last_name").alias("LastName"),
        fc.opt_in_text("marketing_optin_2").alias("OptIN"),
        local_minute_text("time", campaign.local_zone).alias("SubmissionDate"),
        F.col("time"),
    )
    return out.withColumn("payload", message_payload(campaign))


def message_feed(forms: DataFrame, as_of_epoch: int, lookback_minutes: int = 5,
                 campaign: Campaign = Campaign()) -> DataFrame:
    """Messages for the submissions of the lookback window, newest first."""
    return messages(in_lookback(forms, as_of_epoch, lookback_minutes), campaign).orderBy(F.desc("time"))


def message_delivery_keys(msgs: DataFrame) -> DataFrame:
    """Outbox keys: one row per (e-mail, time), key = e-mail UUID + '-' + time."""
    keyed = msgs.withColumn("delivery_key", F.concat(fc.email_uuid("email"), F.lit("-"), F.col("time").cast("string")))
    return keyed.groupBy("delivery_key").agg(F.min("payload").alias("payload"))


# --- subscription feed ----------------------------------------------------

def submission_contacts(quiz: DataFrame) -> DataFrame:
    """(email, gated phone, email consent, SMS consent, time) of contactable rows, repeats kept."""
    kept = contactable(quiz)
    return kept.select(
        lower_strip("email").alias("email"),
        fc.us_phone_gate("phone_number").alias("phone"),
        fc.consent_flag("marketing_consent").alias("email_consent_flag"),
        F.col("sms_opt_in").alias("sms_consent_flag"),
        F.col("time"),
    )


def distinct_submissions(quiz: DataFrame) -> DataFrame:
    """Distinct (email, gated phone, email consent, SMS consent, time) of contactable rows."""
    return submission_contacts(quiz).distinct()


def sms_subscribers(distinct: DataFrame) -> DataFrame:
    """Candidates keyed by phone: a gated phone and SMS opt-in exactly '1'."""
    return (distinct.where((F.col("phone") != "") & (F.col("sms_consent_flag") == "1"))
            .select(F.lit("phone").alias("x_key"), F.col("phone").alias("x_value"),
                    F.col("email").alias("other_x_value"), F.col("time")))


def ledger_high_water(ledger: DataFrame) -> DataFrame:
    """Greatest non-NULL recorded time per phone (partial aggregation map-side)."""
    return (ledger.where(F.col("record_time").isNotNull())
            .groupBy(F.col("x_value").alias("_lg_value"))
            .agg(F.max("record_time").alias("_lg_max_time")))


def unseen_by_ledger(subscribers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows with no ledger entry for the phone at the same or a later time."""
    hw = ledger_high_water(ledger)
    cond = (F.col("x_value") == F.col("_lg_value")) & (F.col("_lg_max_time") >= F.col("time"))
    return subscribers.join(hw, cond, "left_anti")


def ledger_advance(unseen: DataFrame) -> DataFrame:
    """One row per phone: its newest time and the smallest e-mail at that time."""
    return (unseen.groupBy("x_value")
            .agg(F.max("time").alias("record_time"),
                 F.min_by("other_x_value", F.struct((-F.col("time")).alias("t"), F.col("other_x_value")))
                 .alias("other_x_value")))


def batch_rows(subscribers: DataFrame, batch_size: int = SUBSCRIPTION_BATCH_SIZE) -> DataFrame:
    """Number all rows newest first (ties by phone, then e-mail) and cut batches."""
    ranked = global_rank(subscribers, [F.desc("time"), F.asc("x_value"), F.asc("other_x_value")], "_rank")
    k = F.col("_rank") - 1
    return ranked.select("x_value", "other_x_value", "time",
                         F.floor(k / batch_size).cast("int").alias("batch"),
                         F.pmod(k, F.lit(batch_size)).cast("int").alias("pos"))


def subscription_feed(quiz: DataFrame, ledger: DataFrame,
                      batch_size: int = SUBSCRIPTION_BATCH_SIZE) -> DataFrame:
    """Per unseen phone its newest row, ranked newest first, with its batch number."""
    subs = sms_subscribers(distinct_submissions(quiz))
    # A phone's newest row tells whether the ledger has seen all of them, so only that one meets the ledger.
    latest = unseen_by_ledger(ledger_advance(subs).withColumnRenamed("record_time", "time"), ledger)
    ranked = global_rank(latest, [F.desc("time"), F.asc("x_value")], "_rank")
    return ranked.select("x_value", "other_x_value", "time",
                         F.floor((F.col("_rank") - 1) / batch_size).cast("int").alias("batch"),
                         F.pmod(F.col("_rank") - 1, F.lit(batch_size)).cast("int").alias("pos"))


def subscription_payloads(feed: DataFrame, target: SubscriptionTarget = SubscriptionTarget()) -> DataFrame:
    """One bulk-subscription JSON body per batch, profiles in rank order.

    A batch holds at most ``batch_size`` rows, so collecting it is bounded.
    """
    grouped = feed.groupBy("batch").agg(
        F.array_sort(F.collect_list(F.struct("pos", "x_value", "other_x_value"))).alias("_rows"))
    profiles = F.transform("_rows", lambda p: F.struct(
        F.lit("profile").alias("type"), F.lit("").alias("id"),
        F.struct(p["other_x_value"].alias("email"), p["x_value"].alias("phone_number"),
                 F.struct(F.struct(F.struct(F.lit("SUBSCRIBED").alias("consent")).alias("marketing"))
                          .alias("sms")).alias("subscriptions")).alias("attributes")))
    body = F.struct(F.struct(
        F.lit("profile-subscription-bulk-create-job").alias("type"),
        F.struct(F.lit(target.custom_source).alias("custom_source"),
                 F.struct(profiles.alias("data")).alias("profiles")).alias("attributes"),
        F.struct(F.struct(F.struct(F.lit("list").alias("type"), F.lit(target.list_id).alias("id"))
                          .alias("data")).alias("list")).alias("relationships"),
    ).alias("data"))
    return grouped.select("batch", F.size("_rows").cast("int").alias("profile_count"),
                          F.to_json(body, {"ignoreNullFields": "false"}).alias("payload"))
