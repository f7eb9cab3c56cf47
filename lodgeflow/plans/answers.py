"""Jobs over recorded answers of the booking API (``api_responses``).

* ``company_rate_bill_sync`` loads companies, rates and bills from them;
* ``sync_gaps`` finds what no good answer covers, so that a sync can ask again;
* ``deleted_records`` finds records that the API no longer returns;
* ``combined_customers`` joins its customers with guests and web forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.functions import contact
from lodgeflow.functions.text import clean_text, parse_utc_instant
from lodgeflow.functions.times import instant, ts_lit
from lodgeflow.operators import cleansing as cl
from lodgeflow.operators.entities import TENANT, first_tenant, latest_versions
from lodgeflow.operators.skew import broadcast_if_small
from lodgeflow.plans.sync import BACKFILL_END, BACKFILL_START, FULL_SYNC_AS_OF
from lodgeflow.session import new_run_dir
from lodgeflow.sources import answers as an
from lodgeflow.sources import sinks
from lodgeflow.sources.tables import read_table

SYNCED = ["Companies", "Rates", "Bills"]
BUCKET_SECONDS = 8 * 86400


def current_records(answers: DataFrame) -> DataFrame:
    """The record that counts now for every entity, tenant and ``Id``.

    Records accumulate over all answers and the newest version stays, but a
    rates answer is the tenant's full list: only the last one counts.
    """
    last = (answers.where("entity = 'Rates'").groupBy(TENANT)
            .agg(F.max(F.struct("received_utc", "request_id")).alias("_last")))
    final = answers.join(broadcast_if_small(last), TENANT, "left").where(
        "entity <> 'Rates' or struct(received_utc, request_id) = _last").drop("_last")
    rows = an.records_of(final)
    newest = F.struct(parse_utc_instant("UpdatedUtc").alias("at"), *an.ANSWER_ORDER)
    best = rows.groupBy("entity", TENANT, "Id").agg(F.max_by(F.struct("Name", "IsActive", "ClosedUtc", "UpdatedUtc"), newest).alias("_r"))
    return best.select("entity", TENANT, "Id", "_r.*")


def run_company_rate_bill_sync(spark: SparkSession, responses: DataFrame, target_root: str, as_of=FULL_SYNC_AS_OF) -> DataFrame:
    """Load companies, rates and bills into one table each and return what they hold.

    Everything is staged before a table changes.  Rates are replaced tenant by
    tenant, and only where a good answer came: a failed request leaves the
    tenant's old rates, an empty list clears them.
    """
    run = new_run_dir(spark, "company-rate-bill-sync")
    answers = sinks.stage(an.good_answers(responses, SYNCED, ["Id", "Name", "IsActive", "ClosedUtc", "UpdatedUtc"]), f"{run}/answers")
    loaded = cl.audit_columns(cl.utc_columns(current_records(answers)), instant(as_of))
    staged = sinks.stage(loaded, f"{run}/records")
    tables = []
    for entity in SYNCED:
        path, rows = f"{target_root}/{entity.lower()}", staged.where(F.col("entity") == entity)
        if entity == "Rates":
            tenants = [r[0] for r in answers.where("entity = 'Rates'").select(TENANT).distinct().collect()]
            sinks.replace_tenants(spark, path, rows, tenants, f"{run}/replace")
        else:
            rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(TENANT).parquet(path)
        if sinks.path_exists(spark, path):
            tables.append(spark.read.schema(staged.schema).parquet(path))
    out = tables[0] if tables else staged
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def company_rate_bill_sync(spark: SparkSession, data_dir: str, as_of=FULL_SYNC_AS_OF) -> DataFrame:
    """Load companies, rates and bills into fresh tables and list their current records."""
    target = new_run_dir(spark, "company-rate-bill-target")
    loaded = run_company_rate_bill_sync(spark, read_table(spark, data_dir, "api_responses"), target, as_of)
    return loaded.select("entity", TENANT, "Id", "Name", "IsActive", "ClosedUtc", "UpdatedUtc")


def uncovered_ranges(answers: DataFrame, wanted: DataFrame, start=BACKFILL_START, end=BACKFILL_END) -> DataFrame:
    """Longest stretches of ``[start, end)`` that no good answer covers, for each wanted entity and tenant.

    Rates have no windows: a tenant without any rates answer gives one row without times.
    """
    keys = ["entity", TENANT]
    lo, hi = ts_lit(start), ts_lit(end)
    windows = (answers.where(an.in_full_load(F.col("time_field"), F.col("entity")))
               .select(*keys, F.greatest("window_start", lo).alias("a"), F.least("window_end", hi).alias("b"))
               .where("window_start is not null and window_end is not null and a < b")
               # Of equal starts only the longest window matters.
               .groupBy(*keys, "a").agg(F.max("b").alias("b")))
    ranged = wanted.where("entity <> 'Rates'")
    ends = ranged.select(*keys, hi.alias("a"), hi.alias("b"))
    covered = windows.join(broadcast_if_small(ranged), keys, "left_semi").unionByName(ends)
    before = Window.partitionBy(*keys).orderBy("a").rowsBetween(Window.unboundedPreceding, -1)
    gaps = covered.withColumn("gap_start", F.coalesce(F.max("b").over(before), lo)).where("gap_start < a")
    rated = answers.where("entity = 'Rates'").select(*keys).distinct()
    none = F.lit(None).cast("timestamp")
    rates = wanted.where("entity = 'Rates'").join(rated, keys, "left_anti").select(*keys, none.alias("gap_start"), none.alias("gap_end"))
    return gaps.select(*keys, "gap_start", F.col("a").alias("gap_end")).unionByName(rates)


def sync_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time ranges of each tenant's history that a sync has to ask for again."""
    properties = read_table(spark, data_dir, "properties")
    answers = an.good_answers(read_table(spark, data_dir, "api_responses"), list(an.FULL_TIME_FIELDS), ["Id"]).drop("records")
    shared = F.array(*[F.lit(e) for e in an.SHARED_ENTITIES])
    own = F.array(*[F.lit(e) for e in an.FULL_TIME_FIELDS if e not in an.SHARED_ENTITIES])
    wanted = properties.select(F.explode(own).alias("entity"), TENANT).unionByName(
        first_tenant(properties).select(F.explode(shared).alias("entity"), TENANT))
    stored = sinks.stage(answers, f"{new_run_dir(spark, 'sync-gaps')}/answers")
    return uncovered_ranges(stored, wanted)


def missing_records(answers: DataFrame) -> DataFrame:
    """Records that a later good answer should hold but does not.

    A record meets each window around its moment once, however often the window
    was asked for; in the order of answers, the next one after it tells since when.
    """
    keys = ["entity", TENANT]
    window = [*keys, "window_start", "window_end"]
    order = F.struct(*an.ANSWER_ORDER)
    moment = parse_utc_instant(F.when(F.col("entity") == "AccountingItems", F.col("ConsumedUtc")).otherwise(F.col("CreatedUtc")))
    # The last answer that holds the record and the earliest moment there: the greatest once negated, and a null is less than any.
    last = F.max(F.struct(order.alias("seen"), F.negate(F.unix_micros(moment)).alias("age")))
    held = (an.records_of(answers).groupBy(*keys, "Id").agg(last.alias("x"))
            .select(*keys, "Id", "x.seen", F.timestamp_micros(F.negate("x.age")).alias("moment")))

    def bucket(c: str | Column) -> Column:
        return F.floor(F.unix_timestamp(c) / BUCKET_SECONDS)

    asked = (answers.where(an.in_full_load(F.col("time_field"), F.col("entity")) & (F.col("window_start") < F.col("window_end")))
             .select(*window, order.alias("at")))
    windows = (asked.select(*window).distinct()
               .withColumn("bucket", F.explode(F.sequence(bucket("window_start"), bucket("window_end")))))
    dated = held.where("entity <> 'Rates' and moment is not null").withColumn("bucket", bucket("moment"))
    inside = (dated.join(broadcast_if_small(windows), [*keys, "bucket"]).where("window_start <= moment and moment < window_end")
              .select(*window, F.col("seen").alias("at"), "Id"))
    # Newest first, and records before the answer that holds them: the answer last passed is the next one in time.
    passed = Window.partitionBy(*window).orderBy(F.desc("at"), F.col("Id").isNull()).rowsBetween(Window.unboundedPreceding, -1)
    next_answer = F.last(F.when(F.col("Id").isNull(), F.col("at.received_utc")), ignorenulls=True).over(passed)
    due = (inside.unionByName(asked.withColumn("Id", F.lit(None).cast("string"))).withColumn("next", next_answer)
           .where("Id is not null and next is not null")
           .groupBy(*keys, "Id", F.col("at.received_utc").alias("last_seen_utc")).agg(F.min("next").alias("missing_since_utc")))
    lists = answers.where("entity = 'Rates'").select(*keys, order.alias("later")).distinct()
    # A rate is missing if its last list is not its tenant's last; the list right after it tells since when.
    following = lists.withColumn("next", F.lead("later").over(Window.partitionBy(*keys).orderBy("later")))
    rates = (held.where("entity = 'Rates'").join(following.withColumnRenamed("later", "seen"), [*keys, "seen"])
             .where("next is not null")
             .select(*keys, "Id", F.col("seen.received_utc").alias("last_seen_utc"), F.col("next.received_utc").alias("missing_since_utc")))
    return due.unionByName(rates)


def deleted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that the API once returned but no longer does."""
    answers = an.good_answers(read_table(spark, data_dir, "api_responses"), list(an.FULL_TIME_FIELDS), ["Id", "CreatedUtc", "ConsumedUtc"])
    return missing_records(sinks.stage(answers, f"{new_run_dir(spark, 'deleted-records')}/answers"))


def combine_contacts(guests: DataFrame, customers: DataFrame, forms: DataFrame, quizzes: DataFrame) -> DataFrame:
    """One profile per e-mail address over guests, newsletter forms and quiz submissions.

    ``customers`` are API records with ``fetched_utc``; of guests and customers
    with one ``Id`` only the newest version counts.  Each field of a profile is
    its newest known value, the smallest one on a tie.
    """
    fields = ["Id", "FirstName", "LastName", "Email", "UpdatedUtc", "fetched_utc"]
    newest = latest_versions(guests.select(*fields).unionByName(customers.select(*fields)), ["Id"])
    none = F.lit(None).cast("string")

    def contacts(df: DataFrame, kind: str, email: str, first: Column, last: Column, consent: Column, moment: Column) -> DataFrame:
        valid = contact.email_valid(contact.email_clean(email))
        return df.where(valid).select(F.lit(kind).alias("kind"), contact.normalize_email(email).alias("email"), clean_text(first).alias("first_name"),
                                      clean_text(last).alias("last_name"), consent.alias("email_consent_flag"), moment.cast("long").alias("moment"))

    everyone = (contacts(newest, "guest", "Email", F.col("FirstName"), F.col("LastName"), none, F.unix_timestamp(parse_utc_instant("UpdatedUtc")))
                .unionByName(contacts(forms, "form", "email", F.col("first_name"), F.col("last_name"),
                                      contact.consent_flag("marketing_optin_2"), F.col("time")))
                .unionByName(contacts(quizzes, "quiz", "email", none, none, contact.consent_flag("marketing_consent"), F.col("time"))))

    def latest(name: str) -> Column:
        # The smallest pair has the latest moment; a contact without one comes after all others.
        pair = F.struct(F.col("moment").isNull().alias("undated"), (-F.col("moment")).alias("age"), F.col(name).alias("value"))
        return F.min(F.when(F.col(name).isNotNull(), pair))["value"].alias(name)

    return everyone.groupBy("email").agg(
        *[F.count_if(F.col("kind") == kind).alias(name) for kind, name in (("guest", "guests"), ("form", "forms"), ("quiz", "quizzes"))],
        latest("first_name"), latest("last_name"), latest("email_consent_flag"), F.max("moment").alias("last_seen"))


def combined_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the combined customer table and return it."""
    answers = an.good_answers(read_table(spark, data_dir, "api_responses"), ["Customers"], ["Id", "FirstName", "LastName", "Email", "UpdatedUtc"])
    customers = an.records_of(answers).withColumnRenamed("received_utc", "fetched_utc")
    profiles = combine_contacts(read_table(spark, data_dir, "guests"), customers, read_table(spark, data_dir, "form_submissions"),
                                read_table(spark, data_dir, "quiz_submissions"))
    return sinks.stage(profiles, f"{new_run_dir(spark, 'combined-customers')}/customers")
