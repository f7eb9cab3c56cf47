"""Who is who: guest records, e-mail addresses and phone numbers that belong to one person.

Every guest version, API customer and web form names up to three identifiers.
Identifiers named together are linked, and linked identifiers form a person.
Addresses and numbers that many people use (a lobby kiosk's) link nobody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions import contact
from lodgeflow.operators.enrich import phone_e164
from lodgeflow.operators.skew import broadcast_if_small
from lodgeflow.session import new_run_dir
from lodgeflow.sources import answers as an
from lodgeflow.sources import sinks
from lodgeflow.sources.tables import read_table

KINDS = ["guest", "email", "phone"]
# An address or number found with more other identifiers than this is shared.
MAX_OTHERS = 10
FULL_PHONE_PATTERN = "^[+][0-9]{8,}\\z"


def named_identifiers(contacts: DataFrame, countries: DataFrame) -> DataFrame:
    """The distinct identifier triples of ``contacts`` (``Id``, ``Email``, ``Phone``, ``NationalityCode``).

    Each is written ``kind:value``.  Invalid addresses and phones that are not
    in full international form are null.
    """
    rows = phone_e164(contacts, countries)
    valid = contact.email_valid(contact.email_clean("Email"))

    def named(kind: str, value: Column) -> Column:
        return F.concat(F.lit(f"{kind}:"), value).alias(kind)

    return rows.select(named("guest", F.col("Id")), named("email", F.when(valid, contact.normalize_email("Email"))),
                       named("phone", F.when(F.col("phone_e164").rlike(FULL_PHONE_PATTERN), F.col("phone_e164")))).distinct()


def links_between(named: DataFrame) -> DataFrame:
    """Distinct pairs (``a`` > ``b``) of identifiers that one record names."""
    pairs = [F.struct(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"), (F.col(x).isNotNull() & F.col(y).isNotNull()).alias("both"))
             for x, y in (("guest", "email"), ("guest", "phone"), ("email", "phone"))]
    return named.select(F.inline(F.array(*pairs))).where("both").select("a", "b").distinct()


def both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select("b", "a"))


def smallest_members(spark: SparkSession, links: DataFrame, run: str) -> DataFrame:
    """Map each linked identifier (``a``) to the smallest one (``b``) that it reaches; the smallest has no row.

    Every pass hangs an identifier's larger neighbours on the smallest one near
    it, then its smaller neighbours too, until each hangs directly on its
    group's smallest.  The number of links never grows, and passes grow with the
    logarithm of a group's size.  Minima combine before they are shuffled.
    """
    current, done, number = links, links.isEmpty(), 0
    while not done:
        around = both_ways(current)
        lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        upper = around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        number += 1
        after = sinks.stage(lower.union(lowest.select("a", F.col("low").alias("b"))).distinct(), f"{run}/pass-{number}")
        if number > 1:
            sinks.unstage(spark, f"{run}/pass-{number - 1}")
        # Done when no identifier hangs on two others, or on one that hangs on a third.
        ends = after.select("a", F.lit(1).alias("above"), F.lit(0).alias("below")).union(after.select("b", F.lit(0), F.lit(1)))
        done = ends.groupBy("a").agg(F.sum("above").alias("above"), F.max("below").alias("below")).where("above > 1 or above + below > 1").isEmpty()
        current = after
    return current


def match_identities(spark: SparkSession, contacts: DataFrame, countries: DataFrame, max_others: int = MAX_OTHERS) -> DataFrame:
    """One row per identifier (``kind``, ``value``) with its ``person``, the smallest ``kind:value`` linked to it.

    An address or number found with more than ``max_others`` different other
    identifiers is left out.  Records without any identifier count for nothing.
    """
    run = new_run_dir(spark, "customer-identities")
    named = sinks.stage(named_identifiers(contacts, countries), f"{run}/named")
    links = sinks.stage(links_between(named), f"{run}/links")
    shared = sinks.stage(both_ways(links).where("a not like 'guest:%'").groupBy("a").count()
                         .where(F.col("count") > max_others).select(F.col("a").alias("shared")), f"{run}/shared")
    shared = broadcast_if_small(shared)

    def own(df: DataFrame, name: str) -> DataFrame:
        return df.join(shared, F.col(name) == F.col("shared"), "left_anti")

    persons = smallest_members(spark, sinks.stage(own(own(links, "a"), "b"), f"{run}/own-links"), run)
    everyone = own(named.select(F.explode(F.array(*KINDS)).alias("a")).where("a is not null").distinct(), "a")
    return everyone.join(persons, "a", "left").select(
        F.substring_index("a", ":", 1).alias("kind"), F.expr("substr(a, instr(a, ':') + 1)").alias("value"), F.coalesce("b", "a").alias("person"))


def customer_identities(spark: SparkSession, data_dir: str, max_others: int = MAX_OTHERS) -> DataFrame:
    """The persons behind all guests, API customers, newsletter forms and quiz submissions."""
    fields = ["Id", "Email", "Phone", "NationalityCode"]
    none = F.lit(None).cast("string")
    customers = an.good_answers(read_table(spark, data_dir, "api_responses"), ["Customers"], fields).select(F.inline("records"))
    quizzes = read_table(spark, data_dir, "quiz_submissions").select(none.alias("Id"), F.col("email").alias("Email"), F.col("phone_number").alias("Phone"),
                                                                     none.alias("NationalityCode"))
    forms = read_table(spark, data_dir, "form_submissions").select(none.alias("Id"), F.col("email").alias("Email"), none.alias("Phone"),
                                                                   none.alias("NationalityCode"))
    contacts = read_table(spark, data_dir, "guests", fields).unionByName(customers).unionByName(quizzes).unionByName(forms)
    return match_identities(spark, contacts, read_table(spark, data_dir, "countries"), max_others)
