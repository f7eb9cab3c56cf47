"""Reservations over time: nights per hotel, and a history of what each reservation was.

A reservation (tenant and ``Id``) has one version per ``UpdatedUtc`` instant.
Several pulls may hold a version; the latest pull counts, then the greatest text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.functions.text import parse_utc_instant
from lodgeflow.functions.times import utc_date
from lodgeflow.operators.entities import TENANT, bookable_services
from lodgeflow.operators.skew import broadcast_if_small
from lodgeflow.sources import sinks

RECORD = [TENANT, "Id"]
FOLLOWED = ["State", "ServiceId", "CustomerId", "StartUtc", "EndUtc"]
VERSION_COLUMNS = [*RECORD, *FOLLOWED, "UpdatedUtc", "fetched_utc"]
STAYING = ["Confirmed", "Started", "Processed"]


def nightly_stays(reservations: DataFrame, services: DataFrame) -> DataFrame:
    """Stays, arrivals and canceled stays of every hotel and night, from current versions.

    Only reservations of the tenant's bookable services count.  Equal stays are
    counted before they are spread over their nights.
    """
    order = F.struct(parse_utc_instant("UpdatedUtc"), "fetched_utc", "UpdatedUtc")
    current = reservations.groupBy(*RECORD).agg(F.max_by(F.struct(*FOLLOWED), order).alias("r")).select(TENANT, "r.*")
    bookable = bookable_services(services).select(TENANT, F.explode("service_ids").alias("ServiceId"))

    def day(c: str) -> Column:
        return utc_date(F.unix_seconds(parse_utc_instant(c)))

    staying = F.col("State").isin(STAYING)
    spans = (current.where(staying | (F.col("State") == "Canceled"))
             .join(broadcast_if_small(bookable), [TENANT, "ServiceId"], "left_semi")
             .select(TENANT, staying.alias("staying"), day("StartUtc").alias("first"), day("EndUtc").alias("leaving"))
             .where("first < leaving").groupBy(TENANT, "first", "leaving")
             .agg(F.count_if("staying").alias("stays"), F.count_if(~F.col("staying")).alias("canceled")))
    nights = spans.select("*", F.explode(F.sequence("first", F.date_sub("leaving", 1))).alias("night"))
    arriving = F.when(F.col("night") == F.col("first"), F.col("stays")).otherwise(0)
    return nights.groupBy(TENANT, "night").agg(F.sum("stays").alias("stays"), F.sum(arriving).alias("arrivals"),
                                               F.sum("canceled").alias("canceled"))


def periods(versions: DataFrame) -> DataFrame:
    """Stretches of time in which a reservation's followed values stayed the same."""
    one = (versions.withColumn("valid_from", parse_utc_instant("UpdatedUtc")).where("valid_from is not null")
           .groupBy(*RECORD, "valid_from").agg(F.max_by(F.struct(*FOLLOWED), F.struct("fetched_utc", "UpdatedUtc")).alias("r")))
    order = Window.partitionBy(*RECORD).orderBy("valid_from")
    changes = one.withColumn("before", F.lag("r").over(order)).where(~F.col("r").eqNullSafe(F.col("before")))
    return changes.select(*RECORD, "r.*", "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def add_to_history(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Work a batch of reservation rows into the history table under ``root`` and return the table.

    All versions are kept in ``versions``, so a late one can cut a period that
    was written before.  Only reservations of the batch are worked out again;
    the others' periods are copied to the table's next numbered folder.
    Batches may come in any order and more than once, also after a failure.
    """
    batch = batch.select(*VERSION_COLUMNS)
    sinks.append_new_versions(spark, f"{root}/versions", batch, (TENANT, "Id", "UpdatedUtc", "fetched_utc"))
    fresh = periods(batch)
    number = sinks.current_version(spark, f"{root}/history")
    if number is not None:
        touched = broadcast_if_small(batch.select(*RECORD).distinct())
        # Until a batch had rows there are no stored versions.
        has_versions = sinks.path_exists(spark, f"{root}/versions")
        stored = spark.read.schema(batch.schema).parquet(f"{root}/versions") if has_versions else batch
        written = spark.read.schema(fresh.schema).parquet(f"{root}/history/v={number}")
        fresh = (periods(stored.join(touched, RECORD, "left_semi"))
                 .unionByName(written.join(touched, RECORD, "left_anti")))
    return sinks.stage(fresh, f"{root}/history/v={0 if number is None else number + 1}")
