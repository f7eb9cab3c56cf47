"""Reports on hotel charges over a folder of tables (``accounting_items``, ``reservations``, ``guests``, ``properties``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import charges as ch
from lodgeflow.operators.cleansing import with_clean_email
from lodgeflow.operators.entities import TENANT, latest_versions
from lodgeflow.sources.tables import read_table


def _current_charges(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    items = read_table(spark, data_dir, "accounting_items", [TENANT, "Id", "UpdatedUtc", "fetched_utc", "Amount", *columns])
    return latest_versions(items, [TENANT, "Id"])


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed charges with a column of its own for every part of the amount."""
    return ch.flatten_structs(read_table(spark, data_dir, "accounting_items"))


def property_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, refunds and open amounts of each hotel per currency."""
    return ch.revenue_by_month(_current_charges(spark, data_dir, "ConsumedUtc", "ClosedUtc"),
                               read_table(spark, data_dir, "properties"))


def guest_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each guest has spent per currency, over all hotels."""
    stays = read_table(spark, data_dir, "reservations", [TENANT, "Id", "UpdatedUtc", "fetched_utc", "CustomerId"])
    guests = read_table(spark, data_dir, "guests", ["Id", "UpdatedUtc", "fetched_utc", "Email"])
    return ch.spend_by_guest(_current_charges(spark, data_dir, "ReservationId"), latest_versions(stays, [TENANT, "Id"]),
                             with_clean_email(latest_versions(guests, ["Id"])))
