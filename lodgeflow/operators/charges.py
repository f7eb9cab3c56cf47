"""Charges of hotel reservations: flat columns, and totals per hotel and guest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgeflow.functions.text import parse_utc_instant
from lodgeflow.operators.entities import TENANT
from lodgeflow.operators.skew import broadcast_if_small


def flatten_structs(df: DataFrame) -> DataFrame:
    """Replace each struct column by one column per field, named ``<column>_<field>``; other columns stay."""
    flat: list[Column] = []
    for field in df.schema.fields:
        column = df[f"`{field.name}`"]
        if isinstance(field.dataType, StructType):
            flat.extend(column.getField(x).alias(f"{field.name}_{x}") for x in field.dataType.names)
        else:
            flat.append(column)
    return df.select(*flat)


def priced(charges: DataFrame) -> DataFrame:
    """Charges that have an amount, with ``gross`` and their upper-case ``currency``."""
    return charges.where("Amount.GrossValue is not null").withColumns({
        "gross": F.col("Amount.GrossValue"), "currency": F.upper(F.trim("Amount.Currency"))})


def _total(which: Column) -> Column:
    return F.round(F.coalesce(F.sum(F.when(which, F.col("gross"))), F.lit(0.0)), 2)


def revenue_by_month(charges: DataFrame, properties: DataFrame) -> DataFrame:
    """Charges, gross total, refunds and open amounts per hotel, month and currency.

    ``charges`` holds one row per charge.  The month is that of consumption in
    UTC; hotels missing in ``properties`` have no brand.
    """
    totals = (priced(charges).withColumn("month", F.date_format(parse_utc_instant("ConsumedUtc"), "yyyy-MM"))
              .groupBy(TENANT, "month", "currency")
              .agg(F.count(F.lit(1)).alias("charges"), _total(F.lit(True)).alias("gross_total"),
                   _total(F.col("gross") < 0).alias("refund_total"),
                   _total(F.coalesce("ClosedUtc", F.lit("")) == "").alias("open_total")))
    brands = properties.groupBy(TENANT).agg(F.min("brand").alias("brand"))
    return totals.join(broadcast_if_small(brands), TENANT, "left").select(
        TENANT, "month", "currency", "brand", "charges", "gross_total", "refund_total", "open_total")


def spend_by_guest(charges: DataFrame, reservations: DataFrame, guests: DataFrame) -> DataFrame:
    """Reservations, charges and gross total per guest and currency, over all hotels.

    All inputs hold one row per record; ``guests`` has ``Id`` and
    ``email_clean``.  Charges are summed per reservation before they meet the
    guests, so a guest's many charges travel once per reservation.
    """
    per_stay = (priced(charges).where(F.col("ReservationId").isNotNull()).groupBy(TENANT, "ReservationId", "currency")
                .agg(F.count(F.lit(1)).alias("charges"), F.sum("gross").alias("gross")))
    stays = reservations.select(TENANT, F.col("Id").alias("ReservationId"), "CustomerId")
    spent = (per_stay.join(stays, [TENANT, "ReservationId"]).groupBy("CustomerId", "currency")
             .agg(F.count(F.lit(1)).alias("reservations"), F.sum("charges").alias("charges"),
                  F.round(F.sum("gross"), 2).alias("gross_total")))
    return spent.join(guests.select(F.col("Id").alias("CustomerId"), "email_clean"), "CustomerId").select(
        "CustomerId", "currency", "email_clean", "reservations", "charges", "gross_total")
