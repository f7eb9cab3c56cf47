"""Hotel entity operators: request planning, versions and lookbacks.

Landed entity rows carry their tenant (``internal_property_code``), an API
update time (``UpdatedUtc``, ISO-8601 text) and the time the pull landed
(``fetched_utc``).  Overlapping pulls land the same version more than once,
and a record lands again as it changes.  Version operators here are
``groupBy`` aggregates with ``min_by`` / ``max_by`` over a struct of all
columns: they pre-aggregate map-side, so a record (or a copy) landed a
million times costs one row per input partition in the shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.text import parse_utc_instant
from lodgeflow.functions.times import UTC, instant, ts_lit
from lodgeflow.operators.skew import broadcast_if_small

TENANT = "internal_property_code"
# Reservation states requested from the booking API.
RESERVATION_STATES = ["Started", "Confirmed", "Processed", "Canceled", "Optional", "Requested", "Enquired"]
BACKFILL_WINDOW_DAYS = 5
INCREMENTAL_LOOKBACK_MINUTES = 1440


@dataclass(frozen=True)
class EntitySpec:
    """How one entity is requested: shared (first tenant only) or per tenant, and by which time fields."""

    entity: str
    shared: bool
    full_fields: tuple
    incremental_fields: tuple
    windowed: bool = True
    with_services: bool = False
    with_states: bool = False


# The request matrix of the booking API sync.
ENTITY_SPECS = [
    EntitySpec("guests", True, ("CreatedUtc",), ("CreatedUtc", "UpdatedUtc")),
    EntitySpec("companies", True, ("CreatedUtc",), ("CreatedUtc", "UpdatedUtc")),
    EntitySpec("rates", False, (None,), (None,), windowed=False, with_services=True),
    EntitySpec("reservations", False, ("Created",), ("Updated", "Created"), with_services=True, with_states=True),
    EntitySpec("accounting_items", False, ("ConsumedUtc",), ("ConsumedUtc", "ClosedUtc")),
    EntitySpec("bills", False, ("CreatedUtc",), ("CreatedUtc", "ClosedUtc")),
]


def first_tenant(properties: DataFrame) -> DataFrame:
    """The tenant through which shared entities load: smallest subscription, then code."""
    return properties.orderBy(F.asc_nulls_last("subscription"), F.asc(TENANT)).limit(1)


def bookable_services(services: DataFrame) -> DataFrame:
    """Per tenant, the sorted distinct ids of its active services discriminated as 'Bookable'."""
    ok = F.coalesce((F.col("IsActive") == F.lit(True)) & (F.col("Data.Discriminator") == "Bookable"), F.lit(False))
    return (services.where(ok).groupBy(TENANT)
            .agg(F.array_sort(F.collect_set("Id")).alias("service_ids")))


def window_array(start, end, days: int = BACKFILL_WINDOW_DAYS) -> Column:
    """An array of ``(window_start, window_end)`` structs tiling ``[start, end)``.

    Windows are ``days`` long from each 1 January and are clipped to the year
    and the range, so a common year has 73 windows and a leap year 74.  The
    only values computed in Python are the year boundaries (parameters).
    """
    lo, hi = instant(start), instant(end)
    years = []
    for year in range(lo.year, hi.year + 1):
        y0 = dt.datetime(year, 1, 1, tzinfo=UTC)
        y1 = dt.datetime(year + 1, 1, 1, tzinfo=UTC)
        if y1 > lo and y0 < hi:
            years.append(F.struct(F.lit(int(y0.timestamp())).alias("y0"), F.lit(int(y1.timestamp())).alias("y1")))
    if not years:
        return F.array().cast("array<struct<window_start:timestamp,window_end:timestamp>>")
    step = days * 86400
    lo_s, hi_s = int(lo.timestamp()), int(hi.timestamp())

    def year_windows(y):
        starts = F.sequence(y["y0"], y["y1"] - 1, F.lit(step))
        return F.transform(starts, lambda s: F.struct(
            F.greatest(s, F.lit(lo_s)).alias("s"),
            F.least(s + step, y["y1"], F.lit(hi_s)).alias("e")))

    flat = F.filter(F.flatten(F.transform(F.array(*years), year_windows)), lambda w: w["s"] < w["e"])
    return F.transform(flat, lambda w: F.struct(F.timestamp_seconds(w["s"]).alias("window_start"),
                                                F.timestamp_seconds(w["e"]).alias("window_end")))


def extract_plan(properties: DataFrame, services: DataFrame, mode: str, as_of=None,
                 backfill_start="2019-01-01", backfill_end="2025-01-01",
                 lookback_minutes: int = INCREMENTAL_LOOKBACK_MINUTES) -> DataFrame:
    """The API requests of a full or incremental sync, one row each.

    Windows are generated per tenant row with ``explode`` (no join of tenants
    with windows); bookable service ids come from a join on the tenant.
    """
    if mode == "full":
        windows = window_array(backfill_start, backfill_end)
    elif mode == "incremental":
        end = instant(as_of)
        start = end - dt.timedelta(minutes=lookback_minutes)
        windows = F.array(F.struct(ts_lit(start).alias("window_start"), ts_lit(end).alias("window_end")))
    else:
        raise ValueError(f"unknown sync mode {mode!r}")
    ids = bookable_services(services)
    tenants = properties.select(TENANT).join(broadcast_if_small(ids), TENANT, "left")
    first = first_tenant(properties).select(TENANT).join(broadcast_if_small(ids), TENANT, "left")
    states = F.array(*[F.lit(s) for s in RESERVATION_STATES])
    null_window = F.lit(None).cast("struct<window_start:timestamp,window_end:timestamp>")
    parts = []
    for spec in ENTITY_SPECS:
        base = first if spec.shared else tenants
        fields = spec.full_fields if mode == "full" else spec.incremental_fields
        w = F.explode(windows) if spec.windowed else F.explode(F.array(null_window))
        rows = base.select(
            F.lit(mode).alias("mode"), F.lit(spec.entity).alias("entity"), F.col(TENANT),
            F.explode(F.array(*[F.lit(f).cast("string") for f in fields])).alias("time_field"),
            "service_ids")
        rows = rows.select("*", w.alias("_w"))
        parts.append(rows.select(
            "mode", "entity", TENANT, "time_field",
            F.col("_w.window_start").alias("window_start"), F.col("_w.window_end").alias("window_end"),
            (F.col("service_ids") if spec.with_services else F.lit(None).cast("array<string>")).alias("service_ids"),
            (states if spec.with_states else F.lit(None).cast("array<string>")).alias("states")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def in_instant_window(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows whose ISO time ``column`` lies in ``[start, end)``; unparsable values drop out.

    A string range on the date prefix, widened by a day each side for zone
    offsets, is added first so Parquet statistics can skip row groups.
    """
    lo, hi = instant(start), instant(end)
    c = F.col(column)
    coarse = (c >= F.lit((lo - dt.timedelta(days=1)).strftime("%Y-%m-%d"))) & \
             (c < F.lit((hi + dt.timedelta(days=2)).strftime("%Y-%m-%d")))
    t = parse_utc_instant(c)
    return df.where(coarse).where((t >= ts_lit(lo)) & (t < ts_lit(hi)))


def lookback(df: DataFrame, column: str, as_of, minutes: int) -> DataFrame:
    """Rows whose ``column`` instant lies in the ``minutes`` before ``as_of``."""
    end = instant(as_of)
    return in_instant_window(df, column, end - dt.timedelta(minutes=minutes), end)


def instant_in(column: str, start: dt.datetime, end: dt.datetime) -> Column:
    t = parse_utc_instant(column)
    return F.coalesce((t >= ts_lit(start)) & (t < ts_lit(end)), F.lit(False))


def _all_struct(df: DataFrame) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def first_pulls(df: DataFrame, keys: list[str], order_col: str = "fetched_utc") -> DataFrame:
    """One row per key: the one with the smallest ``order_col`` (NULL keys form groups)."""
    cols = df.columns
    agg = df.groupBy(*keys).agg(F.min_by(_all_struct(df), F.col(order_col)).alias("_row"))
    return agg.select(*[F.col("_row")[c].alias(c) for c in cols])


def latest_versions(df: DataFrame, keys: list[str], time_col: str = "UpdatedUtc",
                    tie_col: str = "fetched_utc") -> DataFrame:
    """One row per key: greatest parsed ``time_col`` (NULL/unparsable lose), then latest ``tie_col``."""
    cols = df.columns
    order = F.struct(parse_utc_instant(time_col).alias("t"), F.col(tie_col).alias("f"))
    agg = df.groupBy(*keys).agg(F.max_by(_all_struct(df), order).alias("_row"))
    return agg.select(*[F.col("_row")[c].alias(c) for c in cols])


def drop_recently_loaded(batch: DataFrame, target: DataFrame, as_of, days: int = 1,
                         keys: tuple = (TENANT, "Id"), loaded_col: str = "fetched_utc") -> DataFrame:
    """Batch rows whose key was not loaded into ``target`` within ``days`` before ``as_of``."""
    end = instant(as_of)
    recent = (target.where((F.col(loaded_col) >= ts_lit(end - dt.timedelta(days=days)))
                           & (F.col(loaded_col) < ts_lit(end)))
              .select(*keys).distinct())
    return batch.join(recent, list(keys), "left_anti").select(*batch.columns)
