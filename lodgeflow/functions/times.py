"""Time helpers: parameters as instants, epoch formatting and date windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeflow.functions.text import col_of

UTC = dt.timezone.utc


def instant(value: str | dt.datetime | dt.date | int | float) -> dt.datetime:
    """A parameter as a timezone-aware UTC datetime.

    Accepts ISO-8601 text ('2024-07-01T00:00:00Z', '2024-07-01'), a datetime
    (naive means UTC), a date (its midnight) or epoch seconds.
    """
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    if isinstance(value, (int, float)):
        return dt.datetime.fromtimestamp(value, tz=UTC)
    text = value.strip().replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)


def epoch_seconds(value) -> int:
    return int(instant(value).timestamp())


def ts_lit(value) -> Column:
    """A timestamp literal for an instant parameter."""
    return F.lit(instant(value)).cast("timestamp")


def epoch_to_utc_ntz(c: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP_NTZ holding the UTC wall-clock time.

    Built by interval arithmetic, so it does not depend on the session time zone.
    """
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=col_of(c).cast("decimal(18,6)"))


def local_minute_text(c: Column | str, zone: str = "America/New_York") -> Column:
    """Epoch seconds shown in ``zone`` as 'yyyy-MM-dd HH:mm' (seconds dropped)."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch_to_utc_ntz(c))
    return F.date_format(local, "yyyy-MM-dd HH:mm")


def utc_date(seconds: Column) -> Column:
    """The UTC date of an epoch second, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
