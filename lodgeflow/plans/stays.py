"""Jobs over a folder's ``reservations``: hotel occupancy and the history of reservations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import stays as st
from lodgeflow.session import new_run_dir
from lodgeflow.sources.tables import read_table


def hotel_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays, arrivals and canceled stays of each hotel and night."""
    rows = read_table(spark, data_dir, "reservations", st.VERSION_COLUMNS)
    return st.nightly_stays(rows, read_table(spark, data_dir, "services"))


def reservation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of all reservations and return it.

    Everything pulled before the last day is loaded first; the last day's pulls
    are then worked in, as a daily run does.
    """
    rows = read_table(spark, data_dir, "reservations", st.VERSION_COLUMNS)
    day = F.floor(F.unix_seconds("fetched_utc") / 86400)
    last = rows.agg(F.max(day)).first()[0] or 0
    root = new_run_dir(spark, "reservation-history")
    st.add_to_history(spark, root, rows.where(day < last))
    return st.add_to_history(spark, root, rows.where(day >= last))
