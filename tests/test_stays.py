"""Hotel nights and reservation history against DuckDB and on late versions."""

from __future__ import annotations

import pytest

from lodgeflow.operators import stays as st
from lodgeflow.plans import stays as ps
from tests.oracle import assert_same, duck, spark_rows, sql_text

JOBS = {"hotel_occupancy": ps.hotel_occupancy, "reservation_history": ps.reservation_history}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, sf001, odd_dir, name):
    for folder in (sf001, odd_dir):
        assert_same(JOBS[name](spark, folder), duck(folder), sql_text(name), f"{name} {folder}")


def version(state: str | None, hour: int, fetched: int) -> str:
    value = "cast(null as string)" if state is None else f"'{state}'"
    return (f"select 'h1' internal_property_code, 'r1' Id, {value} State, 's' ServiceId, 'c' CustomerId, '' StartUtc, '' EndUtc,"
            f" '2024-01-01T{hour:02d}:00:00Z' UpdatedUtc, timestamp_seconds({fetched}) fetched_utc")


def test_late_versions_cut_written_periods(spark, tmp_path):
    batches = [spark.sql(f"{version('Confirmed', 1, 10)} union all {version('Confirmed', 5, 10)}"),
               spark.sql(version("Canceled", 3, 20)), spark.sql(f"{version(None, 7, 15)} union all {version('Started', 7, 14)}")]
    want = [("Confirmed", 1, 3), ("Canceled", 3, 5), ("Confirmed", 5, 7), (None, 7, None)]
    for k, order in enumerate([(0, 1, 2), (1, 2, 0), (2, 0, 1)]):
        root = str(tmp_path / str(k))
        for i in (*order, order[0]):
            table = st.add_to_history(spark, root, batches[i])
        got = table.selectExpr("State", "hour(valid_from) a", "hour(valid_to) b").orderBy("a").collect()
        assert [tuple(r) for r in got] == want


def test_empty_batches_change_nothing(spark, tmp_path):
    rows = spark.sql(version("Confirmed", 1, 10))
    for _ in range(2):
        assert st.add_to_history(spark, str(tmp_path), rows.limit(0)).count() == 0
    full = spark_rows(st.add_to_history(spark, str(tmp_path), rows))
    assert sum(full.values()) == 1 and spark_rows(st.add_to_history(spark, str(tmp_path), rows.limit(0))) == full
