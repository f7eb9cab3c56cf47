"""Entity sync: windows, request plan, versions, tenant replacement, merges and API fetches."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lodgeflow.operators import entities as en
from lodgeflow.session import new_run_dir
from lodgeflow.sources import api

UTC = dt.timezone.utc


def brute_force_windows(year: int, days: int = 5):
    """Half-open windows from 1 January, clipped to the year."""
    out, w = [], dt.datetime(year, 1, 1, tzinfo=UTC)
    end = dt.datetime(year + 1, 1, 1, tzinfo=UTC)
    while w < end:
        out.append((w, min(w + dt.timedelta(days=days), end)))
        w += dt.timedelta(days=days)
    return out


@pytest.mark.parametrize("year,count", [(2023, 73), (2024, 74)])
def test_date_windows(spark, year, count):
    rows = spark.range(1).select(F.explode(en.window_array(f"{year}-01-01", f"{year + 1}-01-01")).alias("w")) \
        .select("w.window_start", "w.window_end").collect()
    got = [(r[0].replace(tzinfo=UTC), r[1].replace(tzinfo=UTC)) for r in rows]
    assert got == brute_force_windows(year) and len(got) == count
    if year == 2024:
        assert got[-1][1] - got[-1][0] == dt.timedelta(days=1)


def test_windows_tile_a_clipped_range(spark):
    rows = spark.range(1).select(F.explode(en.window_array("2019-03-02T12:00:00Z", "2020-01-03")).alias("w")) \
        .select("w.window_start", "w.window_end").collect()
    assert rows[0][0] == dt.datetime(2019, 3, 2, 12, 0)
    assert rows[-1][1] == dt.datetime(2020, 1, 3)
    assert all(a[1] == b[0] for a, b in zip(rows, rows[1:]))


def test_first_tenant_nulls_last(spark):
    props = spark.createDataFrame([("B", None), ("C", "s1"), ("A", "s2")],
                                  "internal_property_code string, subscription string")
    assert en.first_tenant(props).collect()[0][0] == "C"


def test_lookback_bounds(spark):
    df = spark.createDataFrame([("2024-06-30T00:00:00Z",), ("2024-06-30T00:00:00.000Z",), ("2024-07-01T00:00:00Z",),
                                ("2024-06-29T23:59:59.999Z",), ("",), (None,), ("soon",), ("2024-06-30T12:00:00",)],
                               "UpdatedUtc string")
    kept = sorted(r[0] for r in en.lookback(df, "UpdatedUtc", "2024-07-01T00:00:00Z", 1440).collect())
    assert kept == ["2024-06-30T00:00:00.000Z", "2024-06-30T00:00:00Z", "2024-06-30T12:00:00"]


def test_latest_versions_prefer_parsable(spark):
    df = spark.createDataFrame([
        ("a", "2024-01-02T00:00:00Z", dt.datetime(2024, 1, 3)),
        ("a", "2024-01-02T00:00:00.000Z", dt.datetime(2024, 1, 4)),
        ("a", "garbage", dt.datetime(2024, 2, 1)),
        ("b", None, dt.datetime(2024, 1, 1)),
    ], "Id string, UpdatedUtc string, fetched_utc timestamp")
    got = {r["Id"]: r["fetched_utc"] for r in en.latest_versions(df, ["Id"]).collect()}
    assert got == {"a": dt.datetime(2024, 1, 4), "b": dt.datetime(2024, 1, 1)}


class FlakyApi:
    """A made-up booking API: fails the first calls for chosen tenants, then answers."""

    def __init__(self, fail_times: dict):
        self.fail_times = fail_times
        self.calls: dict = {}

    def fetch(self, request: dict) -> str:
        tenant = request["internal_property_code"]
        n = self.calls.get(tenant, 0)
        self.calls[tenant] = n + 1
        if n < self.fail_times.get(tenant, 0):
            raise ConnectionError("busy")
        if tenant == "EMPTY":
            return json.dumps({"Other": []})
        return json.dumps({"Reservations": [{"Id": f"{tenant}-1", "State": "Confirmed"}]})


def test_fetch_with_retries(spark):
    reqs = spark.createDataFrame([("reservations", "A"), ("reservations", "B"), ("reservations", "EMPTY"),
                                  ("reservations", "DOWN")], "entity string, internal_property_code string")
    out = api.fetch_responses(reqs, FlakyApi({"B": 2, "DOWN": 9}), attempts=4, backoff_seconds=0).collect()
    status = {r["internal_property_code"]: (r["status"], r["attempts"]) for r in out}
    assert status["A"] == ("ok", 1) and status["B"] == ("ok", 3) and status["DOWN"] == ("failed", 4)
    docs = spark.createDataFrame([(r["internal_property_code"], r["response"]) for r in out if r["status"] == "ok"],
                                 "internal_property_code string, response string")
    from pyspark.sql import types as T
    rec = T.StructType([T.StructField("Id", T.StringType()), T.StructField("State", T.StringType())])
    rows = sorted(r["Id"] for r in api.parse_documents(docs, "Reservations", rec, carry=["internal_property_code"]).collect())
    assert rows == ["A-1", "B-1"]


def test_fetch_records_stages_and_parses(spark):
    from pyspark.sql import types as T
    reqs = spark.createDataFrame([("reservations", "A"), ("reservations", "B"), ("reservations", "EMPTY")],
                                 "entity string, internal_property_code string")
    rec = T.StructType([T.StructField("Id", T.StringType()), T.StructField("State", T.StringType())])
    rows = api.fetch_records(reqs, FlakyApi({"B": 1}), "reservations", rec,
                             new_run_dir(spark, "test-fetch-records"), carry=["internal_property_code"],
                             backoff_seconds=0)
    got = sorted((r["internal_property_code"], r["Id"], r["State"]) for r in rows.collect())
    assert got == [("A", "A-1", "Confirmed"), ("B", "B-1", "Confirmed")]
    # Reading the result again uses the staged responses, not a second fetch.
    assert rows.count() == 2


def test_fetch_records_stops_when_a_request_keeps_failing(spark):
    from pyspark.sql import types as T
    reqs = spark.createDataFrame([("reservations", "A"), ("reservations", "DOWN")],
                                 "entity string, internal_property_code string")
    rec = T.StructType([T.StructField("Id", T.StringType())])
    with pytest.raises(api.FetchError):
        api.fetch_records(reqs, FlakyApi({"DOWN": 9}), "reservations", rec,
                          new_run_dir(spark, "test-fetch-records"), attempts=2, backoff_seconds=0)


class TableApi:
    """A made-up booking API answering every request with fixed records per (entity, tenant)."""

    def __init__(self, records: dict, down: set = frozenset()):
        self.records = records
        self.down = down

    def fetch(self, request: dict) -> str:
        from lodgeflow.sources.api import ENTITY_KEYS
        key = (request["entity"], request["internal_property_code"])
        if key in self.down:
            raise TimeoutError("no answer")
        return json.dumps({ENTITY_KEYS[request["entity"]]: self.records.get(key, [])})


def _small_plan(spark, mode):
    props = spark.createDataFrame([("T1", "s1", "b", "c", "x"), ("T2", "s2", "b", "c", "y")],
                                  "internal_property_code string, subscription string, brand string, city string,"
                                  " country string")
    services = spark.createDataFrame([("S1", "T1", "Room", True, ("Bookable",))],
                                     "Id string, internal_property_code string, Name string, IsActive boolean,"
                                     " Data struct<Discriminator:string>")
    return en.extract_plan(props, services, mode, as_of="2024-07-01T00:00:00Z",
                           backfill_start="2024-01-01", backfill_end="2024-01-11")
