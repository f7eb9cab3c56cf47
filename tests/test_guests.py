"""Guest cleansing: edge rows and the DuckDB statements of each cleansing query."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions import contact as fc
from lodgeflow.functions.text import clean_text, join_names, normalize_utc_string
from lodgeflow.plans import guests as pg

COUNTRIES = [
    ("US", "United States", "1", "1", ["202", "415"]),
    ("CA", "Canada", "1", "1", ["416", "604"]),
    ("GB", "United Kingdom", "44", "0", ["7"]),
    ("HU", "Hungary", "36", "06", ["20", "30", "70"]),
    ("CZ", "Czechia", "420", None, ["6", "7"]),
]
COUNTRY_SCHEMA = "alpha2 string, name string, calling_code string, trunk_prefix string, mobile_prefixes array<string>"


def one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text(spark):
    assert one(spark, clean_text, [" Ann ", "A", "Name TBC", "Abtbcd", "Abtcd", "　Zoë\t", None]) == [
        "ann", None, None, None, "abtcd", "zoë", None]


def test_full_name(spark):
    df = spark.createDataFrame([(None, "lee"), (None, None), ("ann", "lee")], "a string, b string")
    assert [r[0] for r in df.select(join_names("a", "b")).collect()] == ["lee", None, "ann lee"]


def test_email_parts(spark):
    assert one(spark, fc.email_clean, ["x@guest.example.com", "x@Guest.example.com", None]) == [
        None, "x@guest.example.com", None]
    assert one(spark, fc.normalize_email, [" Ann@Example.de.", "ann@example.de.;"]) == [
        "ann@example.de", "ann@example.de."]
    assert one(spark, fc.email_domain, ["Ann@Example.de", None, "noat"]) == ["example.de", "", ""]
    assert one(spark, fc.email_valid, ["ann@example.com junk", "ann@example", None, '"a!b"@x.org',
                                       "a@[10.0.0.1]"]) == [True, False, False, True, True]
    long = "ab" * 25_000
    assert one(spark, fc.email_valid, [f'"{long}"@x.org', f'"{long}@x.org', "a." * 25_000 + "a@x.org", "a@" + "b." * 25_000 + "c"]) == [
        True, False, True, True]


def test_phone_clean_and_valid(spark):
    assert one(spark, fc.phone_clean, ["+1 (202) 555-0100", "+1", None]) == ["1 202 5550100", None, None]
    assert one(spark, fc.phone_valid, ["12025550100", "+1", "+12025550100", None]) == [True, False, True, False]


def test_membership(spark):
    df = spark.createDataFrame([(["NotBlacklisted"],), ([],), (None,), ([None, "x"],)], "a array<string>")
    assert [r[0] for r in df.select(fc.membership_flag("a", "Blacklist")).collect()] == [1, 0, 0, 0]


def test_utc_strings(spark):
    assert one(spark, normalize_utc_string, ["2024-01-05T01:02:03Z", "", None]) == [
        "2024-01-05 01:02:03Z", None, None]


@pytest.fixture()
def countries(spark):
    return spark.createDataFrame(COUNTRIES, COUNTRY_SCHEMA)


CLEANSING_QUERIES = ["guest_name_clean", "guest_email_clean", "phone_e164", "phone_country_mobile",
                     "guest_phone_clean", "membership_flags", "utc_columns", "country_code_lookup"]


def test_customer_cleansing_equals_its_parts(spark, odd_dir):
    full = pg.customer_cleansing(spark, odd_dir)
    names = pg.guest_name_clean(spark, odd_dir)
    emails = pg.guest_email_clean(spark, odd_dir)
    phones = pg.guest_phone_clean(spark, odd_dir)
    flags = pg.membership_flags(spark, odd_dir)
    from tests.oracle import spark_rows
    for part in (names, emails, phones, flags):
        cols = part.columns
        assert spark_rows(full.select(*cols)) == spark_rows(part), cols
