"""Guest cleansing jobs over a folder of tables (``guests``, ``countries``, ``properties``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import cleansing as cl
from lodgeflow.operators import enrich
from lodgeflow.session import new_run_dir
from lodgeflow.sources.tables import read_table


def guest_name_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned first and last names and the full name of every guest record."""
    guests = read_table(spark, data_dir, "guests", ["Id", "UpdatedUtc", "fetched_utc", "FirstName", "LastName"])
    return cl.with_clean_names(guests).select(
        "Id", "UpdatedUtc", "fetched_utc", "FirstName_clean", "LastName_clean", "full_name_clean")


def guest_email_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised e-mail with its cleaned form, domain, suffix, top-level label and validity."""
    guests = read_table(spark, data_dir, "guests", ["Id", "UpdatedUtc", "Email"])
    return cl.with_clean_email(guests).select(
        "Id", "UpdatedUtc", "Email", "email_clean", "email_domain", "mail_domain_country",
        "email_tld", "email_valid")


def phone_e164(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every guest phone in international form where the nationality allows."""
    guests = read_table(spark, data_dir, "guests", ["Id", "UpdatedUtc", "Phone", "NationalityCode"])
    countries = read_table(spark, data_dir, "countries")
    return enrich.phone_e164(guests, countries).select(
        "Id", "UpdatedUtc", "Phone", "NationalityCode", "phone_e164")


def phone_country_mobile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred country and mobile flag of every guest phone."""
    guests = read_table(spark, data_dir, "guests", ["Id", "UpdatedUtc", "Phone", "NationalityCode"])
    countries = read_table(spark, data_dir, "countries")
    e164 = enrich.phone_e164(guests, countries)
    return enrich.phone_country_mobile(e164, countries).select(
        "Id", "UpdatedUtc", "phone_e164", "phone_inferred_country_alpha2", "phone_is_mobile")


def guest_phone_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted raw phone, cleaned digits, validity, country and mobile flag per guest record."""
    guests = read_table(spark, data_dir, "guests", ["Id", "UpdatedUtc", "Phone", "NationalityCode"])
    countries = read_table(spark, data_dir, "countries")
    return cl.with_clean_phone(guests, countries).select(
        "Id", "UpdatedUtc", "phone_raw", "phone_clean", "phone_valid",
        "phone_inferred_country_alpha2", "phone_is_mobile")


def membership_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blacklist and marketing-e-mail flags of every guest record."""
    guests = read_table(spark, data_dir, "guests", ["Id", "UpdatedUtc", "Classifications", "Options"])
    return cl.with_membership_flags(guests).select("Id", "UpdatedUtc", "blacklist", "send_marketing_emails")


def name_gender_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gender of every guest first name that the name register knows as a lookup table, and return it."""
    known = enrich.first_name_genders(read_table(spark, data_dir, "guests", ["FirstName"]),
                                      read_table(spark, data_dir, "first_names"))
    path = f"{new_run_dir(spark, 'name-genders')}/first_names"
    known.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full guest cleansing and enrichment of landed guest records."""
    guests = read_table(spark, data_dir, "guests")
    countries = read_table(spark, data_dir, "countries")
    return cl.cleanse_customers(guests, countries).select(
        "Id", "UpdatedUtc", "fetched_utc", "Email", *cl.CLEANSING_COLUMNS)


def utc_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations with their API time strings normalised."""
    res = read_table(spark, data_dir, "reservations", [
        "Id", "Number", "internal_property_code", "State", "StartUtc", "EndUtc", "CreatedUtc",
        "UpdatedUtc", "fetched_utc"])
    return cl.utc_columns(res)


def country_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-letter country codes of the tenants' free-text country names."""
    props = read_table(spark, data_dir, "properties", ["internal_property_code", "country"])
    countries = read_table(spark, data_dir, "countries", ["alpha2", "name"])
    return enrich.country_alpha2(props, countries).select("internal_property_code", "country", "country_alpha2")
