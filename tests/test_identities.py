"""Persons behind identifiers, against plain loops over the same records."""

from __future__ import annotations

from collections import defaultdict

import pytest

from lodgeflow.plans import identities
from lodgeflow.plans.guests import guest_email_clean, phone_e164
from lodgeflow.session import new_run_dir
from tests.test_answers import good, rows_of

COUNTRIES = "alpha2 string, name string, calling_code string, trunk_prefix string, mobile_prefixes string"
CONTACTS = "Id string, Email string, Phone string, NationalityCode string"


def persons(triples: set[tuple], max_others: int = 10) -> set[tuple]:
    """(kind, value, person) by following links one at a time."""
    near = defaultdict(set)
    for triple in triples:
        named = [x for x in triple if x]
        for x in named:
            near[x].update(set(named) - {x})
    own = {x for x, others in near.items() if x.startswith("guest:") or len(others) <= max_others}
    out, seen = set(), set()
    for start in sorted(own, key=str.encode):
        reached = [] if start in seen else [start]
        seen.add(start)
        for x in reached:
            fresh = (near[x] & own) - seen
            seen |= fresh
            reached.extend(fresh)
        out |= {(*x.split(":", 1), start) for x in reached}
    return out


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_persons_of_all_sources(spark, request, where):
    folder = request.getfixturevalue(where)
    raw = [(r["Id"], r["Email"], r["Phone"], r["NationalityCode"]) for r in rows_of(folder, "guests")]
    raw += [(r.get("Id"), r.get("Email"), r.get("Phone"), r.get("NationalityCode")) for a in good(folder) if a[0] == "Customers" for r in a[5]]
    raw += [(None, r["email"], r["phone_number"], None) for r in rows_of(folder, "quiz_submissions")]
    raw += [(None, r["email"], None, None) for r in rows_of(folder, "form_submissions")]
    # The cleaning rules have tests of their own; here they clean each record once.
    run = new_run_dir(spark, "test-identities")
    spark.createDataFrame([(str(i), None, *r[1:]) for i, r in enumerate(raw)],
                          "Id string, UpdatedUtc string, Email string, Phone string, NationalityCode string").write.parquet(f"{run}/guests.parquet")
    spark.read.parquet(f"{folder}/countries.parquet").write.parquet(f"{run}/countries.parquet")
    emails = {int(r["Id"]): r["Email"] for r in guest_email_clean(spark, run).collect() if r["email_valid"]}
    phones = {int(r["Id"]): r["phone_e164"] for r in phone_e164(spark, run).collect()}
    triples = set()
    for i, r in enumerate(raw):
        phone = phones[i] or ""
        full = phone[:1] == "+" and len(phone) > 8 and phone[1:].isascii() and phone[1:].isdigit()
        triples.add((r[0] is not None and f"guest:{r[0]}", i in emails and f"email:{emails[i]}", full and f"phone:{phone}"))
    got = [tuple(r) for r in identities.customer_identities(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == persons(triples)


def match(spark, rows: list[tuple], **options) -> set[tuple]:
    found = identities.match_identities(spark, spark.createDataFrame(rows, CONTACTS), spark.createDataFrame([], COUNTRIES), **options)
    return {tuple(r) for r in found.collect()}


def test_long_chains_and_shared_addresses(spark):
    # Contacts made up for the test: each guest shares a phone with the one before and an address with the one after.
    chain = [(f"g{i * 37 % 101:03d}", f"p{i // 2}@example.com", f"+100000{(i + 1) // 2:04d}", None) for i in range(101)]
    kiosk = [(f"k{i}", "kiosk@example.com", None, None) for i in range(11)]
    got = match(spark, chain + kiosk + chain[:5])
    assert {p for k, v, p in got if not v.startswith("k")} == {"email:p0@example.com"}
    assert {(k, v, p) for k, v, p in got if v.startswith("k")} == {("guest", f"k{i}", f"guest:k{i}") for i in range(11)}
    together = match(spark, kiosk, max_others=11)
    assert {p for _, _, p in together} == {"email:kiosk@example.com"} and len(together) == 12


def test_records_without_identifiers(spark):
    assert match(spark, []) == set()
    # Made up for the test: an empty id is an id, a colon belongs to the value, short phones and bad addresses are none.
    rows = [(None, None, None, None), ("", "nobody", "+123", None), ("a:b", None, "+12345678", None), ("a:b", None, "+12345678", None)]
    assert match(spark, rows) == {("guest", "", "guest:"), ("guest", "a:b", "guest:a:b"), ("phone", "+12345678", "guest:a:b")}
