"""Jobs over recorded API answers, against plain loops over the same tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import duckdb
import pytest

from lodgeflow.plans import answers as jobs
from lodgeflow.plans.guests import guest_email_clean, guest_name_clean
from lodgeflow.session import new_run_dir
from lodgeflow.sources import answers as an

UTC = dt.timezone.utc
LO, HI = dt.datetime(2019, 1, 1, tzinfo=UTC), dt.datetime(2025, 1, 1, tzinfo=UTC)
FIELDS = {"Customers": "CreatedUtc", "Companies": "CreatedUtc", "Reservations": "Created", "AccountingItems": "ConsumedUtc", "Bills": "CreatedUtc"}


def rows_of(folder: str, table: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    found = con.execute(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    names = [c[0] for c in found.description]
    return [dict(zip(names, row)) for row in found.fetchall()]


def utc(value):
    return value.astimezone(UTC) if value is not None and value.tzinfo else value


def moment(text):
    try:
        at = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        return at if at.tzinfo else at.replace(tzinfo=UTC)
    except (AttributeError, ValueError):
        return None


def good(folder: str) -> list[tuple]:
    """(entity, tenant, time field, window, order, records) of every good answer, in order."""
    out = {}
    for r in rows_of(folder, "api_responses"):
        try:
            records = json.loads(r["body"] or "")[r["entity"]] if r["status"] == 200 else None
        except (ValueError, KeyError, TypeError):
            records = None
        if isinstance(records, list):
            order = (utc(r["received_utc"]), r["request_id"], r["attempt"])
            out[order] = (r["entity"], r["internal_property_code"], r["time_field"], (utc(r["window_start"]), utc(r["window_end"])), order, records)
    return [out[k] for k in sorted(out)]


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_current_companies_rates_and_bills(spark, folder):
    best, rates = {}, {}
    for entity, tenant, _, _, order, records in good(folder):
        if entity == "Rates":
            rates[tenant] = {r["Id"]: r for r in records if r.get("Id")}
        elif entity in ("Companies", "Bills"):
            for r in records:
                rank = (moment(r["UpdatedUtc"]) or dt.datetime.min.replace(tzinfo=UTC), order)
                if r.get("Id") and ((entity, tenant, r["Id"]) not in best or rank >= best[entity, tenant, r["Id"]][0]):
                    best[entity, tenant, r["Id"]] = rank, r
    wanted = {k: r for k, (_, r) in best.items()} | {("Rates", t, i): r for t, rs in rates.items() for i, r in rs.items()}

    def stored(text):
        return text.replace("T", " ") if text else None

    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.company_rate_bill_sync(spark, folder).collect()}
    assert got == {k: (r.get("Name"), r.get("IsActive"), stored(r.get("ClosedUtc")), stored(r["UpdatedUtc"])) for k, r in wanted.items()}


def answer(number: int, tenant: str, ids: list[str] | None, status: int = 200) -> tuple:
    body = "gone" if ids is None else json.dumps({"Rates": [{"Id": i, "Name": i, "IsActive": True, "UpdatedUtc": "2024-01-01T00:00:00Z"} for i in ids]})
    return number, 1, "Rates", tenant, None, None, None, dt.datetime(2024, 1, number, tzinfo=UTC), status, body


def test_a_shorter_rates_answer_removes_old_rates_and_a_failed_one_none(spark):
    schema = ("request_id long, attempt int, entity string, internal_property_code string, time_field string, window_start timestamp, "
              "window_end timestamp, received_utc timestamp, status int, body string")
    target = new_run_dir(spark, "test-rates")

    def load(*answers) -> set:
        return {(r["internal_property_code"], r["Id"]) for r in
                jobs.run_company_rate_bill_sync(spark, spark.createDataFrame(list(answers), schema), target).collect()}

    # Answers made up for the test.
    assert load(answer(1, "A", ["x", "y"]), answer(2, "B", ["x"]), answer(3, "C", ["z"])) == {("A", "x"), ("A", "y"), ("B", "x"), ("C", "z")}
    assert load(answer(4, "A", ["y"]), answer(5, "B", None), answer(6, "B", ["q"], status=500), answer(7, "C", [])) == {("A", "y"), ("B", "x")}


def test_gaps_between_answers(spark, folder):
    properties = rows_of(folder, "properties")
    first = min(properties, key=lambda p: (p["subscription"] is None, p["subscription"] or "", p["internal_property_code"]))["internal_property_code"]
    need = {(e, p["internal_property_code"]) for p in properties for e in ("Reservations", "AccountingItems", "Bills", "Rates")}
    need |= {("Customers", first), ("Companies", first)}
    covered, rated = defaultdict(list), set()
    for entity, tenant, field, (start, end), _, _ in good(folder):
        rated |= {tenant} if entity == "Rates" else set()
        if entity != "Rates" and field == FIELDS[entity] and start and end and start < end:
            covered[entity, tenant].append((start, end))
    wanted = set()
    for key in need:
        if key[0] == "Rates":
            wanted |= set() if key[1] in rated else {(*key, None, None)}
            continue
        reach = LO
        for start, end in [*sorted(covered[key]), (HI, HI)]:
            if min(start, HI) > reach:
                wanted.add((*key, reach, min(start, HI)))
            reach = max(reach, end)
    got = [(r[0], r[1], r[2] and r[2].replace(tzinfo=UTC), r[3] and r[3].replace(tzinfo=UTC)) for r in jobs.sync_gaps(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == wanted


def test_records_that_the_api_no_longer_returns(spark, folder):
    answers = good(folder)
    last = {}
    for at, (entity, tenant, _, _, _, records) in enumerate(answers):
        held = defaultdict(list)
        for r in records:
            if r.get("Id"):
                held[r["Id"]].append(moment(r.get("ConsumedUtc" if entity == "AccountingItems" else "CreatedUtc")))
        last.update({(entity, tenant, i): (at, min((m for m in ms if m), default=None)) for i, ms in held.items()})
    wanted = set()
    for (entity, tenant, record), (at, when) in last.items():
        for e, t, field, (start, end), order, _ in answers[at + 1:]:
            due = e == "Rates" or (when and field == FIELDS[e] and start and end and start <= when < end)
            if (e, t) == (entity, tenant) and due:
                wanted.add((entity, tenant, record, answers[at][4][0], order[0]))
                break
    got = {(*r[:3], r[3].replace(tzinfo=UTC), r[4].replace(tzinfo=UTC)) for r in map(tuple, jobs.deleted_records(spark, folder).collect())}
    assert wanted and got == wanted


def most_rows(plan) -> int:
    """The most rows that a step of an executed plan gave."""
    inner = [getattr(plan, name)() for kind, name in (("AdaptiveSparkPlan", "executedPlan"), ("QueryStage", "plan")) if kind in plan.getClass().getSimpleName()]
    rows = plan.metrics().get("numOutputRows")
    below = plan.children()
    return max([rows.get().value() if rows.isDefined() else 0, *map(most_rows, inner), *(most_rows(below.apply(i)) for i in range(below.size()))])


def test_a_window_asked_for_often_does_not_multiply_its_records(spark):
    # Answers made up for the test: one window, asked for 100 times; each answer holds one bill that no other has.
    start, end = dt.datetime(2023, 1, 1, tzinfo=UTC), dt.datetime(2023, 1, 6, tzinfo=UTC)
    rows = [(n, 1, "Bills", "A", "CreatedUtc", start, end, dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(hours=n), 200,
             json.dumps({"Bills": [{"Id": f"b{n}", "CreatedUtc": "2023-01-02T00:00:00Z"}]})) for n in range(100)]
    schema = ("request_id long, attempt int, entity string, internal_property_code string, time_field string, window_start timestamp, "
              "window_end timestamp, received_utc timestamp, status int, body string")
    answers = an.good_answers(spark.createDataFrame(rows, schema), ["Bills"], ["Id", "CreatedUtc", "ConsumedUtc"])
    missing = jobs.missing_records(answers)
    got = {(r["Id"], r["last_seen_utc"].replace(tzinfo=UTC), r["missing_since_utc"].replace(tzinfo=UTC)) for r in missing.collect()}
    assert got == {(f"b{n}", rows[n][7], rows[n + 1][7]) for n in range(99)}
    assert most_rows(missing._jdf.queryExecution().executedPlan()) <= 400


def test_one_profile_for_each_address(spark, folder):
    # The cleaning rules have tests of their own; here each distinct raw value is cleaned by them once.
    guests = {}
    raw = [("guests", r["Id"], r["FirstName"], r["LastName"], r["Email"], r["UpdatedUtc"], utc(r["fetched_utc"])) for r in rows_of(folder, "guests")]
    raw += [("api", r["Id"], r.get("FirstName"), r.get("LastName"), r.get("Email"), r.get("UpdatedUtc"), a[4][0])
            for a in good(folder) if a[0] == "Customers" for r in a[5] if r.get("Id")]
    for r in raw:
        rank = (moment(r[5]) or dt.datetime.min.replace(tzinfo=UTC), r[6])
        if r[1] not in guests or rank > guests[r[1]][0]:
            guests[r[1]] = rank, r
    contacts = [("guests", r[4], r[2], r[3], None, int(moment(r[5]).timestamp()) if moment(r[5]) else None) for _, r in guests.values()]
    contacts += [("forms", r["email"], r["first_name"], r["last_name"], r["marketing_optin_2"], r["time"]) for r in rows_of(folder, "form_submissions")]
    contacts += [("quizzes", r["email"], None, None, r["marketing_consent"], r["time"]) for r in rows_of(folder, "quiz_submissions")]
    run = new_run_dir(spark, "test-contacts")
    values = [(str(i), "", None, c[1], c[2], c[3]) for i, c in enumerate(contacts)]
    spark.createDataFrame(values, "Id string, UpdatedUtc string, fetched_utc timestamp, Email string, FirstName string, LastName string").write.parquet(f"{run}/guests.parquet")
    emails = {int(r["Id"]): r["Email"] for r in guest_email_clean(spark, run).collect() if r["email_valid"]}
    names = {int(r["Id"]): (r["FirstName_clean"], r["LastName_clean"]) for r in guest_name_clean(spark, run).collect()}
    profiles = defaultdict(lambda: {"guests": 0, "forms": 0, "quizzes": 0, "seen": [], "first": [], "last": [], "flag": []})
    for i, email in emails.items():
        kind, _, _, _, consent, at = contacts[i]
        p = profiles[email]
        p[kind] += 1
        p["seen"] += [] if at is None else [at]
        answer_text = (consent or "").strip().lower()
        flag = "1" if answer_text in ("true", "yes", "1") else "0" if answer_text in ("false", "no", "0") else None
        for name, value in (("first", names[i][0]), ("last", names[i][1]), ("flag", flag)):
            if value is not None:
                p[name].append((-at if at is not None else float("inf"), value.encode(), value))
    wanted = {(e, p["guests"], p["forms"], p["quizzes"], *(min(p[n])[2] if p[n] else None for n in ("first", "last", "flag")),
               max(p["seen"], default=None)) for e, p in profiles.items()}
    got = list(map(tuple, jobs.combined_customers(spark, folder).collect()))
    assert len(got) == len(wanted) and set(got) == wanted
