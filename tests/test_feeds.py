"""Outbound feeds: message rows, payloads, ledger logic, batching and delivery."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions import contact as fc
from lodgeflow.functions.times import local_minute_text
from lodgeflow.operators import feeds as fd
from lodgeflow.plans import feeds as pf
from lodgeflow.session import new_run_dir
from lodgeflow.sources import delivery as dl
from tests.oracle import assert_same, duck, sql_text

FORM_SCHEMA = ("email string, first_name string, last_name string, marketing_optin_2 string,"
               " time bigint, visitor_sha1 string")
QUIZ_SCHEMA = ("email string, phone_number string, marketing_consent string, sms_opt_in string,"
               " time bigint, visitor_id string, email_sha256 string")


def test_contactable_pattern(spark):
    df = spark.createDataFrame([("Ann+x@example.com",), ("a@example.com",), (" ann@example.com",),
                                ("ann@example.com\n",), ("",), (" ",), (None,)], "e string")
    got = [r[0] for r in df.select(fc.contactable_email("e")).collect()]
    assert got == [True, False, False, False, False, False, False]


def test_consent_gate_and_time(spark):
    df = spark.createDataFrame([(" YES ", "+12025550100", 1719802800), ("no", "+1abcdefghij", 0),
                                ("maybe", "2025550100", 0), (None, None, 0)], "c string, p string, t bigint")
    rows = df.select(fc.consent_flag("c"), fc.us_phone_gate("p"), local_minute_text("t")).collect()
    assert [tuple(r) for r in rows] == [("1", "+12025550100", "2024-06-30 23:00"), ("0", "+1abcdefghij", "1969-12-31 19:00"),
                                        (None, "", "1969-12-31 19:00"), (None, "", "1969-12-31 19:00")]


def test_local_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = spark.range(1).select(local_minute_text(F.lit(1719802800))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row == "2024-06-30 23:00"


def test_lookback_bounds(spark):
    as_of = 1_000_000
    df = spark.createDataFrame([(as_of - 300,), (as_of - 301,), (as_of,), (as_of - 1,)], "time bigint")
    kept = sorted(r[0] for r in fd.in_lookback(df, as_of, 5).collect())
    assert kept == [as_of - 300, as_of - 1]


def test_message_payload_keeps_nulls_and_unicode(spark):
    # Made-up submissions for the test.
    forms = spark.createDataFrame([
        (" Zoë@Example.com", "Zoë", None, "1", 1719791990, "x"),
        ("ann@example.com", " ANN ", "Lee", " 1", 1719791990, "x"),
        ("ann@example.com", " ANN ", "Lee", " 1", 1719791990, "x"),
    ], FORM_SCHEMA)
    rows = fd.message_feed(forms, 1719792000, 5).collect()
    assert len(rows) == 2
    payload = json.loads(rows[0]["payload"])
    attrs = payload["recipient"]["attributes"]
    assert payload["definitionKey"] == "welcome_v1" and attrs["FirstName"] == "ann"
    assert attrs["OptIN"] == "False" and attrs["SubmissionDate"] == "2024-06-30 19:59"
    forms2 = spark.createDataFrame([("zoe@example.com", "Zoë", None, "1", 1719791990, "x")], FORM_SCHEMA)
    p2 = json.loads(fd.message_feed(forms2, 1719792000, 5).collect()[0]["payload"])
    assert p2["recipient"]["attributes"]["LastName"] is None
    assert p2["recipient"]["attributes"]["FirstName"] == "zoë"
    assert p2["recipient"]["attributes"]["OptIN"] == "True"


def test_wider_window_matches_duckdb(spark, sf001):
    got = pf.message_feed(spark, sf001, lookback_minutes=60 * 24 * 30)
    sql = sql_text("message_feed").replace("1719792000 - 300", f"1719792000 - {60 * 60 * 24 * 30}")
    assert got.count() > 0
    assert_same(got, duck(sf001), sql, "message_feed over 30 days")


def test_delivery_retries_only_failures(spark):
    outbox = f"{new_run_dir(spark, 'test-outbox')}/outbox"
    reqs = spark.createDataFrame([("k1", "p1"), ("k2", "p2"), ("k3", "p3")], "delivery_key string, payload string")
    with pytest.raises(dl.DeliveryError):
        dl.deliver(spark, reqs, outbox, dl.FailingTransport({"k2"}))
    assert sorted(r[0] for r in dl.delivered(spark, outbox).collect()) == ["k1", "k3"]
    dl.deliver(spark, reqs, outbox)
    dl.deliver(spark, reqs, outbox)
    out = dl.read_outbox(spark, outbox)
    assert out.where("status = 'sent'").count() == 3
    assert out.where("status = 'failed'").count() == 1
    assert sorted(r[0] for r in dl.delivered(spark, outbox).collect()) == ["k1", "k2", "k3"]


def test_ledger_examples(spark):
    subs = spark.createDataFrame([("phone", "+12025550100", "a@x.com", t) for t in (90, 100, 110, 120)],
                                 "x_key string, x_value string, other_x_value string, time bigint")
    ledger = spark.createDataFrame([("+12025550100", 100), ("+12025550100", None)], "x_value string, record_time bigint")
    unseen = fd.unseen_by_ledger(subs, ledger)
    assert sorted(r["time"] for r in unseen.collect()) == [110, 120]
    adv = fd.ledger_advance(unseen).collect()
    assert [(r["x_value"], r["record_time"]) for r in adv] == [("+12025550100", 120)]


@pytest.mark.parametrize("n", [0, 50, 101])
def test_batches_of_fifty(spark, n):
    subs = spark.createDataFrame([("phone", f"+1202555{i:04d}", f"a{i}@x.com", 1000 - i) for i in range(n)],
                                 "x_key string, x_value string, other_x_value string, time bigint")
    rows = fd.batch_rows(subs.repartition(3)).collect()
    sizes = {}
    for r in rows:
        sizes[r["batch"]] = sizes.get(r["batch"], 0) + 1
    assert sorted(sizes.values(), reverse=True) == ([50] * (n // 50) + ([n % 50] if n % 50 else []))
    newest = [r for r in rows if r["batch"] == 0 and r["pos"] == 0]
    assert (not rows) or newest[0]["time"] == 1000


def test_subscription_rerun_sends_nothing(spark):
    # Made-up quiz rows: one phone twice, one padded address, one without consent.
    quiz = spark.createDataFrame([
        ("ann@example.com", "+12025550100", "yes", "1", 100, None, None),
        ("ann@example.com", "+12025550100", "yes", "1", 200, None, None),
        ("bob@example.com", "+12025550101", "no", "1", 150, None, None),
        (" cat@example.com", "+12025550102", "yes", "1", 150, None, None),
        ("dan@example.com", "+12025550103", "yes", "true", 150, None, None),
    ], QUIZ_SCHEMA)
    run_dir = new_run_dir(spark, "test-subs")
    ledger_path, outbox = f"{run_dir}/ledger", f"{run_dir}/outbox"
    spark.createDataFrame([("+12025550101", 150)], "x_value string, record_time bigint").write.parquet(ledger_path)
    first = pf.run_subscription_feed(spark, quiz, ledger_path, outbox)
    batches = pf.run_batches(spark, outbox, first).collect()
    assert len(batches) == 1
    body = json.loads(batches[0]["payload"])
    phones = [p["attributes"]["phone_number"] for p in body["data"]["attributes"]["profiles"]["data"]]
    assert phones == ["+12025550100"]
    ledger = {(r[0], r[1]) for r in spark.read.parquet(ledger_path).collect()}
    assert ("+12025550100", 200) in ledger
    second = pf.run_subscription_feed(spark, quiz, ledger_path, outbox)
    assert pf.run_batches(spark, outbox, second).count() == 0


def _one_quiz_row(spark, time):
    # A made-up quiz answer.
    return spark.createDataFrame([("ann@example.com", "+12025550100", "yes", "1", time, None, None)], QUIZ_SCHEMA)


class Recorder:
    """Accepts every request and leaves a file for each in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def send(self, key, payload):
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as out:
            out.write(f"{os.getpid()} {key}")
        return True, None


def test_returning_subscriber_is_sent_again(spark, tmp_path):
    run_dir, calls = new_run_dir(spark, "test-subs-again"), Recorder(str(tmp_path))
    ledger_path, outbox = f"{run_dir}/ledger", f"{run_dir}/outbox"
    spark.createDataFrame([], "x_value string, record_time bigint").write.parquet(ledger_path)
    for time, sent in ((100, 1), (100, 1), (200, 2), (200, 2)):
        pf.run_subscription_feed(spark, _one_quiz_row(spark, time), ledger_path, outbox, transport=calls)
        assert len(list(tmp_path.iterdir())) == sent
    assert sorted(r["record_time"] for r in spark.read.parquet(ledger_path).collect()) == [100, 200]


def test_crash_after_delivery_is_settled_by_the_next_run(spark, tmp_path, monkeypatch):
    run_dir, calls = new_run_dir(spark, "test-subs-crash"), Recorder(str(tmp_path))
    ledger_path, outbox = f"{run_dir}/ledger", f"{run_dir}/outbox"
    spark.createDataFrame([], "x_value string, record_time bigint").write.parquet(ledger_path)
    deliver = dl.deliver

    def crash(*args, **kwargs):
        deliver(*args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as broken, pytest.raises(KeyboardInterrupt):
        broken.setattr(dl, "deliver", crash)
        pf.run_subscription_feed(spark, _one_quiz_row(spark, 100), ledger_path, outbox, transport=calls)
    assert spark.read.parquet(ledger_path).count() == 0
    pf.run_subscription_feed(spark, _one_quiz_row(spark, 100), ledger_path, outbox, transport=calls)
    assert [tuple(r) for r in spark.read.parquet(ledger_path).collect()] == [("+12025550100", 100)]
    assert len(list(tmp_path.iterdir())) == 1


def test_failed_batch_does_not_advance_ledger(spark):
    quiz = spark.createDataFrame([("ann@example.com", "+12025550100", "yes", "1", 100, None, None)], QUIZ_SCHEMA)
    run_dir = new_run_dir(spark, "test-subs-fail")
    ledger_path, outbox = f"{run_dir}/ledger", f"{run_dir}/outbox"
    spark.createDataFrame([], "x_value string, record_time bigint").write.parquet(ledger_path)

    class RejectAll:
        def send(self, key, payload):
            return False, "receiver down"

    with pytest.raises(dl.DeliveryError):
        pf.run_subscription_feed(spark, quiz, ledger_path, outbox, transport=RejectAll())
    assert spark.read.parquet(ledger_path).count() == 0
    run = pf.run_subscription_feed(spark, quiz, ledger_path, outbox)
    assert pf.run_batches(spark, outbox, run).where("status = 'sent'").count() == 1
    assert spark.read.parquet(ledger_path).count() == 1
