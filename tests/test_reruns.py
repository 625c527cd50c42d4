"""What jobs do on a second run, with empty input or in another time zone."""

from __future__ import annotations

import json
import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from innflow.operators import booking, channels, stays
from innflow.plans import booking as booking_plans
from innflow.plans import analytics, guest_voice, reporting
from innflow.plans import channels as channel_plans
from innflow.sources.tables import read_table
from innflow.streaming import jobs


@pytest.fixture(scope="module")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_admitted_bookings_cost_what_pricing_says(spark, odd_root):
    admitted = booking_plans.admit_bookings(spark, odd_root).where("admitted")
    prices = booking_plans.price_stays(spark, odd_root)
    both = admitted.alias("a").join(prices.alias("p"), "request_id")
    assert both.count() == admitted.count() > 0
    assert both.where("NOT a.total <=> p.total").count() == 0


@pytest.mark.parametrize("query", [booking_plans.find_conflicts, booking_plans.search_available_rooms,
                                   booking_plans.first_available_room])
def test_request_log_is_read_once(spark, small_root, query):
    plan = query(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("event#") and plan.count("Relation [request_id") == 1


def queue_message(message_id, reservation, day="2024-05-01"):
    data = json.dumps({"reserva_id": reservation, "property_id": "p", "data_criacao": f"{day}T10:00:00Z",
                       "valor_total": "10.00"})
    return message_id, datetime(2024, 5, 1), json.dumps({"tipo": "nova_reserva", "data": data})


@pytest.mark.parametrize("batches", [
    [["m1 r1", "m1 r2", "m2 r1", "m3 r3"]], [["m1 r2"], ["m1 r1"], ["m3 r3", "m2 r1"]]])
def test_queue_messages_count_once_in_any_order(spark, tmp_path, batches):
    source, out = str(tmp_path / "queue"), str(tmp_path / "out")
    for batch in batches:
        rows = [queue_message(*m.split()) for m in batch]
        (spark.createDataFrame(rows, "message_id string, sent_at timestamp, body string").coalesce(1)
         .write.mode("append").parquet(source))
        jobs.count_daily_bookings(spark, source, out, str(tmp_path / "checkpoint"))
    got = jobs.read_daily_bookings(spark, out).collect()
    assert [(r["day"], r["bookings"], float(r["revenue"])) for r in got] == [(date(2024, 5, 1), 2, 20.0)]


@pytest.mark.parametrize("query", [channel_plans.webhook_quarantine_report, channel_plans.api_error_rate_daily,
                                   guest_voice.sentiment_by_property_month])
def test_days_are_utc_in_any_session(spark, small_root, query):
    expected = sorted(map(str, query(spark, small_root).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert sorted(map(str, query(spark, small_root).collect())) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_extras_and_api_errors_by_hand(spark):
    rows = [("p", date(2024, 3, 1), ["kayak", "kayak", None]), ("p", date(2024, 3, 9), None),
            ("p", date(2024, 3, 9), ["massage", "kayak"]), ("p", date(2024, 4, 1), [])]
    got = stays.extras_revenue_by_month(spark.createDataFrame(rows, "property_id string, checkin date, extras array<string>"))
    assert {(r[2], r[3], round(r[4], 2), r[5] and int(r[5]), r[6] and int(r[6])) for r in got.collect()} == {
        ("kayak", 2, 66.67, 15, 30), ("massage", 1, 33.33, None, None)}
    calls = [("p", "c", "o", datetime(2024, 1, 1, h), s, ms) for h, s, ms in
             ((1, 200, 10), (2, 500, 20), (3, None, None), (4, 204, 40))]
    got = channels.api_error_rate_daily(spark.createDataFrame(
        calls, "property_id string, channel string, operation string, ts timestamp, http_status int, latency_ms int"))
    assert [tuple(r)[4:] for r in got.collect()] == [(4, 2, 50.0, 20, 40)]


def test_guest_table_takes_the_last_write(spark):
    guests = spark.createDataFrame([("a@x.test", "Old", "1", datetime(2024, 1, 5)), ("b@x.test", "B", "2", datetime(2024, 1, 1))],
                                   "email string, name string, phone string, updated_at timestamp")
    routed = spark.createDataFrame(
        [("r1", "a@x.test", "Early", "9", datetime(2024, 1, 1)), ("r2", "b@x.test", "New", None, datetime(2024, 1, 2)),
         ("r3", "c@x.test", "Refused", "3", datetime(2024, 1, 2))],
        "request_id string, guest_email string, guest_name string, guest_phone string, received_at timestamp")
    admitted = spark.createDataFrame([("r1", True), ("r2", True), ("r3", False)], "request_id string, admitted boolean")
    got = {r["email"]: (r["name"], r["phone"]) for r in booking.upsert_guests(guests, routed, admitted).collect()}
    assert got == {"a@x.test": ("Old", "1"), "b@x.test": ("New", "")}


def plain_outages(calls):
    """Walk through each connection's calls in order."""
    found, current = [], {}
    for c in sorted(calls, key=lambda c: (c["ts"], c["call_id"])):
        key = c["property_id"], c["channel"]
        ok = c["http_status"] is not None and 200 <= c["http_status"] <= 299
        outage = current.get(key)
        if ok and outage:
            outage[4] = c["ts"]
            del current[key]
        elif not ok:
            if not outage and ((c["http_status"] or 0) >= 500 or c["operation"] == "test_connection"):
                outage = current[key] = [*key, c["call_id"], c["ts"], None, 0, 0]
                found.append(outage)
            if outage:
                outage[5] += 1
                outage[6] += c["operation"] in ("update_inventory", "update_rates")
    return sorted(map(tuple, found), key=lambda o: o[2])


def test_outages_equal_a_walk_through_the_calls(spark, mid_root):
    calls = read_table(spark, mid_root, "channel_calls")
    got = sorted(map(tuple, channel_plans.channel_outages(spark, mid_root).collect()), key=lambda o: o[2])
    assert got == plain_outages(calls.collect()) and len(got) > 10
    down = channels.channel_stats(calls).where("NOT healthy").count()
    assert sum(o[4] is None for o in got) == down


def test_queue_repair_publishes_what_is_missing_once(spark, odd_root, tmp_path):
    repairs = str(tmp_path / "repairs")
    first = {r["reservation_id"]: r["issue"] for r in reporting.bi_queue_repair(spark, odd_root, repairs).collect()}
    stored = {r[0] for r in read_table(spark, odd_root, "reservations").select("reservation_id").collect()}
    sent = set()
    for r in read_table(spark, odd_root, "reservation_events").collect():
        try:
            body = json.loads(r["body"])
            if body.get("tipo") == "nova_reserva":
                sent.add(json.loads(body["data"]).get("reserva_id"))
        except (TypeError, ValueError):
            continue
    sent.discard(None)
    assert {i for i, issue in first.items() if issue == "missing"} == stored - sent
    assert {i for i, issue in first.items() if issue == "unknown"} == sent - stored
    published = spark.read.parquet(repairs).count()
    assert published == len(stored - sent) > 0
    second = reporting.bi_queue_repair(spark, odd_root, repairs)
    assert {r["reservation_id"]: r["issue"] for r in second.collect()} == {
        i: issue for i, issue in first.items() if issue != "missing"}
    assert spark.read.parquet(repairs).count() == published


def test_report_forecast_equals_the_forecast(spark, small_root):
    """A report up to the last check-in uses the same history as the forecast alone."""
    report = reporting.consolidated_report(spark, small_root).select("property_id", F.inline("forecast"))
    alone = analytics.forecast_demand(spark, small_root)
    key = ["property_id", "day", "forecast", "lower", "upper"]
    assert sorted(map(str, report.select(key).collect())) == sorted(map(str, alone.select(key).collect()))
