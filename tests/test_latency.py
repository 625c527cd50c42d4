"""Latency shifts and return curve on small series worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from innflow.operators.guests import return_curve
from innflow.operators.latency import latency_shifts, shifts


def test_finds_planted_shifts(spark):
    """Made-up calls: slower from day 60 on, back to normal from day 120 on."""
    start = datetime(2024, 1, 1, 12)
    calls = [("booking", "update_rates", start + timedelta(days=d), 200 + d % 2 + (60 <= d < 120) * 40)
             for d in range(180)]
    calls += [("booking", "test_connection", start + timedelta(days=d), 90) for d in range(180)]
    calls += [("booking", "update_rates", start, None), ("other", None, start, 5)]
    got = latency_shifts(spark.createDataFrame(calls, "channel string, operation string, ts timestamp, latency_ms int"))
    assert [(r["operation"], r["direction"], r["started_on"]) for r in got.orderBy("detected_on").collect()] == [
        ("update_rates", "slower", date(2024, 3, 1)), ("update_rates", "faster", date(2024, 4, 30))]


def test_short_series_has_no_shift():
    assert not list(shifts(list(range(30)), [1.0] * 30)) and not list(shifts([], []))
    assert [s[1] for s in shifts(list(range(31)), [1.0] * 30 + [99.0])] == ["slower"]


def test_return_curve_counts_who_may_still_return(spark):
    """Made-up stays: two guests return after 10 days, one after 30, one not yet."""
    day = lambda n: date(2024, 1, 1) + timedelta(days=n)
    stays = [("a", 0, 2), ("a", 12, 13), ("b", 0, 5), ("b", 15, 16), ("c", 0, 1), ("c", 31, 33), ("d", 1, 6),
             ("d", 1, 1)]
    rows = [("p", e, day(i), day(o), " Confirmed") for e, i, o in stays] + [("p", "d", day(8), day(9), "cancelada")]
    got = return_curve(spark.createDataFrame(
        rows, "property_id string, guest_email string, checkin date, checkout date, status string"))
    # Waiting until day 31: a from 13, b from 16, d from 6; c's last stay ends after it.
    assert [(r["days"], r["at_risk"], r["returned"], round(r["returned_pct"], 6)) for r in got.orderBy("days").collect()] \
        == [(10, 6, 2, 33.333333), (30, 1, 1, 100.0)]
