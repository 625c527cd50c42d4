"""Physical plans: filters reach the Parquet scan, interval work uses no
nested-loop join, and Python runs only where arrival order requires it."""

from __future__ import annotations

import os

import pytest

from innflow.plans import analytics, booking, channels, guest_voice, reporting


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_scan_pushes_checkin_range_and_prunes_columns(spark):
    df = analytics.scan_reservations(spark, root())
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(checkin), GreaterThanOrEqual(checkin," in text
    assert "LessThanOrEqual(checkin," in text
    kpis = plan_of(analytics.booking_kpis(spark, root()))
    read_schema = kpis[kpis.index("ReadSchema:"):].split("\n")[0]
    assert "notes" not in read_schema and "guest_phone" not in read_schema


@pytest.mark.parametrize("query", [
    booking.find_conflicts, booking.search_available_rooms, booking.first_available_room,
    booking.admit_bookings, booking.double_bookings, booking.room_night_inventory,
    booking.list_reservations, channels.unify_reservations, guest_voice.chat_context,
])
def test_no_nested_loop_or_cartesian_join(spark, query):
    text = plan_of(query(spark, root()))
    assert "BroadcastNestedLoopJoin" not in text
    assert "CartesianProduct" not in text


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "MapInArrow", "FlatMapGroupsInArrow")


@pytest.mark.parametrize("query", [
    analytics.booking_kpis, analytics.guest_profiles, analytics.recommend_offers,
    analytics.demand_features, analytics.forecast_demand, booking.find_conflicts,
    booking.search_available_rooms, booking.double_bookings, channels.verify_webhooks,
    channels.unify_reservations, channels.sync_job_status, guest_voice.score_sentiment,
    guest_voice.complaint_topics, guest_voice.classify_intents, reporting.management_alerts,
])
def test_no_python_stage(spark, query):
    text = plan_of(query(spark, root()))
    assert not [n for n in PYTHON_NODES if n in text]


def test_admission_is_the_only_python_stage_of_booking(spark):
    text = plan_of(booking.admit_bookings(spark, root()))
    assert text.count("MapInPandas") == 1
    assert "FlatMapGroupsInPandas" not in text and "BatchEvalPython" not in text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_guests_close_to_exact(spark, scale):
    """The sketch covers exactly the (property, month) groups of an exact
    distinct count. Each estimate stays within four standard errors (1%
    each) plus two guests, since hash collisions in the small-count range
    cost whole guests; the total over all groups stays within 1%."""
    from pyspark.sql import functions as F
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    keys = ["property_id", "checkin_month"]
    exact = (analytics.all_stays(spark, root).groupBy(*keys)
             .agg(F.countDistinct("guest_email").alias("exact")))
    est = analytics.approx_distinct_guests_by_month(spark, root)
    rows = est.join(exact, keys, "full_outer").collect()
    assert rows
    for r in rows:
        assert r["distinct_guests"] is not None and r["exact"] is not None
        assert abs(r["distinct_guests"] - r["exact"]) <= 2 + 0.04 * r["exact"]
    total_est = sum(r["distinct_guests"] for r in rows)
    total_exact = sum(r["exact"] for r in rows)
    assert abs(total_est - total_exact) <= 0.01 * total_exact
