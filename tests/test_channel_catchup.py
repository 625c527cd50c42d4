"""Lost and outdated channel bookings; all rows are made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from innflow.operators import catchup
from innflow.plans.channel_catchup import channel_booking_catchup
from innflow.sources.tables import SCHEMAS


def keys(df):
    return {(r["reservation_id"], r["issue"]) for r in df.collect()}


def booking(number, **changes):
    return {"bookingId": number, "guest": {"firstName": "Ana", "lastName": None, "email": "a@x.test"},
            "checkInDate": "2024-05-01", "checkOutDate": "2024-05-03", "totalAmount": 80.5,
            "status": "confirmed"} | changes


def test_which_listing_counts(spark, mid_root):
    """The newest list decides; older lists, broken bodies and entries without an id don't."""
    def response(number, hour, *bookings):
        return number, "hostelworld", "p", "get_bookings", f"2024-04-01 {hour:02}:00:00", None, None, \
            json.dumps({"bookings": bookings})

    rows = [response(1, 9, booking("A"), booking("B"), booking("C"), booking(None)),
            response(2, 12, booking("B", status="cancelled", guest=None), booking("A"), booking("A")),
            response(3, 8, booking("A", status="no_show"), booking("D", totalAmount=80.50)),
            (4, "hostelworld", "p", "get_bookings", "2024-04-02 00:00:00", None, None, '{"bookings":[{"bookingId":"E"'),
            (5, "booking", "p", "get_bookings", "2024-04-02 00:00:00", None, None, None)]
    text = SCHEMAS["channel_responses"].replace("timestamp", "string")
    responses = spark.createDataFrame(rows, text).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    listings = catchup.newest_listings(responses)
    ledger = listings.where("reservation_id <> 'C'").drop("has_guest")
    changed = ledger.selectExpr(*[
        "'confirmed' AS status" if c == "status" else
        "version_ts + make_interval(0, 0, 0, 0, CASE reservation_id WHEN 'B' THEN -1 ELSE 0 END) AS version_ts"
        if c == "version_ts" else "CASE reservation_id WHEN 'D' THEN 1 ELSE total END AS total"
        if c == "total" else "'Ana Known' AS guest_name" if c == "guest_name" else c for c in ledger.columns])
    got = {r["reservation_id"]: r for r in catchup.listing_issues(changed, listings).collect()}
    assert {k: r["issue"] for k, r in got.items()} == {"B": "outdated", "C": "missing"}    # D's list is no newer
    assert (got["B"]["status"], got["B"]["ledger_status"], got["B"]["guest_name"]) == (
        "cancelled", "confirmed", "Ana Known")
    assert (got["C"]["status"], got["C"]["ledger_status"], got["C"]["guest_name"]) == ("confirmed", None, "Ana")


def test_a_later_webhook_replaces_a_listed_version(spark, mid_root, tmp_path):
    out = str(tmp_path / "out")
    channel_booking_catchup(spark, mid_root, out)
    ledger = spark.read.parquet(f"{out}/run=1/ledger")
    listed = ledger.where("event_id IS NULL").limit(1)
    later = listed.selectExpr(*[
        "9L AS event_id" if c == "event_id" else "version_ts + INTERVAL 1 DAY AS version_ts"
        if c == "version_ts" else "'no_show' AS status" if c == "status" else c for c in ledger.columns])
    found = catchup.ledger_versions(later, ledger).where("event_id = 9 AND status = 'no_show'")
    assert found.count() == 1
