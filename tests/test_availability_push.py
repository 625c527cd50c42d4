"""What the channels are sent, run after run, as bookings and prices change."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from innflow.plans.availability_push import availability_push_run, sent_payloads
from innflow.sources.tables import SCHEMAS

ROOMS = [("r2", "p", "Dormitorio ", 4, Decimal("90")), ("r1", "p", "dormitorio", 4, None),
         ("r3", "p", "familiar", 4, Decimal("0")), ("r4", "q", "familiar", 4, Decimal("200"))]
STAYS = [("a", "p", "dormitorio", "2024-05-01", "2024-05-03", "confirmada"),
         ("b", "p", " DORMITORIO", "2024-05-02", "2024-05-04", "checked_in"),
         ("c", "p", "dormitorio", "2024-04-20", "2024-05-03", "Confirmed"),
         ("d", "p", "dormitorio", "2024-05-01", "2024-05-05", "cancelada"),
         ("e", "q", "suite", "2024-05-01", "2024-05-02", "confirmada"),
         ("f", "q", "familiar", "2024-05-03", "2024-05-03", "confirmada")]


@pytest.fixture
def folder(spark, tmp_path):
    count = iter(range(100))

    def write(rooms=ROOMS, stays=STAYS):
        root = str(tmp_path / f"tables-{next(count)}")
        rooms = [(room, prop, kind, size, price, None) for room, prop, kind, size, price in rooms]
        stays = [(i, prop, None, "g@x.test", "G", "", date.fromisoformat(a), date.fromisoformat(b), kind, 1,
                  Decimal("1"), status, datetime(2024, 1, 1), None, None) for i, prop, kind, a, b, status in stays]
        for name, rows in {"rooms": rooms, "reservations": stays, "webhooks": [], "channel_secrets": []}.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
        return root

    return write


def run(spark, root, out):
    rows = availability_push_run(spark, root, "2024-05-01", "2024-05-04", out).collect()
    sent = sent_payloads(spark, out)
    latest = [] if sent is None else sent.collect()
    return {(r["property_id"], r["room_type"], r["night"].day): tuple(r)[3:] for r in rows}, latest


def test_only_changes_are_sent(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    nights, sent = run(spark, folder(), out)
    price = Decimal("90.00")
    assert [nights["p", "dormitorio", d] for d in (1, 2, 3, 4)] == [
        (2, 2, 0, 0, price), (2, 3, 0, 1, price), (2, 1, 1, 0, price), (2, 0, 2, 0, price)]
    assert nights["q", "familiar", 3] == (1, 0, 1, 0, Decimal("200.00")) and len(nights) == 12
    assert len(sent) == 2 * 8 and {r["channel"] for r in sent} == {"booking", "hostelworld"}
    flat = {(r["room_type"], r["night"].day): json.loads(r["payload"]) for r in sent
            if r["channel"] == "booking" and r["property_id"] == "p"}
    assert flat["dormitorio", 3] == {"hotel_id": "p", "room_id": "dormitorio", "date": "2024-05-03", "availability": 1,
                                     "rate": 90.0, "currency": "USD", "close_out": 0}
    assert spark.read.parquet(f"{out}/run=1/quarantine").count() == 4
    assert [r["reservation_id"] for r in spark.read.parquet(f"{out}/run=1/unknown_types").collect()] == ["e"]

    assert run(spark, folder(), out)[1] == sent                      # nothing new, nothing sent

    more = STAYS + [("g", "p", "dormitorio", "2024-05-03", "2024-05-05", "confirmada")]
    _, sent = run(spark, folder(stays=more), out)
    assert sorted({(r["room_type"], r["night"].day) for r in sent if r["run"] == 3}) == [
        ("dormitorio", 3), ("dormitorio", 4)]

    dearer = [*ROOMS[:3], ("r4", "q", "familiar", 4, Decimal("210"))]
    _, sent = run(spark, folder(dearer, more), out)
    assert {(r["property_id"], r["room_type"]) for r in sent if r["run"] == 4} == {("q", "familiar")}
    assert sum(r["run"] == 4 for r in sent) == 8
    assert len(run(spark, folder(dearer, more), out)[1]) == len(sent)


def test_a_run_that_stopped_is_sent_again(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    root = folder()
    # What a run leaves behind if it is lost between its payloads and its last step.
    spark.createDataFrame([("p",)], "property_id string").write.parquet(f"{out}/run=1/outbox")
    _, sent = run(spark, root, out)
    assert len(sent) == 16 and {r["run"] for r in sent} == {2}
