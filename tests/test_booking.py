"""Booking admission, availability and audits against plain-Python models."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from innflow.operators import booking
from innflow.sources.tables import read_table

BLOCKING = {"confirmada", "confirmed"}


def _blocking(status):
    return status is not None and status.strip().lower() in BLOCKING


def _roots():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, "sf0.01"), os.path.join(base, "odd")]


def _inputs(spark, root):
    routed = booking.route_requests(read_table(spark, root, "request_log"))
    rooms = read_table(spark, root, "rooms")
    reservations = read_table(spark, root, "reservations")
    return routed, rooms, reservations


def sequential_admission(creates, rooms, stays):
    """Arrival-order admission, one request at a time, as a reference model.

    ``creates``: dicts with request_id, property_id, room_type, received_at,
    req_in, req_out, reason.  Returns ``{request_id: room_id or None}``.
    """
    by_type = defaultdict(list)
    for r in rooms:
        by_type[(r["property_id"], r["room_type"])].append(r["room_id"])
    stored = defaultdict(list)
    for s in stays:
        if _blocking(s["status"]) and s["room_id"] is not None:
            stored[(s["property_id"], s["room_id"])].append((s["checkin"], s["checkout"]))
    admitted = defaultdict(list)
    out = {}
    valid = [c for c in creates if c["reason"] is None]
    for c in sorted(valid, key=lambda c: (c["received_at"], c["request_id"])):
        lo, hi = c["req_in"], c["req_out"]
        out[c["request_id"]] = None
        for room in sorted(by_type.get((c["property_id"], c["room_type"]), [])):
            key = (c["property_id"], room)
            if any(a < hi and b > lo for a, b in stored[key]):
                continue
            if any(a < hi and b > lo for a, b in admitted[key]):
                continue
            admitted[key].append((lo, hi))
            out[c["request_id"]] = room
            break
    return out


def _model_rows(spark, root):
    routed, rooms, reservations = _inputs(spark, root)
    creates = (routed.where("route = 'create'")
               .withColumn("reason", booking.reject_reason("required"))
               .withColumns({"req_in": booking.strict_date("checkin"),
                             "req_out": booking.strict_date("checkout")})
               .select("request_id", "property_id", "room_type", "received_at", "req_in",
                       "req_out", "reason").collect())
    return ([c.asDict() for c in creates], [r.asDict() for r in rooms.collect()],
            [s.asDict() for s in reservations.collect()])


@pytest.mark.parametrize("root", _roots(), ids=["sf0.01", "odd"])
def test_admission_equals_sequential_model(spark, root):
    creates, rooms, stays = _model_rows(spark, root)
    expected = sequential_admission(creates, rooms, stays)
    got = {r["request_id"]: r for r in booking.admit_bookings(*_inputs(spark, root)).collect()}
    assert len(got) == len(creates)
    for c in creates:
        row = got[c["request_id"]]
        room = expected.get(c["request_id"])
        assert row["admitted"] == (room is not None), c
        assert row["room_id"] == room, c
        if room is None:
            assert row["reason"] == (c["reason"] or "no_room")
            assert row["total"] is None
        else:
            assert row["reason"] is None


def test_admission_independent_of_batching_and_partitions(spark):
    root = _roots()[0]
    base = sorted(booking.admit_bookings(*_inputs(spark, root)).collect())
    old = {k: spark.conf.get(k) for k in ("spark.sql.execution.arrow.maxRecordsPerBatch",
                                          "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = sorted(booking.admit_bookings(*_inputs(spark, root)).collect())
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert again == base


def test_admitted_stays_never_overlap(spark):
    root = _roots()[0]
    routed, rooms, reservations = _inputs(spark, root)
    admitted = booking.admit_bookings(routed, rooms, reservations).where("admitted")
    spans = (admitted.join(routed, "request_id")
             .select("property_id", "room_id", booking.strict_date("checkin").alias("a"),
                     booking.strict_date("checkout").alias("b")).collect())
    stored = defaultdict(list)
    for s in reservations.collect():
        if _blocking(s["status"]) and s["room_id"]:
            stored[(s["property_id"], s["room_id"])].append((s["checkin"], s["checkout"]))
    per_room = defaultdict(list)
    for s in spans:
        per_room[(s["property_id"], s["room_id"])].append((s["a"], s["b"]))
    for key, items in per_room.items():
        items.sort()
        for (a1, b1), (a2, b2) in zip(items, items[1:]):
            assert b1 <= a2, key
        for ci, co in stored[key]:
            assert all(not (ci < b and co > a) for a, b in items)


def test_allocate_rooms_chain(spark):
    """A overlaps B and B overlaps C: B loses to A, which leaves C free."""
    d = dt.date(2024, 5, 1).toordinal() - dt.date(1970, 1, 1).toordinal()
    t = dt.datetime(2024, 4, 1)
    rows = [("p", "dorm", "A", t, "r1", d, d + 3),
            ("p", "dorm", "B", t + dt.timedelta(minutes=1), "r1", d + 2, d + 5),
            ("p", "dorm", "C", t + dt.timedelta(minutes=2), "r1", d + 4, d + 6),
            # a second room for the second group: D and E share it back to back
            ("p", "twin", "D", t, "r9", d, d + 2),
            ("p", "twin", "E", t, "r9", d + 2, d + 4)]
    pairs = spark.createDataFrame(rows, "property_id string, room_type string, request_id string, "
                                        "received_at timestamp, room_id string, lo int, hi int")
    got = dict(booking.allocate_rooms(pairs).collect())
    assert got == {"A": "r1", "C": "r1", "D": "r9", "E": "r9"}


def test_allocate_rooms_takes_smallest_free_room(spark):
    t = dt.datetime(2024, 4, 1)
    rows = [("p", "dorm", "A", t, "r2", 10, 12), ("p", "dorm", "A", t, "r1", 10, 12),
            ("p", "dorm", "B", t, "r1", 11, 13), ("p", "dorm", "B", t, "r2", 11, 13),
            ("p", "dorm", "C", t, "r1", 11, 12)]
    pairs = spark.createDataFrame(rows, "property_id string, room_type string, request_id string, "
                                        "received_at timestamp, room_id string, lo int, hi int")
    got = dict(booking.allocate_rooms(pairs).collect())
    assert got == {"A": "r1", "B": "r2"}


def test_double_bookings_equals_pairwise_scan(spark):
    root = _roots()[1]
    res = read_table(spark, root, "reservations")
    stays = [s.asDict() for s in res.collect()
             if _blocking(s["status"]) and s["room_id"] and s["checkout"] > s["checkin"]]
    per_room = defaultdict(list)
    for s in stays:
        per_room[(s["property_id"], s["room_id"])].append(s)
    expected = {}
    for a in stays:
        clash = [b for b in per_room[(a["property_id"], a["room_id"])]
                 if b["reservation_id"] != a["reservation_id"]
                 and a["checkin"] < b["checkout"] and b["checkin"] < a["checkout"]]
        if clash:
            expected[a["reservation_id"]] = (len(clash), min(b["checkin"] for b in clash))
    got = {r["reservation_id"]: (r["clashes"], r["first_clash"])
           for r in booking.double_bookings(res).collect()}
    assert got == expected


def brute_force_clashes(stays):
    out = {}
    for a in stays:
        clash = [b for b in stays if b[0] != a[0] and (b[1], b[2]) == (a[1], a[2])
                 and a[3] < b[4] and b[3] < a[4]]
        if clash:
            out[a[0]] = (len(clash), min(b[3] for b in clash))
    return out


@pytest.mark.parametrize("seed,block_days", [(1, 1), (2, 3), (3, 28), (4, 2)])
def test_double_bookings_dense_room_any_block_size(spark, seed, block_days):
    import random
    rnd = random.Random(seed)
    base = dt.date(2024, 1, 1)
    stays = []
    for i in range(120):
        room = rnd.choice(["dorm", "dorm", "dorm", "r2", "r3"])
        start = base + dt.timedelta(days=rnd.randint(0, 40))
        stays.append((f"s{i}", "p", room, start, start + dt.timedelta(days=rnd.randint(1, 6))))
    # back-to-back and identical stays, and rows that never block
    stays += [("t1", "p", "r9", base, base + dt.timedelta(days=2)),
              ("t2", "p", "r9", base + dt.timedelta(days=2), base + dt.timedelta(days=3)),
              ("t3", "p", "r8", base, base + dt.timedelta(days=2)),
              ("t4", "p", "r8", base, base + dt.timedelta(days=2))]
    rows = [(i, p, r, a, b, " Confirmada ") for i, p, r, a, b in stays]
    rows += [("x1", "p", "dorm", base, base + dt.timedelta(days=90), "cancelada"),
             ("x2", "p", None, base, base + dt.timedelta(days=90), "confirmada"),
             ("x3", "p", "dorm", base + dt.timedelta(days=5), base, "confirmada")]
    df = spark.createDataFrame(rows, "reservation_id string, property_id string, room_id string, "
                                     "checkin date, checkout date, status string")
    got = {r["reservation_id"]: (r["clashes"], r["first_clash"])
           for r in booking.double_bookings(df, block_days=block_days).collect()}
    assert got == brute_force_clashes(stays)


@pytest.mark.parametrize("seed,block_days", [(5, 28), (6, 1), (7, 3)])
def test_taken_pairs_equals_brute_force(spark, seed, block_days):
    import random
    rnd = random.Random(seed)
    base = dt.date(2024, 3, 1)
    def day(n):
        return base + dt.timedelta(days=n)
    rooms = ["dorm", "r2", "r3"]
    stays = []
    for _ in range(150):
        a = rnd.randint(0, 60)
        stays.append(("p", rnd.choice(rooms), day(a), day(a + rnd.randint(1, 5))))
    # a zero-night and two reversed stays still block when they straddle a request
    stays += [("p", "r2", day(10), day(10)), ("p", "r3", day(20), day(15)),
              ("p", "dorm", day(70), day(64))]
    cands = []
    for i in range(200):
        a = rnd.randint(-5, 75)
        cands.append((f"q{i}", "p", rnd.choice(rooms), day(a), day(a + rnd.randint(1, 8))))
    st = spark.createDataFrame(stays, "property_id string, room_id string, checkin date, "
                                      "checkout date")
    cd = spark.createDataFrame(cands, "request_id string, property_id string, room_id string, "
                                      "req_in date, req_out date")
    got = {tuple(r) for r in booking.taken_pairs(cd, st, block_days).collect()}
    expected = {(q, r) for q, p, r, qi, qo in cands
                for sp, sr, si, so in stays if (sp, sr) == (p, r) and si < qo and so > qi}
    assert got == expected


def test_revenue_per_available_room_by_hand(spark):
    d = dt.date
    rooms = spark.createDataFrame(
        [("p", "1", "dorm"), ("p", "2", "dorm"), ("p", "2", "dorm"), ("q", "9", "suite")],
        "property_id string, room_id string, room_type string")
    stays = spark.createDataFrame([
        # three nights across a month end: 2 in January, 1 in February
        ("p", "1", d(2024, 1, 30), d(2024, 2, 2), 300, "confirmada"),
        # starts before the range: only its night inside counts, at the stay's rate
        ("p", "2", d(2023, 12, 31), d(2024, 1, 2), 100, " Confirmed "),
        # null total: a sold night without revenue
        ("p", "2", d(2024, 2, 10), d(2024, 2, 11), None, "confirmada"),
        # not blocking, reversed, unlisted room: none count
        ("p", "1", d(2024, 1, 5), d(2024, 1, 6), 999, "cancelada"),
        ("p", "1", d(2024, 1, 9), d(2024, 1, 7), 999, "confirmada"),
        ("p", "7", d(2024, 1, 5), d(2024, 1, 6), 999, "confirmada"),
    ], "property_id string, room_id string, checkin date, checkout date, total int, status string")
    got = {(r["property_id"], r["month"]): tuple(r)[2:]
           for r in booking.revenue_per_available_room(
               rooms, stays, "2024-01-01", "2024-02-10").collect()}
    # p has two distinct rooms; the range holds 31 January and 10 February days
    assert got[("p", "2024-01")] == (62, 3, 250.0, 250.0 / 3, 250.0 / 62, 3 / 62)
    assert got[("p", "2024-02")] == (20, 2, 100.0, 50.0, 5.0, 0.1)
    assert got[("q", "2024-01")] == (31, 0, 0.0, None, 0.0, 0.0)
    assert len(got) == 4
