"""Visits and the daily funnel against a plain walk through the request log."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from innflow.operators.visits import booking_visits

SCHEMA = ("request_id string, client string, property_id string, received_at timestamp, action string, "
          "outcome string, reason string")
SEARCH, BOOK = "consultar_disponibilidade", "criar_reserva"


def plain_visits(rows, pause_minutes=30):
    visits, open_ = [], {}
    for r in sorted(rows, key=lambda r: (r["client"], r["received_at"], r["request_id"])):
        visit = open_.get(r["client"])
        if visit is None or r["received_at"] - visit[-1]["received_at"] > timedelta(minutes=pause_minutes):
            visit = open_[r["client"]] = []
            visits.append(visit)
        visit.append(r)
    for v in visits:
        tries = [r for r in v if r["action"] == BOOK]
        searches = sum(r["action"] == SEARCH for r in v)
        stage = ("booked" if any(r["outcome"] == "admitted" for r in v) else
                 "refused" if tries else "searched" if searches else "other")
        seconds = next(((b["received_at"] - a["received_at"]).total_seconds()
                        for i, a in enumerate(v) if a["action"] == SEARCH for b in v[i + 1:]
                        if b["outcome"] == "admitted" and b["property_id"] == a["property_id"]), None)
        yield (v[0]["request_id"], v[0]["client"], v[0]["received_at"], v[-1]["received_at"], len(v), searches,
               len(tries), stage, seconds, tries[-1]["reason"] if stage == "refused" else None)


def made_up_log(spark):
    """Made-up callers, some busy over midnight, with pauses around half an hour."""
    rng, rows = random.Random(6), []
    for client in range(25):
        at = datetime(2024, 5, 1, 20)
        for _ in range(rng.choice([1, 5, 150])):
            at += timedelta(minutes=rng.choice([0, 0, 1, 5, 20, 30, 30, 31, 90]), seconds=rng.choice([0, 0, 1]))
            action = rng.choice([SEARCH, BOOK, BOOK, "listar_reservas", "", None])
            outcome = rng.choice(["admitted", "rejected", "rejected"]) if action == BOOK else "answered"
            rows.append((f"r{rng.getrandbits(40)}", f"c{client}", rng.choice("pq"), at, action, outcome,
                         rng.choice(["no_room", "bad_dates"]) if outcome == "rejected" else None))
    return spark.createDataFrame(rows, SCHEMA)


def test_made_up_log(spark):
    log = made_up_log(spark)
    expected = list(plain_visits(log.collect()))
    assert sorted(map(tuple, booking_visits(log).collect())) == sorted(expected)
    assert any(v[2].date() < v[3].date() for v in expected) and sum(v[8] is not None for v in expected) > 10
    assert booking_visits(log.where("false")).count() == 0
    for pause in (5, 95, 2000):                            # 2000 minutes reach over a whole day
        assert (sorted(map(tuple, booking_visits(log, pause).collect()))
                == sorted(plain_visits(log.collect(), pause)))


def test_requests_move_twice_only(spark):
    """Once to their client's day, once as the parts of visits; the log isn't worked out again."""
    plan = booking_visits(made_up_log(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("Scan ExistingRDD") == 1


def test_odd_requests(spark):
    """Made-up rows: no client, no time, no property, and one that comes twice."""
    at = datetime(2024, 5, 1, 23, 50)
    rows = [("a", None, "p", at, SEARCH, "answered", None), ("b", "c", "p", None, SEARCH, "answered", None),
            ("d", "c", "p", None, BOOK, "admitted", None), ("e", "c", None, at, SEARCH, "answered", None),
            ("f", "c", None, at + timedelta(minutes=20), BOOK, "admitted", None),
            ("f", "c", None, at + timedelta(minutes=20), BOOK, "admitted", None)]
    got = {r["visit_id"]: tuple(r)[3:9] for r in booking_visits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"b": (None, 1, 1, 0, "searched", None), "d": (None, 1, 0, 1, "booked", None),
                   "e": (at + timedelta(minutes=20), 3, 1, 2, "booked", 1200.0)}
