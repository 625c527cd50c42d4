"""Erasing lapsed guests from every table that holds them."""

from __future__ import annotations

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from innflow.operators import erasure
from innflow.plans import analytics, channels
from innflow.plans.guest_erasure import erase_lapsed_guests
from innflow.sources.tables import read_table
from oracle import assert_same, duck, rows_of_spark, rows_of_sql


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lapsed_guests_leave_every_table(spark, tmp_path, folder):
    root, out = os.path.join(os.environ["TEST_DATA_DIR"], folder), str(tmp_path / "out")
    report = erase_lapsed_guests(spark, root, "2025-03-01", out)
    sql = erasure.LAPSED_GUESTS_SQL.format(before="2025-03-01")
    assert_same(rows_of_spark(report), rows_of_sql(duck(root), sql))
    assert report.where("rows > 0").count() >= 6

    def people(where):
        return {name: {p for r in erasure.with_people(name, read_table(spark, where, name))
                       .select("people", "seen_at").collect() for p in r["people"]} for name in erasure.TABLES}

    before, after = people(root), people(out)
    due = set().union(*before.values()) - set().union(*after.values())
    for row in report.collect():
        assert len(before[row["table_name"]] & due) == row["people"]
        assert before[row["table_name"]] - due == after[row["table_name"]]
    for name in erasure.TABLES:
        old, new = read_table(spark, root, name), read_table(spark, out, name)
        assert new.schema == old.schema
        unread = erasure.with_people(name, old).where(F.size("people") == 0).select(old.columns)   # JSON cut off
        text = "\n".join(r[0] for r in new.select(F.to_json(F.struct("*"))).exceptAll(
            unread.select(F.to_json(F.struct("*")))).collect()).lower()
        assert not [p for p in due if f'"{p}' in text]
        lost = report.where(F.col("table_name") == name).first()["rows"]
        assert new.count() == old.count() - (lost if name == "guests" else 0)
        kept = old.select(F.to_json(F.struct("*")).alias("row")).exceptAll(new.select(F.to_json(F.struct("*"))))
        assert kept.count() <= lost                        # rows of everybody else are as they were

    for name in ("channel_secrets", "rooms"):
        shutil.copy(f"{root}/{name}.parquet", f"{out}/{name}.parquet")
    assert rows(analytics.monthly_seasonality(spark, out)) == rows(analytics.monthly_seasonality(spark, root))
    assert rows(channels.channel_revenue_by_month(spark, out)) == rows(channels.channel_revenue_by_month(spark, root))
    assert rows(channels.verify_webhooks(spark, out)) == rows(channels.verify_webhooks(spark, root))
    again = erase_lapsed_guests(spark, out, "2025-03-01")
    assert {(r["rows"], r["people"]) for r in again.collect()} == {(0, 0)}


def test_people_are_due_by_their_last_known_time(spark):
    """Guests made up for the test: some rows have no time, no people or several people."""
    old, new = "2024-01-01 00:00:00", "2025-03-01 00:00:00"
    rows = [("guests", ["old@x.test"], old), ("guests", ["back@x.test"], old), ("guests", ["never@x.test"], None),
            ("guests", [], old), ("webhooks", ["old@x.test"], None), ("webhooks", ["old@x.test"], None),
            ("webhooks", ["back@x.test", "old@x.test"], old), ("webhooks", ["back@x.test"], new), ("webhooks", [], new)]
    table = (spark.createDataFrame(rows, "table_name string, people array<string>, seen_at string")
             .withColumn("seen_at", F.to_timestamp(F.concat("seen_at", F.lit("+00:00")))))
    held = [erasure.holders(name, table.where(F.col("table_name") == name).drop("table_name"))
            for name in ("guests", "webhooks")]
    due = erasure.due_holders(held[0].unionByName(held[1]), "2025-03-01")
    assert sorted((r["table_name"], r["people"], r["due"], r["rows"]) for r in due.collect()) == [
        ("guests", ["old@x.test"], ["old@x.test"], 1),
        ("webhooks", ["back@x.test", "old@x.test"], ["old@x.test"], 1),
        ("webhooks", ["old@x.test"], ["old@x.test"], 2)]
    plan = due._jdf.queryExecution().optimizedPlan().toString()
    assert "isnull(seen_at" in plan                        # recent rows are left out before the join


def test_only_the_due_person_in_a_list_is_blanked():
    """Guests made up for the test; one list names two, a request keeps its body as text."""
    def booking(email):
        return {"guest": {"firstName": "A", "email": email, "phone": "1"}, "specialRequests": "late", "totalAmount": 9.5}

    got = erasure.blank_person({"bookings": [booking(" Old@x.test"), booking("new@x.test"), None]}, {"old@x.test"})
    assert got["bookings"] == [{"guest": {"firstName": None, "email": None, "phone": None},
                                "specialRequests": None, "totalAmount": 9.5}, booking("new@x.test"), None]
    event = {"body": json.dumps({"cliente_email": "old@x.test", "observacoes": "x", "checkin": "2024-01-01"}), "path": "/"}
    got = erasure.blank_person(event, {"old@x.test"})
    assert json.loads(got["body"]) == {"cliente_email": None, "observacoes": None, "checkin": "2024-01-01"}
    assert got["path"] == "/"
