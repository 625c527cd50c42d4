"""Streaming jobs: rows arrive in several files and micro-batches, the job is
stopped and restarted from its checkpoint, and the result must equal the batch
answer over the whole table."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from innflow.operators import channels
from innflow.sources.tables import read_table
from innflow.streaming import jobs


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def arrive(df, time_col, folder, parts=3):
    """Write ``df`` to ``folder`` as ``parts`` successive files split by time,
    each file written whole before the next; yields after each arrival."""
    cuts = df.select(F.percentile_approx(F.unix_micros(time_col),
                                         [i / parts for i in range(1, parts)])).first()[0]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        micros = F.unix_micros(time_col)
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > lo)
        if hi is not None:
            cond = cond & (micros <= hi)
        if lo is None:
            cond = cond | F.col(time_col).isNull()
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)
        yield


def rows(df, key):
    return sorted((tuple(r) for r in df.select(*key, *[c for c in df.columns if c not in key])
                   .collect()), key=repr)


def test_channel_health_equals_batch_after_restarts(spark, work):
    calls = read_table(spark, odd_root(), "channel_calls")
    src, out, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    for _ in arrive(calls, "ts", src):
        jobs.watch_channel_health(spark, src, out, ckpt, max_files=1)
    got = jobs.read_channel_health(spark, out)
    expected = channels.channel_stats(calls)
    key = ["property_id", "channel"]
    assert rows(got.select(*expected.columns), key) == rows(expected, key)


def test_sync_job_totals_equal_batch_after_restarts(spark, work):
    events = read_table(spark, odd_root(), "sync_job_events")
    src, out, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    for _ in arrive(events, "ts", src):
        jobs.watch_sync_jobs(spark, src, out, ckpt, max_files=1)
    got = jobs.read_queue_totals(spark, out)
    expected = channels.queue_totals(channels.job_states(events))
    key = ["queue", "status"]
    assert rows(got, key) == rows(expected, key)


def test_daily_bookings_count_each_reservation_once(spark, work):
    events = read_table(spark, odd_root(), "reservation_events")
    src, out, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    for _ in arrive(events, "sent_at", src):
        jobs.count_daily_bookings(spark, src, out, ckpt, max_files=1)
    got = jobs.read_daily_bookings(spark, out)
    decoded = jobs.counted_once(jobs.decode_reservation_events(events))
    expected = jobs.daily_bookings(decoded)
    key = ["property_id", "day"]
    assert rows(got.select(*expected.columns), key) == rows(expected, key)


def test_chat_state_equals_batch_context(spark, work):
    msgs = read_table(spark, odd_root(), "chat_messages")
    src, out, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    for _ in arrive(msgs, "ts", src):
        jobs.track_chat_sessions(spark, src, out, ckpt, max_files=1)
    got = {r["session_id"]: r for r in jobs.read_chat_sessions(spark, out).collect()}
    model = {}
    for r in msgs.dropDuplicates(["session_id", "turn"]).collect():
        model.setdefault(r["session_id"], []).append(r)
    assert set(got) == set(model)
    for sid, items in model.items():
        items.sort(key=lambda m: m["turn"])
        row = got[sid]
        assert row["messages"] == len(items)
        assert row["last_activity"] == max(m["ts"] for m in items)
        assert [(m["turn"], m["role"], m["text"], m["ts"]) for m in row["context"]] == \
            [(m["turn"], m["role"], m["text"], m["ts"]) for m in items[-10:]]


def test_webhook_ingest_equals_batch_ledger(spark, work):
    root = odd_root()
    hooks = read_table(spark, root, "webhooks")
    secrets = read_table(spark, root, "channel_secrets")
    src, out, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    for _ in arrive(hooks, "received_at", src):
        jobs.ingest_webhooks(spark, src, secrets, out, ckpt, max_files=1)
    got = jobs.read_ledger(spark, out)
    expected = channels.channel_ledger(hooks, secrets)
    key = ["channel", "reservation_id"]
    assert rows(got.select(*expected.columns), key) == rows(expected, key)


def test_chat_state_with_repeated_turns_and_missing_texts():
    """Chat turns made up for the test, in two chunks of one batch and one of the next."""
    import json
    from types import SimpleNamespace

    import pandas as pd

    from innflow.streaming.chat_state import make_state_function
    state = SimpleNamespace(exists=False, get=None)
    state.update = lambda value: vars(state).update(exists=True, get=value)
    advance = make_state_function(2)

    def chunk(*messages):
        return pd.DataFrame([("s", *m) for m in messages], columns=["session_id", "turn", "role", "text", "ts_us"])

    def result(*chunks):
        row = next(advance(("s",), iter(chunks), state)).iloc[0]
        return row["messages"], row["last_activity_us"], [tuple(m.values()) for m in json.loads(row["context"])]

    assert result(chunk((3, "user", "c", 30), (1, "user", None, 50), (3, "user", "again", 90)),
                  chunk((1, "user", "again", 90), (2, "assistant", "", 20))) \
        == (3, 50, [(2, "assistant", "", 20), (3, "user", "c", 30)])
    assert result(chunk((2, "assistant", "again", 99))) == (3, 50, [(2, "assistant", "", 20), (3, "user", "c", 30)])
    assert result(chunk((9, "user", None, 40))) == (4, 50, [(3, "user", "c", 30), (9, "user", None, 40)])
    assert state.get[2] == "[[1, 3], [9, 9]]"


def test_seen_turn_ranges_match_a_set():
    import numpy as np

    from innflow.streaming.chat_state import unseen, with_turns
    for seed in range(50):
        rnd = np.random.default_rng(seed)
        ranges, seen = np.empty((0, 2), np.int64), set()
        for _ in range(12):
            turns = np.unique(rnd.integers(0, 60, rnd.integers(0, 9)))
            rnd.shuffle(turns)
            new = turns[unseen(ranges, turns)]
            assert set(new.tolist()) == set(turns.tolist()) - seen
            ranges = with_turns(ranges, new)
            seen |= set(new.tolist())
        merged = []
        for t in sorted(seen):
            if merged and merged[-1][1] == t - 1:
                merged[-1][1] = t
            else:
                merged.append([t, t])
        assert ranges.tolist() == merged


def test_compaction_keeps_the_newest_version_however_late_it_came(spark):
    from innflow.streaming import runner
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    write = runner.write_batch(out)
    for batch_id, rows_in in enumerate([[("a", 5), ("b", 1)], [("a", 3)], [("b", 2), ("a", 4)]]):
        write(spark.createDataFrame(rows_in, "k string, version long"), batch_id)
        runner.compact(spark, out, ["k"], ["version"])
    got = runner.latest_per_key(spark, out, ["k"], ["version"]).collect()
    assert sorted(map(tuple, got)) == [("a", 5), ("b", 2)]


def test_compaction_keeps_latest_rows_and_skips_unfinished_snapshots(spark):
    import glob
    from innflow.streaming import runner
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    ddl = "k string, v long"
    write = runner.write_batch(out)
    write(spark.createDataFrame([("a", 1), ("b", 1)], ddl), 0)
    write(spark.createDataFrame([("a", 2)], ddl), 1)
    runner.compact(spark, out, ["k"])
    assert glob.glob(f"{out}/_compacted/through=1/_SUCCESS")
    write(spark.createDataFrame([("b", 3), ("c", 3)], ddl), 2)
    # a snapshot whose write was cut short (no success marker) must be ignored
    spark.createDataFrame([("a", 99)], ddl).withColumn("batch_id", F.lit(2)) \
        .write.parquet(f"{out}/_compacted/through=2")
    for marker in glob.glob(f"{out}/_compacted/through=2/_SUCCESS"):
        os.remove(marker)
    expected = {("a", 2), ("b", 3), ("c", 3)}
    assert {tuple(r) for r in runner.latest_per_key(spark, out, ["k"]).collect()} == expected
    runner.compact(spark, out, ["k"])
    assert {tuple(r) for r in runner.latest_per_key(spark, out, ["k"]).collect()} == expected
    assert {tuple(r) for r in spark.read.parquet(f"{out}/_compacted/through=2")
            .select("k", "v").collect()} == expected
