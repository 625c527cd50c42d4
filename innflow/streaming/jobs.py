"""Structured Streaming jobs over landing folders of Parquet files.

Each job is restartable: progress and operator state live in its checkpoint
folder, and outputs are written idempotently per micro-batch.  No job drops
rows for lateness; where state would grow without bound the growth is one
small row per key (reservation, client window, session, job, channel).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from innflow.functions import rules
from innflow.functions.columns import variant_text, with_evaluated_once
from innflow.operators import channels, reports
from innflow.sources.tables import stream_table
from innflow.streaming import chat_state
from innflow.streaming.runner import (compact, latest_per_key, run_until_caught_up, stream_path,
                                      write_batch)


# Files that one micro-batch takes unless told otherwise, so a backlog comes in parts.
FILES_PER_BATCH = 1_000


def _source(spark: SparkSession, path: str, name: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, stream_path(spark, path), name, max_files or FILES_PER_BATCH)


# ------------------------------------------------------------ webhooks

VERSION_KEYS = ("channel", "reservation_id")
VERSION_ORDER = ("version_ts", "event_id")


def ingest_webhooks(spark: SparkSession, source: str, secrets: DataFrame, out: str,
                    checkpoint: str, max_files: int | None = None) -> None:
    """Verify, normalise and file every delivery: accepted versions (deduplicated
    within the batch) go to ``out/versions``, rejects with their reason to
    ``out/quarantine``, both per micro-batch.  Older versions are then folded away."""
    checked = channels.intake(_source(spark, source, "webhooks", max_files), secrets)
    versions_out, quarantine_out = f"{out}/versions", f"{out}/quarantine"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            accepted = df.where(F.col("reject_reason").isNull())
            per_key = (accepted.groupBy(*VERSION_KEYS)
                       .agg(F.max_by(F.struct(*[c for c in channels.LEDGER_COLUMNS
                                                if c not in VERSION_KEYS], "version_ts"),
                                     F.struct(*VERSION_ORDER)).alias("v"))
                       .select(*VERSION_KEYS, "v.*"))
            per_key.write.mode("overwrite").parquet(f"{versions_out}/batch_id={batch_id}")
            (df.where(F.col("reject_reason").isNotNull())
             .select("event_id", "channel", "property_id", "received_at", "reject_reason", "body")
             .write.mode("overwrite").parquet(f"{quarantine_out}/batch_id={batch_id}"))
        finally:
            df.unpersist()

    run_until_caught_up(checked, on_batch, checkpoint, output_mode="append")
    compact(spark, versions_out, VERSION_KEYS, VERSION_ORDER)


def read_ledger(spark: SparkSession, out: str) -> DataFrame:
    """The newest accepted version of every channel reservation written so far."""
    return (latest_per_key(spark, f"{out}/versions", VERSION_KEYS, VERSION_ORDER)
            .select(*channels.LEDGER_COLUMNS))


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/quarantine")


# ---------------------------------------------------------- chat state

CHAT_KEYS = ("session_id",)


def track_chat_sessions(spark: SparkSession, source: str, out: str, checkpoint: str,
                        keep: int = rules.CHAT_CONTEXT, max_files: int | None = None) -> None:
    """Keep per-session state (count, last activity, last ``keep`` messages)."""
    msgs = _source(spark, source, "chat_messages", max_files).select(
        "session_id", "turn", "role", "text", F.unix_micros("ts").alias("ts_us"))
    states = msgs.groupBy("session_id").applyInPandasWithState(
        chat_state.make_state_function(keep), chat_state.OUTPUT_SCHEMA,
        chat_state.STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    run_until_caught_up(states, write_batch(out), checkpoint)
    compact(spark, out, CHAT_KEYS)


CONTEXT_SCHEMA = "array<struct<turn:bigint,role:string,text:string,ts_us:bigint>>"


def read_chat_sessions(spark: SparkSession, out: str) -> DataFrame:
    latest = latest_per_key(spark, out, CHAT_KEYS)
    ctx = F.from_json("context", CONTEXT_SCHEMA)
    return latest.select(
        "session_id", "messages", F.timestamp_micros("last_activity_us").alias("last_activity"),
        F.transform(ctx, lambda m: F.struct(m["turn"].alias("turn"), m["role"].alias("role"),
                                            m["text"].alias("text"),
                                            F.timestamp_micros(m["ts_us"]).alias("ts")))
        .alias("context"))


# ------------------------------------------------------------- BI queue

def decode_reservation_events(events: DataFrame) -> DataFrame:
    """``nova_reserva`` messages whose ``data`` string parses, with the fields
    the daily counts need; other messages are dropped."""
    parsed = with_evaluated_once(events.select("message_id", "sent_at", "body"), "_v",
                                 F.try_parse_json("body"))
    body = F.col("_v")
    data = F.try_parse_json(variant_text(body, "$.data"))
    decoded = with_evaluated_once(parsed, "d", data).select(
        "message_id", "sent_at", F.try_variant_get(body, "$.tipo", "string").alias("tipo"), "d")
    d = F.col("d")
    return (decoded.where((F.col("tipo") == "nova_reserva") & d.isNotNull())
            .select("message_id", "sent_at",
                    F.coalesce(F.try_variant_get(d, "$.reserva_id", "string"),
                               F.concat(F.lit("message:"), F.col("message_id")))
                    .alias("booking_key"),
                    F.try_variant_get(d, "$.property_id", "string").alias("property_id"),
                    F.to_date(F.try_variant_get(d, "$.data_criacao", "timestamp")).alias("day"),
                    F.try_variant_get(d, "$.valor_total", "decimal(18,2)").alias("value")))


def daily_bookings(decoded: DataFrame) -> DataFrame:
    """Bookings and revenue per property and booking day."""
    return decoded.groupBy("property_id", "day").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))


MESSAGE_KEYS = ("message_id", "booking_key")


def counted_once(decoded: DataFrame) -> DataFrame:
    """One row per message, then one per reservation.  Where they disagree the
    smallest value wins, so the order of arrival doesn't matter."""
    rest = ("property_id", "day", "value")
    messages = (decoded.groupBy("message_id").agg(F.min(F.struct("booking_key", *rest)).alias("m"))
                .select("message_id", "m.*"))
    return (messages.groupBy("booking_key").agg(F.min(F.struct("message_id", *rest)).alias("b"))
            .select("booking_key", "b.*"))


def count_daily_bookings(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files: int | None = None) -> None:
    """Consume the BI queue: decode the messages and file them per micro-batch, then
    fold redeliveries, so :func:`read_daily_bookings` counts each message once."""
    decoded = decode_reservation_events(_source(spark, source, "reservation_events", max_files))
    run_until_caught_up(decoded.drop("sent_at"), write_batch(out), checkpoint, "append")
    compact(spark, out, MESSAGE_KEYS)


def read_daily_bookings(spark: SparkSession, out: str) -> DataFrame:
    return daily_bookings(counted_once(latest_per_key(spark, out, MESSAGE_KEYS)))


# ---------------------------------------------------------- rate limits

def rate_limit_counts(requests: DataFrame, limit: int = rules.RATE_LIMIT,
                      window: str = rules.RATE_WINDOW) -> DataFrame:
    """Requests per client and epoch-aligned window, kept when over ``limit``.

    Every window stays open, so requests arriving arbitrarily late still count.
    """
    return (requests.groupBy(F.window("received_at", window).alias("w"), "client")
            .agg(F.count(F.lit(1)).alias("requests"))
            .where(F.col("requests") > limit)
            .select("client", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "requests",
                    (F.col("requests") - limit).alias("excess")))


RATE_KEYS = ("client", "window_start")


def watch_rate_limits(spark: SparkSession, source: str, out: str, checkpoint: str,
                      limit: int = rules.RATE_LIMIT, max_files: int | None = None) -> None:
    """Report clients over the request limit; nothing is blocked."""
    reqs = _source(spark, source, "request_log", max_files)
    run_until_caught_up(rate_limit_counts(reqs, limit), write_batch(out), checkpoint)
    compact(spark, out, RATE_KEYS)


def read_rate_limit_breaches(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, RATE_KEYS)


# ------------------------------------------------------- channel health

HEALTH_KEYS = ("property_id", "channel")


def watch_channel_health(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files: int | None = None) -> None:
    """Channel call statistics and health, one state row per property and channel."""
    calls = _source(spark, source, "channel_calls", max_files)
    run_until_caught_up(channels.channel_stats(calls), write_batch(out), checkpoint)
    compact(spark, out, HEALTH_KEYS)


def read_channel_health(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, HEALTH_KEYS)


# ------------------------------------------------------------ sync jobs

JOB_KEYS = ("job_id",)


def watch_sync_jobs(spark: SparkSession, source: str, out: str, checkpoint: str,
                    max_files: int | None = None) -> None:
    """Current queue and state of each job from its event log, one state row per job."""
    events = _source(spark, source, "sync_job_events", max_files)
    latest = (events.groupBy("job_id")
              .agg(F.max_by(F.struct("queue", "status"), F.struct("ts", "event_id")).alias("l"))
              .select("job_id", "l.queue", "l.status"))
    run_until_caught_up(latest, write_batch(out), checkpoint)
    compact(spark, out, JOB_KEYS)


def read_queue_totals(spark: SparkSession, out: str) -> DataFrame:
    return channels.queue_totals(latest_per_key(spark, out, JOB_KEYS))


# ---------------------------------------------------------- publishing

def publish_events(spark: SparkSession, source: str, queue: str, checkpoint: str,
                   max_files: int | None = None) -> None:
    """Append one ``nova_reserva`` envelope per reservation to the queue table.

    The file sink commits each batch once through its log, so a restart never
    publishes a reservation twice.
    """
    envelopes = reports.reservation_envelopes(_source(spark, source, "reservations", max_files))
    query = (envelopes.writeStream.format("parquet").option("path", queue)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()



# ------------------------------------------------ reference SQL (DuckDB)

RATE_LIMIT_BREACHES_SQL = f"""
WITH b AS (
  SELECT client, to_timestamp(floor(epoch(received_at) / 900) * 900) AS window_start
  FROM request_log)
SELECT client, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) AS requests, count(*) - {rules.RATE_LIMIT} AS excess
FROM b GROUP BY ALL HAVING count(*) > {rules.RATE_LIMIT}
"""

DAILY_BOOKINGS_SQL = """
WITH m AS (SELECT DISTINCT message_id, body FROM reservation_events WHERE json_valid(body)),
t AS (SELECT message_id, json_extract_string(body::JSON, '$.tipo') AS tipo,
             json_extract_string(body::JSON, '$.data') AS ds FROM m),
d AS (SELECT message_id, ds::JSON AS dj FROM t WHERE tipo = 'nova_reserva' AND json_valid(ds)),
v AS (
  SELECT message_id, coalesce(json_extract_string(dj, '$.reserva_id'), 'message:' || message_id)
           AS booking_key,
         json_extract_string(dj, '$.property_id') AS property_id,
         TRY_CAST(json_extract_string(dj, '$.data_criacao') AS TIMESTAMPTZ)::DATE AS day,
         TRY_CAST(json_extract_string(dj, '$.valor_total') AS DECIMAL(18,2)) AS value
  FROM d),
o AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY booking_key,
        property_id NULLS FIRST, day NULLS FIRST, value NULLS FIRST) = 1),
k AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY booking_key ORDER BY message_id) = 1)
SELECT property_id, day, count(*) AS bookings, coalesce(sum(value), 0)::DECIMAL(28,2) AS revenue
FROM k GROUP BY ALL
"""
