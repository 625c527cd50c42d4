"""Ready-to-run streaming queries: each reads a table as a stream until it is
caught up, in a fresh folder under the session's shared folder, and returns
the job's current result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innflow.session import run_dir
from innflow.sources.tables import read_table, table_path
from innflow.streaming import jobs


def channel_webhook_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "channel_webhook_ingest")
    jobs.ingest_webhooks(spark, table_path(root, "webhooks"),
                         read_table(spark, root, "channel_secrets"), f"{base}/out", f"{base}/ckpt")
    return jobs.read_ledger(spark, f"{base}/out")


def chat_session_state(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "chat_session_state")
    jobs.track_chat_sessions(spark, table_path(root, "chat_messages"), f"{base}/out",
                             f"{base}/ckpt")
    return jobs.read_chat_sessions(spark, f"{base}/out")


def bi_event_daily_bookings(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "bi_event_daily_bookings")
    jobs.count_daily_bookings(spark, table_path(root, "reservation_events"), f"{base}/out",
                              f"{base}/ckpt")
    return jobs.read_daily_bookings(spark, f"{base}/out")


def stream_rate_limit_breaches(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream_rate_limit_breaches")
    jobs.watch_rate_limits(spark, table_path(root, "request_log"), f"{base}/out", f"{base}/ckpt")
    return jobs.read_rate_limit_breaches(spark, f"{base}/out")


def stream_channel_health(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream_channel_health")
    jobs.watch_channel_health(spark, table_path(root, "channel_calls"), f"{base}/out",
                              f"{base}/ckpt")
    return jobs.read_channel_health(spark, f"{base}/out")


def stream_sync_job_status(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream_sync_job_status")
    jobs.watch_sync_jobs(spark, table_path(root, "sync_job_events"), f"{base}/out",
                         f"{base}/ckpt")
    return jobs.read_queue_totals(spark, f"{base}/out")


def publish_reservation_events(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "publish_reservation_events")
    jobs.publish_events(spark, table_path(root, "reservations"), f"{base}/queue", f"{base}/ckpt")
    return spark.read.parquet(f"{base}/queue")
