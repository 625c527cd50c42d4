"""Readers for the operational tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Reads are lazy:
column pruning and filters reach the scan when the plan runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layouts, used where a schema must be given up front (streaming reads).
SCHEMAS = {
    "rooms": "room_id string, property_id string, room_type string, capacity int, "
             "nightly_rate decimal(18,2), amenities array<string>",
    "reservations": "reservation_id string, property_id string, room_id string, "
                    "guest_email string, guest_name string, guest_phone string, "
                    "checkin date, checkout date, room_type string, guests int, "
                    "total decimal(18,2), status string, created_at timestamp, "
                    "extras array<string>, notes string",
    "guests": "email string, name string, phone string, updated_at timestamp",
    "request_log": "request_id string, client string, received_at timestamp, "
                   "property_id string, event string",
    "webhooks": "event_id bigint, channel string, property_id string, "
                "received_at timestamp, signature string, body string",
    "channel_secrets": "channel string, secret string, rotated_at timestamp",
    "channel_responses": "response_id bigint, channel string, property_id string, "
                         "operation string, fetched_at timestamp, date_from date, "
                         "date_to date, body string",
    "channel_updates": "update_id bigint, kind string, property_id string, "
                       "received_at timestamp, room_id string, date date, available int, "
                       "price decimal(18,2), currency string, date_from date, date_to date, "
                       "rates array<struct<date:date,price:decimal(18,2),currency:string>>",
    "channel_calls": "call_id bigint, channel string, property_id string, ts timestamp, "
                     "logged_at timestamp, operation string, http_status int, latency_ms int",
    "sync_job_events": "event_id bigint, job_id string, queue string, ts timestamp, "
                       "status string, progress int, data string, failed_reason string",
    "reviews": "review_id bigint, property_id string, reservation_id string, "
               "source string, created_at timestamp, text string",
    "chat_messages": "session_id string, turn bigint, role string, text string, "
                     "ts timestamp, client_info map<string,string>",
    "reservation_events": "message_id string, sent_at timestamp, body string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder (or file) of Parquet files holding ``name`` rows."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
