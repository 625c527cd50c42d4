"""Ready-to-run sales-channel queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.operators import channels, latency, people
from innflow.sources.tables import read_table


def _hooks(spark: SparkSession, root: str):
    return read_table(spark, root, "webhooks"), read_table(spark, root, "channel_secrets")


def verify_webhooks(spark: SparkSession, root: str) -> DataFrame:
    return channels.verify_webhooks(*_hooks(spark, root))


def normalize_booking_webhooks(spark: SparkSession, root: str) -> DataFrame:
    return channels.normalize_booking_webhooks(read_table(spark, root, "webhooks"))


def normalize_hostelworld_webhooks(spark: SparkSession, root: str) -> DataFrame:
    return channels.normalize_hostelworld_webhooks(read_table(spark, root, "webhooks"))


def webhook_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    return channels.webhook_quarantine_report(*_hooks(spark, root))


def channel_ledger(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_ledger(*_hooks(spark, root))


def unify_reservations(spark: SparkSession, root: str) -> DataFrame:
    return channels.unify_reservations(read_table(spark, root, "reservations"),
                                       channel_ledger(spark, root))


def channel_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    unified = channels.unify_reservations(read_table(spark, root, "reservations"),
                                          channel_ledger(spark, root), keep_commission=True)
    return channels.channel_revenue_by_month(unified)


def validate_channel_updates(spark: SparkSession, root: str) -> DataFrame:
    return channels.validate_channel_updates(read_table(spark, root, "channel_updates")).select(
        "update_id", "kind", "reject_reason")


def build_inventory_feed(spark: SparkSession, root: str) -> DataFrame:
    return channels.build_inventory_feed(read_table(spark, root, "channel_updates")).select(
        "update_id", "channel", "payload")


def build_rate_feed(spark: SparkSession, root: str) -> DataFrame:
    return channels.build_rate_feed(read_table(spark, root, "channel_updates")).select(
        "update_id", "channel", "payload")


def channel_stats(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_stats(read_table(spark, root, "channel_calls"))


def sync_job_status(spark: SparkSession, root: str) -> DataFrame:
    return channels.sync_job_status(read_table(spark, root, "sync_job_events"))


def api_error_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    return channels.api_error_rate_daily(read_table(spark, root, "channel_calls"))


def channel_outages(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_outages(read_table(spark, root, "channel_calls"))


def channel_rate_parity(spark: SparkSession, root: str) -> DataFrame:
    """Do the channels sell at the price they were sent?  One row per booked night."""
    accepted = channels.intake(*_hooks(spark, root)).where("reject_reason IS NULL")
    return channels.rate_parity(channels.latest_versions(accepted, "created_at"),
                                read_table(spark, root, "channel_updates"))


def channel_latency_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Since when has a channel's API been slower or faster than it used to be?"""
    return latency.latency_shifts(read_table(spark, root, "channel_calls"))


def link_guest_records(spark: SparkSession, root: str) -> DataFrame:
    """One profile per person from the guest table, direct and channel bookings."""
    accepted = channels.intake(*_hooks(spark, root)).where("reject_reason IS NULL")
    sold = channels.latest_versions(accepted, "guest_phone", "created_at")
    booked = [F.col("guest_email").alias("email"), F.col("guest_name").alias("name"),
              F.col("guest_phone").alias("phone"), F.col("created_at").cast("timestamp").alias("seen_at"),
              F.lit(1).alias("bookings")]
    known = read_table(spark, root, "guests").select(
        "email", "name", "phone", F.col("updated_at").alias("seen_at"), F.lit(0).alias("bookings"))
    return people.guest_persons(known.unionByName(read_table(spark, root, "reservations").select(*booked))
                                .unionByName(sold.select(*booked)))
