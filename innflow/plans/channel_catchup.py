"""Bring the ledger of channel bookings up to date from the channels' own booking lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innflow.operators import catchup, channels
from innflow.session import run_dir
from innflow.sources import lake
from innflow.sources.tables import read_table

ISSUE_COLUMNS = ("channel", "reservation_id", "property_id", "issue", "status", "ledger_status",
                 "checkin", "checkout", "total")


def channel_booking_catchup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bookings that a channel lists but the ledger lacks or has in an older version.

    A run leaves ``out/run=<n>`` with ``issues`` and, written last, the corrected ``ledger``.
    The next run starts from the newest such ledger and adds webhooks that came since; a run
    that stopped before its ledger was written doesn't count.
    """
    out = out or run_dir(spark, "channel_booking_catchup")
    finished = lake.run_numbers(spark, out, "ledger")
    run = f"{out}/run={max(lake.run_numbers(spark, out), default=0) + 1}"
    known = spark.read.parquet(f"{out}/run={finished[-1]}/ledger") if finished else None

    accepted = channels.intake(read_table(spark, root, "webhooks"), read_table(spark, root, "channel_secrets"))
    catchup.ledger_versions(accepted.where("reject_reason IS NULL"), known) \
        .write.parquet(f"{run}/before")
    ledger = spark.read.parquet(f"{run}/before")
    listings = catchup.newest_listings(read_table(spark, root, "channel_responses"))
    catchup.listing_issues(ledger, listings).write.parquet(f"{run}/issues")
    issues = spark.read.parquet(f"{run}/issues")
    catchup.ledger_versions(ledger, issues).write.parquet(f"{run}/ledger")
    return issues.select(*ISSUE_COLUMNS)
