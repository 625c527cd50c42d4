"""Bookings that a sales channel lists but whose webhook got lost or is out of date.

The ledger of channel bookings is built from webhooks.  The channels' saved booking
lists show what it misses; a listed booking then counts as a version of its own, as
old as the list, so a later webhook replaces it like any other.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.operators import channels

BOOKING = ("channel", "reservation_id")
COMPARED = ("status", "checkin", "checkout", "total")
GUEST = ("guest_name", "guest_email")


def ledger_versions(accepted: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The ledger with each version's time, from accepted webhooks and a ledger kept earlier."""
    columns = [*channels.LEDGER_COLUMNS, "version_ts"]
    versions = accepted.select(*columns)
    if known is not None:
        versions = versions.unionByName(known.select(*columns))
    return channels.latest_versions(versions, "version_ts")


def newest_listings(responses: DataFrame) -> DataFrame:
    """Each listed booking as the newest response has it, in the ledger's columns."""
    listed = (channels.listed_bookings(responses).where("parsed AND reservation_id IS NOT NULL")
              .withColumns({"version_ts": F.col("fetched_at"), "event_id": F.col("response_id")}))
    return (channels.latest_versions(listed, "version_ts", "has_guest")
            .withColumn("event_id", F.lit(None).cast("long")))


def listing_issues(ledger: DataFrame, listings: DataFrame) -> DataFrame:
    """Listed bookings that the ledger lacks (``missing``) or has in an older, different
    version (``outdated``), as rows for the ledger with ``issue`` and ``ledger_status``.

    A list entry without a guest leaves the guest that the ledger knows.
    """
    known = ledger.select(*BOOKING, F.struct(*[c for c in ledger.columns if c not in BOOKING]).alias("known"))
    differs = reduce(or_, [~F.col(c).eqNullSafe(F.col(f"known.{c}")) for c in COMPARED])
    issue = (F.when(F.col("known").isNull(), "missing")
             .when((F.col("version_ts") > F.col("known.version_ts")) & differs, "outdated"))
    guest = {c: F.when(F.col("has_guest"), F.col(c)).otherwise(F.coalesce(f"known.{c}", c)) for c in GUEST}
    return (listings.join(known, list(BOOKING), "left")
            .withColumns({"issue": issue, "ledger_status": F.col("known.status"), **guest})
            .where("issue IS NOT NULL").drop("known", "has_guest"))


CHANNEL_CATCHUP_SQL = channels.ACCEPTED_SQL + f""",
r AS (
  SELECT *, row_number() OVER (PARTITION BY channel, reservation_id
                               ORDER BY version_ts DESC NULLS LAST, event_id DESC) AS rn
  FROM n WHERE reservation_id IS NOT NULL),
lists AS (
  SELECT channel AS listed_by, property_id, fetched_at, response_id,
         json_object('booking', unnest(CASE WHEN json_valid(body)
                                       THEN json_extract(body, '$.bookings[*]') END)) AS j
  FROM channel_responses),
b AS (SELECT listed_by, property_id, fetched_at, response_id, {channels.HOSTELWORLD_FIELDS_SQL} FROM lists),
l AS (
  SELECT *, row_number() OVER (PARTITION BY listed_by, reservation_id
                               ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM b WHERE reservation_id IS NOT NULL)
SELECT l.listed_by AS channel, l.reservation_id, l.property_id,
       CASE WHEN r.reservation_id IS NULL THEN 'missing' ELSE 'outdated' END AS issue,
       l.status, r.status AS ledger_status, l.checkin, l.checkout, l.total
FROM l LEFT JOIN r ON r.channel = l.listed_by AND r.reservation_id = l.reservation_id AND r.rn = 1
WHERE l.rn = 1 AND (r.reservation_id IS NULL OR l.fetched_at > r.version_ts AND (
  l.status IS DISTINCT FROM r.status OR l.checkin IS DISTINCT FROM r.checkin
  OR l.checkout IS DISTINCT FROM r.checkout OR l.total IS DISTINCT FROM r.total))
"""
