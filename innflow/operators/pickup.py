"""Booking pickup: what each day's bookings, changes and cancellations added to or took
from every check-in month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innflow.functions.columns import month_key, utc_date
from innflow.operators.channels import ACCEPTED_VERSIONS_SQL, CANONICAL_STATUS_SQL, canonical_status, intake

BOOKING = ("channel", "reservation_id")
GROUP = ("property_id", "channel", "currency", "checkin_month")
AMOUNTS = {"bookings": "long", "nights": "long", "revenue": "decimal(28,2)"}
VERSION = (*BOOKING, "event_id", "version_ts", "property_id", "currency", "checkin_month", *AMOUNTS)


def _counted(rows: DataFrame) -> DataFrame:
    """Each version with what it counts: nothing once it is cancelled."""
    live = F.coalesce(canonical_status(F.col("status")) != "cancelled", F.lit(True))
    amounts = {"bookings": F.lit(1), "nights": F.datediff("checkout", "checkin"), "revenue": F.col("total")}
    return rows.withColumn("checkin_month", month_key("checkin")).withColumns({
        name: F.when(live, F.coalesce(amounts[name], F.lit(0))).otherwise(0).cast(kind)
        for name, kind in AMOUNTS.items()}).select(*VERSION)


def direct_versions(reservations: DataFrame) -> DataFrame:
    """Stored reservations, each a single version made when it was booked."""
    return _counted(reservations.withColumns({
        "channel": F.lit("direct"), "currency": F.lit(None).cast("string"),
        "event_id": F.lit(None).cast("long"), "version_ts": F.col("created_at")})).distinct()


def channel_versions(webhooks: DataFrame, secrets: DataFrame) -> DataFrame:
    """Every accepted version of the channels' bookings, repeated log lines once."""
    return _counted(intake(webhooks, secrets).where("reject_reason IS NULL")).dropDuplicates(["event_id"])


def pickup(versions: DataFrame) -> DataFrame:
    """Per group and day what its versions changed; each version adds what it counts
    and takes back what the one before it did."""
    in_order = Window.partitionBy(*BOOKING).orderBy("version_ts", "event_id")
    counted = [c for c in VERSION if c in GROUP or c in AMOUNTS]
    current = F.struct(*counted)
    rows = versions.select(utc_date("version_ts").alias("day"), current.alias("added"),
                           F.lag(current).over(in_order).alias("taken"))
    signed = rows.select("day", F.inline(F.array(
        F.struct("added.*", F.lit(1).alias("sign")), F.struct("taken.*", F.lit(-1).alias("sign")))))
    return summed(signed.where("bookings IS NOT NULL"), [*GROUP, "day"])


def summed(signed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sums of signed amounts per group, without groups where nothing is left."""
    totals = signed.groupBy(*by).agg(*[F.sum(F.col(name) * F.col("sign")).cast(kind).alias(name)
                                       for name, kind in AMOUNTS.items()])
    return totals.where(" OR ".join(f"{name} <> 0" for name in AMOUNTS))


def version_changes(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Versions that came (``sign`` 1) or went (-1) since ``stored``, whose own signs add up
    to what is known.  A changed row goes in its old and comes in its new form."""
    both = current.withColumn("sign", F.lit(1)).unionByName(stored.withColumn("sign", -F.col("sign")))
    return both.groupBy(*VERSION).agg(F.sum("sign").cast("int").alias("sign")).where("sign <> 0")


# ------------------------------------------------ reference SQL (DuckDB)

BOOKING_PICKUP_SQL = "WITH a AS (" + ACCEPTED_VERSIONS_SQL + f"""),
v AS (
  SELECT 'direct' AS channel, reservation_id, NULL::BIGINT AS event_id, created_at::TIMESTAMPTZ AS version_ts,
         property_id, NULL::VARCHAR AS currency, checkin, checkout, total, {CANONICAL_STATUS_SQL} AS status
  FROM (SELECT DISTINCT * FROM reservations)
  UNION ALL
  SELECT channel, reservation_id, event_id, version_ts, property_id, currency, checkin, checkout, total,
         {CANONICAL_STATUS_SQL} FROM a),
c AS (
  SELECT *, strftime(checkin, '%Y-%m') AS checkin_month, version_ts::DATE AS day,
         status IS DISTINCT FROM 'cancelled' AS live FROM v),
n AS (
  SELECT channel, reservation_id, property_id, currency, checkin_month, day, live::BIGINT AS bookings,
         CASE WHEN live THEN coalesce(checkout - checkin, 0) ELSE 0 END AS nights,
         CASE WHEN live THEN coalesce(total, 0) ELSE 0 END AS revenue,
         row_number() OVER (PARTITION BY channel, reservation_id
                            ORDER BY version_ts NULLS FIRST, event_id NULLS FIRST) AS i
  FROM c),
x AS (
  SELECT property_id, channel, currency, checkin_month, day, bookings, nights, revenue FROM n
  UNION ALL
  SELECT p.property_id, p.channel, p.currency, p.checkin_month, n.day, -p.bookings, -p.nights, -p.revenue
  FROM n JOIN n p ON n.channel = p.channel AND n.reservation_id = p.reservation_id AND n.i = p.i + 1)
SELECT property_id, channel, currency, checkin_month, day, sum(bookings)::BIGINT AS bookings,
       sum(nights)::BIGINT AS nights, sum(revenue)::DECIMAL(28,2) AS revenue
FROM x GROUP BY ALL HAVING sum(bookings) <> 0 OR sum(nights) <> 0 OR sum(revenue) <> 0
"""
