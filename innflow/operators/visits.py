"""Visits: what callers of the booking API did in one go, and how far they got."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innflow.functions.columns import MICROS_PER_DAY, utc_date

PAUSE_MINUTES = 30


def _with_start(df: DataFrame, name: str, keys: list[str], at: str, ended: str,
                pause_minutes: int) -> DataFrame:
    """Add the ``at`` of the row that began each row's visit: one that comes too long after
    the end of all rows before it, or is the first."""
    in_order = Window.partitionBy(*keys).orderBy(at)
    last_end = F.max(ended).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros(F.col(f"{at}.received_at")) - F.unix_micros(last_end)
    begins = F.coalesce(pause > pause_minutes * 60_000_000, F.lit(True))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return (df.withColumn("begins", F.when(begins, F.col(at)))
            .withColumn(name, F.last("begins", ignorenulls=True).over(so_far)).drop("begins"))


def _within_day(started: str, ended: Column, pause_minutes: int) -> Column:
    """True if the pauses before and after reach to midnight, so no other day can belong to it."""
    pause = pause_minutes * 60_000_000
    since_midnight = F.pmod(F.unix_micros(F.col(started)), F.lit(MICROS_PER_DAY))
    to_midnight = MICROS_PER_DAY - F.pmod(F.unix_micros(ended), F.lit(MICROS_PER_DAY))
    return (since_midnight > pause) & (to_midnight > pause)


def booking_visits(requests: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per visit, from requests with their outcome.

    ``requests`` has ``request_id, client, property_id, received_at, action, outcome, reason``;
    those without a client are left out.  Visits are first cut within each day of a client, so
    that a caller with very many requests is spread over tasks.  The parts that come close to
    midnight then go through the same rule once more, which joins visits that last over it;
    all others are whole visits and stay spread.
    """
    search, attempt, admitted = F.col("search"), F.col("attempt"), F.col("admitted")
    rows = requests.where(F.col("client").isNotNull()).select(
        "client", "property_id", "reason", F.struct("received_at", "request_id").alias("at"),
        utc_date("received_at").alias("day"), (F.col("action") == "consultar_disponibilidade").alias("search"),
        (F.col("action") == "criar_reserva").alias("attempt"), (F.col("outcome") == "admitted").alias("admitted"))
    rows = _with_start(rows, "part", ["client", "day"], "at", "at.received_at", pause_minutes)

    # Per property, because a search leads to a booking of the same property only.
    leg = ["client", "day", "part", "property_id"]
    searched = F.min(F.when(search, F.col("at"))).over(Window.partitionBy(*leg))
    legs = rows.withColumn("searched", searched).groupBy(*leg).agg(
        F.max("at.received_at").alias("last"), F.count(F.lit(1)).alias("requests"),
        F.count_if(search).alias("searches"), F.count_if(attempt).alias("attempts"),
        F.any_value("searched").alias("searched"), F.min(F.when(admitted, F.col("at"))).alias("booked"),
        F.min(F.when(admitted & (F.col("at") > F.col("searched")), F.col("at"))).alias("booked_after"),
        F.max(F.when(attempt, F.struct("at", "reason"))).alias("tried"))

    # A whole visit is known by its start; parts that may go on over midnight share a null.
    ended = F.max("last").over(Window.partitionBy("client", "day", "part"))
    whole = F.when(_within_day("part.received_at", ended, pause_minutes), F.col("part.received_at"))
    legs = _with_start(legs.withColumn("whole", whole), "visit", ["client", "whole"], "part", "last", pause_minutes)
    # A search may lead to a booking in a later part of the same visit.
    same = Window.partitionBy("client", "whole", "visit", "property_id")
    first = F.min("searched").over(same)
    legs = (legs.withColumn("searched", first)
            .withColumn("booked_after", F.min(F.least("booked_after", F.when(
                F.col("booked") > F.col("searched"), F.col("booked")))).over(same)))
    way = F.min(F.when(F.col("booked_after").isNotNull(), F.struct("searched", "booked_after")))
    stage = (F.when(F.col("booked"), "booked").when(F.col("attempts") > 0, "refused")
             .when(F.col("searches") > 0, "searched").otherwise("other"))
    seconds = (F.unix_micros("way.booked_after.received_at") - F.unix_micros("way.searched.received_at")) / 1e6
    return (legs.groupBy("client", "whole", "visit").agg(
        F.max("last").alias("ended_at"),
        *[F.sum(c).cast("long").alias(c) for c in ("requests", "searches", "attempts")],
        F.max(F.col("booked").isNotNull()).alias("booked"), F.max("tried").alias("tried"), way.alias("way"))
        .select(F.col("visit.request_id").alias("visit_id"), "client",
                F.col("visit.received_at").alias("started_at"), "ended_at", "requests", "searches", "attempts",
                stage.alias("stage"), seconds.alias("seconds_to_book"),
                F.when(stage == "refused", F.col("tried.reason")).alias("last_reason")))
