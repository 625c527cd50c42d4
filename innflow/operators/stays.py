"""Reservation scans and stay-level aggregates (revenue, seasonality, demand).

``stays`` below means reservations after :func:`enrich_stays`.  Every
aggregate takes grouping columns ``by`` (``("property_id",)`` by default);
``by=()`` gives one answer over all properties.  Spark plans each of them as a
map-side partial aggregate plus a final aggregate, so a hot property costs one
partial row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innflow.functions import rules
from innflow.functions.columns import lead_days, month_key, nights

BY = ("property_id",)

RESERVATION_COLUMNS = ("reservation_id", "property_id", "guest_email", "checkin", "checkout",
                       "room_type", "guests", "total", "status", "created_at")


def scan_reservations(reservations: DataFrame, start, end,
                      statuses: Sequence[str] | None = None) -> DataFrame:
    """Reservations with ``start <= checkin <= end`` (both inclusive), any status.

    The date filter is pushed into the Parquet scan.  A null ``extras`` list
    becomes an empty list; lists keep order and repeats.  ``statuses``
    optionally keeps only those stored statuses.
    """
    df = reservations.where(F.col("checkin").between(F.lit(start).cast("date"),
                                                     F.lit(end).cast("date")))
    if statuses:
        df = df.where(F.col("status").isin(*statuses))
    return df.select(*RESERVATION_COLUMNS,
                     F.coalesce("extras", F.array().cast("array<string>")).alias("extras"))


SCAN_RESERVATIONS_SQL = """
SELECT reservation_id, property_id, guest_email, checkin, checkout, room_type, guests, total,
       status, created_at, coalesce(extras, []::VARCHAR[]) AS extras
FROM reservations WHERE checkin BETWEEN DATE '{start}' AND DATE '{end}'
"""


def enrich_stays(reservations: DataFrame) -> DataFrame:
    """Add nights, total per night, check-in month, ISO week, weekday name and lead days."""
    n = nights()
    return reservations.withColumns({
        "nights": n,
        "total_per_night": F.try_divide(F.col("total").cast("double"), n.cast("double")),
        "checkin_month": month_key("checkin"),
        "iso_week": F.weekofyear("checkin"),
        "weekday_name": F.date_format("checkin", "EEEE"),
        "lead_days": lead_days(),
    })


ENRICH_STAYS_SQL = """
SELECT reservation_id, property_id,
       (checkout - checkin)::INTEGER AS nights,
       CASE WHEN checkout - checkin = 0 THEN NULL
            ELSE total::DOUBLE / (checkout - checkin) END AS total_per_night,
       strftime(checkin, '%Y-%m') AS checkin_month,
       weekofyear(checkin)::INTEGER AS iso_week,
       dayname(checkin) AS weekday_name,
       floor(((checkin - DATE '1970-01-01')::BIGINT * 86400000000 - epoch_us(created_at))
             / 86400000000.0)::BIGINT AS lead_days
FROM reservations
"""


def _revenue():
    return F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(28,2)")


def booking_kpis(stays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Reservations, revenue, mean revenue, nights and mean lead days per group."""
    return stays.groupBy(*by).agg(
        F.count(F.lit(1)).alias("reservations"),
        _revenue().alias("revenue"),
        F.avg(F.col("total").cast("double")).alias("mean_revenue"),
        F.coalesce(F.sum("nights"), F.lit(0)).cast("long").alias("nights"),
        F.coalesce(F.avg("lead_days"), F.lit(0.0)).alias("mean_lead_days"),
    )


BOOKING_KPIS_SQL = """
SELECT property_id, count(*) AS reservations,
       coalesce(sum(total), 0)::DECIMAL(28,2) AS revenue,
       avg(total::DOUBLE) AS mean_revenue,
       sum(checkout - checkin)::BIGINT AS nights,
       coalesce(avg(floor(((checkin - DATE '1970-01-01')::BIGINT * 86400000000
                - epoch_us(created_at)) / 86400000000.0)), 0) AS mean_lead_days
FROM reservations GROUP BY property_id
"""


def occupancy_by_room_type(stays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Reservations, revenue and nights per stored room type (not a rate)."""
    return stays.groupBy(*by, "room_type").agg(
        F.count(F.lit(1)).alias("reservations"),
        _revenue().alias("revenue"),
        F.sum("nights").cast("long").alias("nights"),
    )


OCCUPANCY_BY_ROOM_TYPE_SQL = """
SELECT property_id, room_type, count(*) AS reservations,
       coalesce(sum(total), 0)::DECIMAL(28,2) AS revenue,
       sum(checkout - checkin)::BIGINT AS nights
FROM reservations GROUP BY property_id, room_type
"""


def monthly_seasonality(stays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Reservations and revenue per check-in month; a stay counts in its check-in month."""
    return stays.groupBy(*by, "checkin_month").agg(
        F.count(F.lit(1)).alias("reservations"),
        _revenue().alias("revenue"),
    )


MONTHLY_SEASONALITY_SQL = """
SELECT property_id, strftime(checkin, '%Y-%m') AS checkin_month, count(*) AS reservations,
       coalesce(sum(total), 0)::DECIMAL(28,2) AS revenue
FROM reservations GROUP BY ALL
"""


def weekday_trend(stays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Reservations and mean revenue per check-in weekday name."""
    return stays.groupBy(*by, "weekday_name").agg(
        F.count(F.lit(1)).alias("reservations"),
        F.avg(F.col("total").cast("double")).alias("mean_revenue"),
    )


WEEKDAY_TREND_SQL = """
SELECT property_id, dayname(checkin) AS weekday_name, count(*) AS reservations,
       avg(total::DOUBLE) AS mean_revenue
FROM reservations GROUP BY ALL
"""


def most_popular_room_type(occupancy: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """The room type with the most reservations; ties go to the smallest type."""
    best = F.min_by(F.struct("room_type", "reservations"),
                    F.struct((-F.col("reservations")).alias("neg"), F.col("room_type")))
    return (occupancy.groupBy(*by).agg(best.alias("best"))
            .select(*by, "best.room_type", "best.reservations"))


MOST_POPULAR_ROOM_TYPE_SQL = """
SELECT property_id, arg_min(room_type, (-n, room_type)) AS room_type, max(n) AS reservations
FROM (SELECT property_id, room_type, count(*) AS n FROM reservations GROUP BY ALL)
GROUP BY property_id
"""


def extras_revenue_by_month(reservations: DataFrame,
                            prices: dict[str, int] | None = None) -> DataFrame:
    """Per property, check-in month and extra: reservations with it, their share of all
    reservations and their value at list price, null where an extra has none.

    A null entry beside each reservation's extras counts the reservation itself, so
    one scan gives both counts.
    """
    prices = rules.EXTRA_PRICES if prices is None else prices
    chosen = F.array_distinct(F.coalesce("extras", F.array().cast("array<string>")))
    named = F.filter(chosen, lambda e: e.isNotNull())
    month = ["property_id", "checkin_month"]
    counts = (reservations.select("property_id", month_key("checkin").alias("checkin_month"),
                                  F.explode(F.array_append(named, F.lit(None))).alias("extra"))
              .groupBy(*month, "extra").agg(F.count(F.lit(1)).alias("reservations")))
    everyone = F.max(F.when(F.col("extra").isNull(), F.col("reservations"))).over(
        Window.partitionBy(*month))
    price = F.lit(None).cast("decimal(18,2)")
    for extra, value in prices.items():
        price = F.when(F.col("extra") == extra, F.lit(value).cast("decimal(18,2)")).otherwise(price)
    return (counts.withColumn("everyone", everyone).where(F.col("extra").isNotNull())
            .select(*month, "extra", "reservations",
                    (F.lit(100.0) * F.col("reservations") / F.col("everyone")).alias("uptake_pct"),
                    price.alias("list_price"),
                    (price * F.col("reservations")).cast("decimal(28,2)").alias("list_value")))


def daily_demand(stays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Reservations, revenue and guests per check-in day; days without bookings are absent."""
    return stays.groupBy(*by, F.col("checkin").alias("day")).agg(
        F.count(F.lit(1)).alias("reservations"),
        _revenue().alias("revenue"),
        F.coalesce(F.sum("guests"), F.lit(0)).cast("long").alias("guests"),
    )


DAILY_DEMAND_SQL = """
SELECT property_id, checkin AS day, count(*) AS reservations,
       coalesce(sum(total), 0)::DECIMAL(28,2) AS revenue,
       coalesce(sum(guests), 0)::BIGINT AS guests
FROM reservations GROUP BY ALL
"""


def fill_demand_gaps(daily: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Daily demand with zero rows for missing days between each series' first and last day.

    The day spine is generated per series from its bounds (one small
    aggregate), then left-joined to the demand rows on ``by`` plus day.
    """
    spine = (daily.groupBy(*by).agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
             .select(*by, F.explode(F.sequence("lo", "hi")).alias("day")))
    return (spine.join(daily, [*by, "day"], "left")
            .select(*by, "day",
                    F.coalesce("reservations", F.lit(0)).cast("long").alias("reservations"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
                    F.coalesce("guests", F.lit(0)).cast("long").alias("guests")))


DAILY_DEMAND_FILLED_SQL = """
WITH d AS (""" + DAILY_DEMAND_SQL + """),
b AS (SELECT property_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY property_id),
s AS (SELECT property_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM b)
SELECT s.property_id, s.day, coalesce(d.reservations, 0)::BIGINT AS reservations,
       coalesce(d.revenue, 0)::DECIMAL(28,2) AS revenue, coalesce(d.guests, 0)::BIGINT AS guests
FROM s LEFT JOIN d USING (property_id, day)
"""


def series_window(by: Sequence[str] = BY):
    return Window.partitionBy(*by).orderBy("day")

_PRICES_SQL = ", ".join(f"('{extra}', {price})" for extra, price in rules.EXTRA_PRICES.items())

EXTRAS_REVENUE_BY_MONTH_SQL = f"""
WITH p(extra, list_price) AS (VALUES {_PRICES_SQL}),
r AS (SELECT property_id, strftime(checkin, '%Y-%m') AS checkin_month, extras FROM reservations),
t AS (SELECT property_id, checkin_month, count(*) AS everyone FROM r GROUP BY ALL),
e AS (SELECT property_id, checkin_month, unnest(list_distinct(extras)) AS extra FROM r),
n AS (SELECT property_id, checkin_month, extra, count(*) AS reservations FROM e
      WHERE extra IS NOT NULL GROUP BY ALL)
SELECT property_id, checkin_month, extra, reservations,
       100.0::DOUBLE * reservations / everyone AS uptake_pct,
       list_price::DECIMAL(18,2) AS list_price, (list_price * reservations)::DECIMAL(28,2) AS list_value
FROM n JOIN t USING (property_id, checkin_month) LEFT JOIN p USING (extra)
"""
