"""Management reports, the daily BI run and the lake jobs.

Jobs that write take their output folder from the session's shared folder
(``spark.checkpoint.dir``) unless one is passed, so every executor can reach
it; each run of a registered query writes to a fresh sub-folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.functions import rules
from innflow.operators import demand, guests, reports, reviews, stays
from innflow.plans import analytics
from innflow.session import run_dir
from innflow.sources import lake
from innflow.sources.tables import read_table


def _kpis_all_properties(spark: SparkSession, root: str, window: DataFrame) -> DataFrame:
    props = reports.properties_of(read_table(spark, root, "rooms"), window)
    return reports.with_zero_kpis(props, stays.booking_kpis(window))


def key_insights(spark: SparkSession, root: str) -> DataFrame:
    s = analytics.all_stays(spark, root)
    value = guests.guest_value(s)
    return reports.key_insights(stays.booking_kpis(s), guests.guest_retention(value),
                                stays.most_popular_room_type(stays.occupancy_by_room_type(s)))


def management_alerts(spark: SparkSession, root: str) -> DataFrame:
    return reports.management_alerts(
        _kpis_all_properties(spark, root, analytics.all_stays(spark, root)))


def alerts_by_property_month(spark: SparkSession, root: str) -> DataFrame:
    """The alert rules applied to each property's check-in months."""
    kpis = stays.booking_kpis(analytics.all_stays(spark, root), by=("property_id", "checkin_month"))
    return (reports.management_alerts(kpis, by=("property_id", "checkin_month"))
            .select("property_id", "checkin_month", "alert_type", "priority"))


def manager_digests(spark: SparkSession, root: str) -> DataFrame:
    s = analytics.all_stays(spark, root)
    kpis = _kpis_all_properties(spark, root, s)
    value = guests.guest_value(s)
    insights = reports.key_insights(kpis, guests.guest_retention(value),
                                    stays.most_popular_room_type(stays.occupancy_by_room_type(s)))
    return reports.manager_digests(insights, reports.management_alerts(kpis), kpis)


def latest_checkin(spark: SparkSession, root: str) -> dt.date:
    """The most recent check-in date, used as the default report day."""
    return read_table(spark, root, "reservations").agg(F.max("checkin")).first()[0]


def _window(spark: SparkSession, root: str, as_of: dt.date, days: int) -> DataFrame:
    res = read_table(spark, root, "reservations")
    return stays.enrich_stays(stays.scan_reservations(res, as_of - dt.timedelta(days=days), as_of))


def consolidated_report(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """One nested document per property for the 31 check-in days up to ``as_of``:
    KPIs, room types, months, weekdays, tiers, retention, top guests, a
    forecast from all days up to then, insights and alerts."""
    as_of = as_of or latest_checkin(spark, root)
    # A dozen sections read the same month of stays: it is stored once by column,
    # so that each section reads only the columns it needs.
    stays_path = run_dir(spark, "report_stays")
    month = _window(spark, root, as_of, rules.REPORT_LOOKBACK_DAYS)
    month.write.parquet(stays_path)
    win = spark.read.schema(month.schema).parquet(stays_path)
    kpis = _kpis_all_properties(spark, root, win)
    value = guests.guest_value(win)
    occ = stays.occupancy_by_room_type(win)
    retention = guests.guest_retention(value)
    insights = reports.key_insights(kpis, retention, stays.most_popular_room_type(occ))
    alerts = reports.management_alerts(kpis)
    history = analytics.all_stays(spark, root).where(F.col("checkin") <= F.lit(as_of))
    forecast = demand.forecast_demand(demand.fit_demand_model(
        demand.demand_features(stays.daily_demand(history))))

    def nest(df, name, *cols):
        return df.groupBy("property_id").agg(
            F.array_sort(F.collect_list(F.struct(*cols))).alias(name))

    parts = [
        nest(occ, "room_types", "room_type", "reservations", "revenue", "nights"),
        nest(stays.monthly_seasonality(win), "months", "checkin_month", "reservations", "revenue"),
        nest(stays.weekday_trend(win), "weekdays", "weekday_name", "reservations", "mean_revenue"),
        nest(guests.guest_tiers(value), "tiers", "tier", "guests"),
        nest(guests.top_guests(value), "top_guests", "rank", "guest_email", "spend"),
        nest(forecast, "forecast", "day", "forecast", "lower", "upper", "confidence"),
        nest(insights, "insights", "line_no", "line"),
        nest(alerts.withColumn("o", F.when(F.col("alert_type") == "receita_baixa", 0)
                               .when(F.col("alert_type") == "baixa_ocupacao", 1).otherwise(2)),
             "alerts", "o", "alert_type", "priority", "message", "action"),
        retention.select("property_id", F.struct("guests", "repeat_guests", "repeat_pct",
                                                 "mean_spend").alias("retention")),
    ]
    doc = kpis.select("property_id", F.struct("reservations", "revenue", "mean_revenue",
                                              "nights", "mean_lead_days").alias("kpis"))
    for part in parts:
        doc = doc.join(part, "property_id", "left")
    start = as_of - dt.timedelta(days=rules.REPORT_LOOKBACK_DAYS)
    return doc.select("property_id", F.lit(start).alias("period_start"),
                      F.lit(as_of).alias("period_end"), *[c for c in doc.columns
                                                          if c != "property_id"])


def confirmation_outbox(spark: SparkSession, root: str, outbox: str | None = None) -> DataFrame:
    """Append confirmations for blocking reservations not yet in the outbox and
    return the rows added by this run (a second run adds none)."""
    outbox = outbox or run_dir(spark, "confirmation_outbox")
    sent = _read_or_none(spark, outbox)
    new = reports.confirmation_messages(read_table(spark, root, "reservations"), sent)
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    new.withColumn("batch", F.lit(run_id)).write.mode("append").parquet(outbox)
    return (spark.read.parquet(outbox).where(F.col("batch") == run_id).drop("batch"))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if lake.is_written(spark, path) else None


def bi_queue_repair(spark: SparkSession, root: str, repairs: str | None = None) -> DataFrame:
    """Compare the BI queue with the stored reservations and publish those missing.

    New messages are appended to ``repairs``, which counts as part of the queue, so
    a second run finds nothing missing and publishes nothing.
    """
    repairs = repairs or run_dir(spark, "bi_queue_repair")
    reservations = read_table(spark, root, "reservations")
    events = read_table(spark, root, "reservation_events").select("message_id", "sent_at", "body")
    earlier = _read_or_none(spark, repairs)
    if earlier is not None:
        events = events.unionByName(earlier)
    found_path = run_dir(spark, "bi_queue_differences")
    reports.queue_differences(reservations, events).write.parquet(found_path)
    found = spark.read.parquet(found_path)
    missing = reservations.join(found.where("issue = 'missing'").select("reservation_id"),
                                "reservation_id", "left_semi")
    (reports.reservation_envelopes(missing)
     .join(missing.select("reservation_id", F.col("created_at").alias("sent_at")), "reservation_id")
     .select(F.concat(F.lit("repair:"), "reservation_id").alias("message_id"), "sent_at", "body")
     .write.mode("append").parquet(repairs))
    return found


# ---------------------------------------------------------------- lake jobs

def land_reservations(spark: SparkSession, root: str, source: str = "reservations",
                      start: str = "2024-01-01", end: str = "2024-12-31",
                      lake_root: str | None = None) -> DataFrame:
    """Land the reservations of a check-in range and read the partition back."""
    lake_root = lake_root or run_dir(spark, "lake") + "/reservations"
    src, lo, hi = lake.validate_landing(source, start, end)
    res = read_table(spark, root, "reservations")
    lake.land_dataset(res.where(F.col("checkin").between(F.lit(lo), F.lit(hi))),
                      src, lo, hi, lake_root)
    return (lake.read_landed(spark, lake_root, src, lo, hi)
            .select("reservation_id", "property_id", "checkin", "total", "source",
                    "start", "end"))


# The landed partition of a valid request: the range's rows, both ends inclusive.
LAND_RESERVATIONS_SQL = """
SELECT reservation_id, property_id, checkin, total, '{source}' AS source,
       DATE '{start}' AS start, DATE '{end}' AS "end"
FROM reservations WHERE checkin BETWEEN DATE '{start}' AND DATE '{end}'
"""


def discover_lake_tables(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Land reservations and marts into a lake folder, then infer and register
    every table found there."""
    lake_root = lake_root or run_dir(spark, "lake")
    land_reservations(spark, root, lake_root=f"{lake_root}/reservations")
    refresh_marts(spark, root, f"{lake_root}")
    return lake.discover_tables(spark, lake_root)


MARTS = ("occupancy", "revenue", "guests")


def build_marts(all_stays: DataFrame) -> dict[str, DataFrame]:
    return {"occupancy": stays.occupancy_by_room_type(all_stays),
            "revenue": stays.monthly_seasonality(all_stays),
            "guests": guests.guest_value(all_stays)}


def refresh_marts(spark: SparkSession, root: str, marts_root: str | None = None) -> DataFrame:
    """Replace the occupancy, revenue and guest marts and report rows per mart
    and property, read back from what was written."""
    marts_root = marts_root or run_dir(spark, "marts")
    lake.write_marts(build_marts(analytics.all_stays(spark, root)), marts_root)
    counts = [spark.read.parquet(f"{marts_root}/{m}").groupBy("property_id")
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(m).alias("mart"), "*")
              for m in MARTS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Rows per mart and property of a full refresh.
REFRESH_MARTS_SQL = f"""
SELECT 'occupancy' AS mart, property_id, count(*) AS rows
FROM ({stays.OCCUPANCY_BY_ROOM_TYPE_SQL}) GROUP BY property_id
UNION ALL
SELECT 'revenue', property_id, count(*) FROM ({stays.MONTHLY_SEASONALITY_SQL}) GROUP BY property_id
UNION ALL
SELECT 'guests', property_id, count(*) FROM ({guests.GUEST_VALUE_SQL}) GROUP BY property_id
"""


def daily_report_rows(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Per property: the 31-day window's KPIs and the alert types that fire."""
    win = _window(spark, root, as_of, rules.REPORT_LOOKBACK_DAYS)
    kpis = _kpis_all_properties(spark, root, win)
    return kpis.select(
        "property_id", F.lit(as_of).alias("run_date"), "reservations", "revenue",
        "mean_revenue", "nights", "mean_lead_days",
        F.transform(reports.alert_structs(), lambda a: a["alert_type"]).alias("alerts"))


def write_report_snapshots(spark: SparkSession, root: str, run_date: dt.date | None = None,
                           snapshot_root: str | None = None) -> DataFrame:
    """Write the report, recommendation and sentiment snapshots of ``run_date``
    and return the number of records written per kind."""
    run_date = run_date or latest_checkin(spark, root)
    snapshot_root = snapshot_root or run_dir(spark, "snapshots")
    kinds = {
        "report": daily_report_rows(spark, root, run_date),
        "recommendations": guests.recommend_offers(analytics.guest_profiles(spark, root)),
        "sentiment": reviews.sentiment_summary(
            reviews.score_sentiment(read_table(spark, root, "reviews"))),
    }
    for kind, df in kinds.items():
        lake.write_snapshot(df, kind, run_date, snapshot_root)
    written = lake.count_snapshot_records(spark, snapshot_root, run_date, list(kinds))
    return written.select("kind", F.lit(run_date).alias("run_date"), "records")


def bi_daily_run(spark: SparkSession, root: str, as_of: dt.date | None = None,
                 out: str | None = None) -> DataFrame:
    """The daily BI run: validate, land the window, compute KPIs and alerts,
    write dated snapshots and refresh the marts; returns the report rows."""
    as_of = as_of or latest_checkin(spark, root)
    start = as_of - dt.timedelta(days=rules.REPORT_LOOKBACK_DAYS)
    src, lo, hi = lake.validate_landing("reservations", start.isoformat(), as_of.isoformat())
    out = out or run_dir(spark, "bi_daily_run")
    res = read_table(spark, root, "reservations")
    lake.land_dataset(res.where(F.col("checkin").between(F.lit(lo), F.lit(hi))),
                      src, lo, hi, f"{out}/lake/reservations")
    write_report_snapshots(spark, root, as_of, f"{out}/snapshots")
    refresh_marts(spark, root, f"{out}/marts")
    return daily_report_rows(spark, root, as_of)


# The report rows of a run on the latest check-in day: the 31-day window's
# KPIs for every property in rooms or the window, and its alerts in rule order.
_ALERT_LIST_SQL = ", ".join(f"CASE WHEN {metric} < {threshold} THEN '{kind}' END"
                            for kind, _, metric, threshold, _ in rules.ALERT_RULES)

BI_DAILY_RUN_SQL = f"""
WITH d AS (SELECT max(checkin) AS as_of FROM reservations),
w AS (SELECT * FROM reservations
      WHERE checkin BETWEEN (SELECT as_of FROM d) - {rules.REPORT_LOOKBACK_DAYS}
                        AND (SELECT as_of FROM d)),
p AS (SELECT property_id FROM rooms UNION SELECT property_id FROM w),
s AS (SELECT property_id, count(*) AS reservations,
             coalesce(sum(total), 0)::DECIMAL(28,2) AS revenue,
             avg(total::DOUBLE) AS mean_revenue,
             sum(checkout - checkin)::BIGINT AS nights,
             avg(floor(((checkin - DATE '1970-01-01')::BIGINT * 86400000000
                 - epoch_us(created_at)) / 86400000000.0)) AS mean_lead_days
      FROM w GROUP BY property_id),
k AS (SELECT p.property_id, coalesce(s.reservations, 0) AS reservations,
             coalesce(s.revenue, 0)::DECIMAL(28,2) AS revenue, s.mean_revenue,
             coalesce(s.nights, 0)::BIGINT AS nights,
             coalesce(s.mean_lead_days, 0) AS mean_lead_days
      FROM p LEFT JOIN s USING (property_id) WHERE p.property_id IS NOT NULL)
SELECT property_id, (SELECT as_of FROM d) AS run_date, reservations, revenue, mean_revenue,
       nights, mean_lead_days,
       list_filter([{_ALERT_LIST_SQL}], lambda a: a IS NOT NULL) AS alerts
FROM k
"""
