"""Ready-to-run BI queries over a folder of tables.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.operators import demand, guests, stays
from innflow.sources.tables import read_table

# Date range of the occupancy history the monthly rate covers.
HISTORY_START = "2023-01-01"
HISTORY_END = "2025-12-31"


def all_stays(spark: SparkSession, root: str) -> DataFrame:
    """Every reservation, enriched with nights, month, weekday and lead days."""
    return stays.enrich_stays(read_table(spark, root, "reservations"))


def scan_reservations(spark: SparkSession, root: str, start: str = HISTORY_START,
                      end: str = HISTORY_END) -> DataFrame:
    return stays.scan_reservations(read_table(spark, root, "reservations"), start, end)


def enrich_stays(spark: SparkSession, root: str) -> DataFrame:
    return all_stays(spark, root).select(
        "reservation_id", "property_id", "nights", "total_per_night", "checkin_month",
        "iso_week", "weekday_name", "lead_days")


def booking_kpis(spark: SparkSession, root: str) -> DataFrame:
    return stays.booking_kpis(all_stays(spark, root))


def occupancy_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    return stays.occupancy_by_room_type(all_stays(spark, root))


def monthly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return stays.monthly_seasonality(all_stays(spark, root))


def weekday_trend(spark: SparkSession, root: str) -> DataFrame:
    return stays.weekday_trend(all_stays(spark, root))


def most_popular_room_type(spark: SparkSession, root: str) -> DataFrame:
    return stays.most_popular_room_type(occupancy_by_room_type(spark, root))


def daily_demand(spark: SparkSession, root: str) -> DataFrame:
    return stays.daily_demand(all_stays(spark, root))


def daily_demand_filled(spark: SparkSession, root: str) -> DataFrame:
    return stays.fill_demand_gaps(daily_demand(spark, root))


def guest_value(spark: SparkSession, root: str) -> DataFrame:
    return guests.guest_value(all_stays(spark, root))


def guest_tiers(spark: SparkSession, root: str) -> DataFrame:
    return guests.guest_tiers(guest_value(spark, root))


def guest_retention(spark: SparkSession, root: str) -> DataFrame:
    return guests.guest_retention(guest_value(spark, root))


def top_guests(spark: SparkSession, root: str) -> DataFrame:
    return guests.top_guests(guest_value(spark, root), k=10)


def guest_profiles(spark: SparkSession, root: str) -> DataFrame:
    return guests.guest_profiles(all_stays(spark, root))


def suggest_activities(spark: SparkSession, root: str) -> DataFrame:
    return guests.suggest_activities(guest_profiles(spark, root))


def recommend_offers(spark: SparkSession, root: str) -> DataFrame:
    return guests.recommend_offers(guest_profiles(spark, root))


def recommend_for_audience(spark: SparkSession, root: str) -> DataFrame:
    return guests.recommend_for_audience(read_table(spark, root, "guests"),
                                         all_stays(spark, root))


def approx_distinct_guests_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct guest emails per property and check-in month.

    HyperLogLog++ sketches with 1% relative standard error: each task keeps
    one fixed-size sketch per group, so memory does not grow with guests.
    """
    return (all_stays(spark, root).groupBy("property_id", "checkin_month")
            .agg(F.approx_count_distinct("guest_email", rsd=0.01)
                 .cast("double").alias("distinct_guests")))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return demand.calendar_features(daily_demand(spark, root)).select(
        "property_id", "day", "weekday", "month", "day_of_year", "high_season", "holiday")


def demand_lags(spark: SparkSession, root: str) -> DataFrame:
    return demand.demand_lags(daily_demand(spark, root)).select(
        "property_id", "day", "reservations", "lag_7", "lag_30")


def demand_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return demand.demand_moving_averages(daily_demand(spark, root)).select(
        "property_id", "day", "ma_7", "ma_30")


def demand_features(spark: SparkSession, root: str) -> DataFrame:
    return demand.demand_features(daily_demand(spark, root))


def fit_demand_model(spark: SparkSession, root: str) -> DataFrame:
    return demand.fit_demand_model(demand_features(spark, root))


def forecast_demand(spark: SparkSession, root: str) -> DataFrame:
    return demand.forecast_demand(fit_demand_model(spark, root))


def score_demand_batch(spark: SparkSession, root: str) -> DataFrame:
    return demand.score_demand_batch(demand_features(spark, root))


def extras_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    return stays.extras_revenue_by_month(read_table(spark, root, "reservations"))


def demand_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far the demand forecast would have been off, had it been made every month."""
    return demand.demand_backtest(daily_demand(spark, root))


def guest_return_curve(spark: SparkSession, root: str) -> DataFrame:
    """How many guests are back after so many days?"""
    return guests.return_curve(read_table(spark, root, "reservations"))
