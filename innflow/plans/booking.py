"""Ready-to-run booking API queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.operators import booking
from innflow.sources.tables import read_table

# Occupancy history covered by the room-night inventory queries.
HISTORY_START = "2023-01-01"
HISTORY_END = "2025-12-31"


def _routed(spark: SparkSession, root: str) -> DataFrame:
    return booking.route_requests(read_table(spark, root, "request_log"))


def route_requests(spark: SparkSession, root: str) -> DataFrame:
    return _routed(spark, root)


def validate_booking_requests(spark: SparkSession, root: str) -> DataFrame:
    return booking.validate_booking_requests(_routed(spark, root))


def find_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return booking.find_conflicts(_routed(spark, root), read_table(spark, root, "rooms"),
                                  read_table(spark, root, "reservations"))


def search_available_rooms(spark: SparkSession, root: str) -> DataFrame:
    return booking.search_available_rooms(_routed(spark, root), read_table(spark, root, "rooms"),
                                          read_table(spark, root, "reservations"))


def first_available_room(spark: SparkSession, root: str) -> DataFrame:
    return booking.first_available_room(_routed(spark, root), read_table(spark, root, "rooms"),
                                        read_table(spark, root, "reservations"))


def price_stays(spark: SparkSession, root: str) -> DataFrame:
    return booking.price_stays(_routed(spark, root), read_table(spark, root, "rooms"))


def quote_stays(spark: SparkSession, root: str) -> DataFrame:
    return booking.quote_stays(_routed(spark, root))


def admit_bookings(spark: SparkSession, root: str) -> DataFrame:
    return booking.admit_bookings(_routed(spark, root), read_table(spark, root, "rooms"),
                                  read_table(spark, root, "reservations"))


def upsert_guests(spark: SparkSession, root: str) -> DataFrame:
    routed = _routed(spark, root)
    admitted = booking.admit_bookings(routed, read_table(spark, root, "rooms"),
                                      read_table(spark, root, "reservations"))
    return booking.upsert_guests(read_table(spark, root, "guests"), routed, admitted)


def list_reservations(spark: SparkSession, root: str) -> DataFrame:
    return booking.list_reservations(_routed(spark, root), read_table(spark, root, "reservations"))


def cancel_reservations(spark: SparkSession, root: str) -> DataFrame:
    return booking.cancel_reservations(_routed(spark, root),
                                       read_table(spark, root, "reservations"))


def room_night_inventory(spark: SparkSession, root: str, start: str = HISTORY_START,
                         end: str = HISTORY_END) -> DataFrame:
    return booking.room_night_inventory(read_table(spark, root, "rooms"),
                                        read_table(spark, root, "reservations"), start, end)


def monthly_occupancy_rate(spark: SparkSession, root: str) -> DataFrame:
    return booking.monthly_occupancy_rate(room_night_inventory(spark, root))


def revenue_per_available_room(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """From the first to the last stored night unless a range is given."""
    reservations = read_table(spark, root, "reservations")
    if start is None or end is None:
        nights = reservations.agg(F.min("checkin"), F.date_sub(F.max("checkout"), 1)).first()
        start, end = start or nights[0], end or nights[1]
    return booking.revenue_per_available_room(read_table(spark, root, "rooms"), reservations,
                                              start, end)


def double_bookings(spark: SparkSession, root: str) -> DataFrame:
    return booking.double_bookings(read_table(spark, root, "reservations"))
