"""What each room type has left on each night, over direct and channel bookings together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innflow.functions import rules
from innflow.operators.channels import UNIFY_RESERVATIONS_SQL, build_inventory_feed

NIGHT = ("property_id", "room_type", "night")
HOLDING = ("confirmed", "checked_in")


def own_room_type(room_type: Column, channel: Column) -> Column:
    """The property's name for a booked room type: lower case and trimmed, with the
    channels' names translated."""
    name = F.lower(F.trim(room_type))
    known = F.create_map(*[F.lit(x) for pair in rules.CHANNEL_ROOM_TYPES.items() for x in pair])
    return F.when(channel == "direct", name).otherwise(F.coalesce(known[name], name))


def holding_bookings(unified: DataFrame, start, end) -> DataFrame:
    """Bookings that take a room on some night of ``[start, end]``, with the property's
    own room type."""
    return (unified.where(F.col("status").isin(*HOLDING) & (F.col("checkin") < F.col("checkout")))
            .where((F.col("checkin") <= F.lit(end).cast("date")) & (F.col("checkout") > F.lit(start).cast("date")))
            .withColumn("room_type", own_room_type(F.col("room_type"), F.col("channel"))))


def room_types(rooms: DataFrame) -> DataFrame:
    """``property_id, room_type, rooms, price``: the price is that of the type's first
    room that has one."""
    priced = F.when(F.col("nightly_rate").isNotNull(), F.struct("room_id", "nightly_rate"))
    return (rooms.groupBy("property_id", F.lower(F.trim("room_type")).alias("room_type"))
            .agg(F.count(F.lit(1)).alias("rooms"), F.min(priced)["nightly_rate"].alias("price")))


def nightly_availability(rooms: DataFrame, bookings: DataFrame, start, end) -> DataFrame:
    """Per property, room type and night of ``[start, end]``: rooms, bookings, what is
    left, how many bookings are too many, and the price.  ``bookings`` are those of
    :func:`holding_bookings`.

    Every booking takes one room of its type, whether or not it names one.  A stay is
    one arrival and one departure, summed per day before the shuffle, so its length
    costs nothing; the running balance over a type's nights is what is booked.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    moves = (bookings
             .select("property_id", "room_type", F.inline(F.array(
                 F.struct(F.greatest("checkin", lo).alias("night"), F.lit(1).alias("change")),
                 F.struct(F.col("checkout").alias("night"), F.lit(-1).alias("change")))))
             .groupBy(*NIGHT).agg(F.sum("change").alias("change")))
    nights = room_types(rooms).withColumn("night", F.explode(F.sequence(lo, hi)))
    so_far = Window.partitionBy("property_id", "room_type").orderBy("night")
    booked = F.coalesce(F.sum("change").over(so_far), F.lit(0))
    none = F.lit(0).cast("long")
    return (nights.join(moves, list(NIGHT), "left").withColumn("booked", booked)
            .select(*NIGHT, "rooms", "booked", F.greatest(none, F.col("rooms") - F.col("booked")).alias("available"),
                    F.greatest(none, F.col("booked") - F.col("rooms")).alias("overbooked"), "price"))


def bookings_of_unknown_types(rooms: DataFrame, bookings: DataFrame) -> DataFrame:
    """Bookings that hold a room of a type which their property doesn't have."""
    return bookings.join(room_types(rooms), ["property_id", "room_type"], "left_anti")


def changed_nights(current: DataFrame, sent: DataFrame | None) -> DataFrame:
    """Rows whose availability or price isn't what the channels were last sent."""
    if sent is None:
        return current
    before = sent.select(*NIGHT, F.struct("available", "price").alias("before"))
    return (current.join(before, list(NIGHT), "left")
            .where(~F.equal_null("before", F.struct("available", "price"))).drop("before"))


def without_price(nights: DataFrame) -> DataFrame:
    """Nights that can't be offered, because their price is null or zero."""
    return nights.where(F.coalesce("price", F.lit(0)) == 0)


def push_payloads(nights: DataFrame) -> DataFrame:
    """One inventory payload per channel for every night with a price, shaped like
    those of single inventory updates, with the room type as what is on sale."""
    updates = nights.select(
        F.struct(*NIGHT).alias("update_id"), F.lit("inventory").alias("kind"), "property_id",
        F.col("room_type").alias("room_id"), F.col("night").alias("date"), "available", "price",
        *[F.lit(None).cast("string").alias(c) for c in ("currency", "date_from", "date_to", "rates")])
    return build_inventory_feed(updates).select("update_id.*", "channel", "payload")


# ------------------------------------------------ reference SQL (DuckDB)

_TYPES = " ".join(f"WHEN '{theirs}' THEN '{ours}'" for theirs, ours in rules.CHANNEL_ROOM_TYPES.items())

# Every night of every stay is counted on its own.
NIGHTLY_AVAILABILITY_SQL = "WITH u AS (" + UNIFY_RESERVATIONS_SQL + f"""),
b AS (SELECT property_id, checkin, checkout,
             CASE WHEN channel = 'direct' THEN lower(trim(room_type))
                  ELSE CASE lower(trim(room_type)) {_TYPES} ELSE lower(trim(room_type)) END END AS room_type
      FROM u WHERE status IN ('confirmed', 'checked_in') AND checkin < checkout),
t AS (SELECT property_id, lower(trim(room_type)) AS room_type, count(*) AS rooms,
             arg_min(nightly_rate, room_id) FILTER (WHERE nightly_rate IS NOT NULL) AS price
      FROM rooms GROUP BY ALL),
n AS (SELECT t.*, d::DATE AS night FROM t, generate_series(DATE '{{start}}', DATE '{{end}}', INTERVAL 1 DAY) s(d)),
k AS (SELECT property_id, room_type, d::DATE AS night, count(*) AS booked
      FROM b, generate_series(greatest(checkin, DATE '{{start}}'), least(checkout - 1, DATE '{{end}}'),
                              INTERVAL 1 DAY) s(d)
      GROUP BY ALL)
SELECT property_id, room_type, night, rooms, coalesce(booked, 0) AS booked,
       greatest(0, rooms - coalesce(booked, 0)) AS available,
       greatest(0, coalesce(booked, 0) - rooms) AS overbooked, price
FROM n LEFT JOIN k USING (property_id, room_type, night)
"""
