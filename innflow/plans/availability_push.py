"""Tell the sales channels what is available, but only what they don't know yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.operators import availability, hidden_demand
from innflow.plans.booking import HISTORY_END, HISTORY_START
from innflow.plans.channels import unify_reservations
from innflow.session import run_dir
from innflow.sources import lake
from innflow.sources.tables import read_table


def sent_payloads(spark: SparkSession, out: str) -> DataFrame | None:
    """Payloads of all finished runs, each with its ``run``; None if there are none."""
    runs = lake.run_numbers(spark, out, "sent")
    return lake.read_runs(spark, out, "outbox", runs) if runs else None


def availability_push_run(spark: SparkSession, root: str, start: str = HISTORY_START,
                          end: str = HISTORY_END, out: str | None = None) -> DataFrame:
    """Availability per property, room type and night of ``[start, end]``; new and changed
    nights are put into the channels' outbox.

    A run leaves a folder ``out/run=<n>`` with

    - ``quarantine``: nights without a price, which aren't offered,
    - ``unknown_types``: bookings of room types that their property doesn't have, and
    - only if something changed, ``outbox``, a payload per channel and changed night, and
      ``sent``, all that the channels know by then.

    ``sent`` is written last: payloads of a run that stopped before it don't count, and
    the next run sends those changes.  What was sent for nights outside the range stays known.
    """
    out, work = out or run_dir(spark, "availability_push"), run_dir(spark, "availability_push_work")
    rooms = read_table(spark, root, "rooms")
    availability.holding_bookings(unify_reservations(spark, root), start, end) \
        .select("channel", "reservation_id", "property_id", "room_type", "checkin", "checkout") \
        .write.parquet(f"{work}/bookings")
    bookings = spark.read.parquet(f"{work}/bookings")
    availability.nightly_availability(rooms, bookings, start, end).write.parquet(f"{work}/nights")
    nights = spark.read.parquet(f"{work}/nights")

    run = f"{out}/run={max(lake.run_numbers(spark, out), default=0) + 1}"
    availability.bookings_of_unknown_types(rooms, bookings).write.parquet(f"{run}/unknown_types")
    availability.without_price(nights).write.parquet(f"{run}/quarantine")

    before = lake.run_numbers(spark, out, "sent")
    known = spark.read.parquet(f"{out}/run={before[-1]}/sent") if before else None
    priced = nights.where("price <> 0").select(*availability.NIGHT, "available", "price")
    changed = availability.changed_nights(priced, known)
    if not changed.isEmpty():
        availability.push_payloads(changed).write.parquet(f"{run}/outbox")
        if known is not None:
            changed = changed.unionByName(known.join(changed, list(availability.NIGHT), "left_anti"))
        changed.write.parquet(f"{run}/sent")
    return nights


def unconstrained_demand(spark: SparkSession, root: str, start: str = HISTORY_START,
                         end: str = HISTORY_END) -> DataFrame:
    """Mean demand per room type, season and weekday as if no night had been full."""
    bookings = availability.holding_bookings(unify_reservations(spark, root), start, end)
    nights = availability.nightly_availability(read_table(spark, root, "rooms"), bookings, start, end)
    return hidden_demand.unconstrained_demand(nights)
