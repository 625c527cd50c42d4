"""Keep monthly booking totals current from what changed since the last run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.operators import pickup
from innflow.session import run_dir
from innflow.sources import lake
from innflow.sources.tables import read_table

TOTALS = "totals"       # written last: a run without it doesn't count


def monthly_totals(spark: SparkSession, out: str) -> DataFrame:
    """Bookings, nights and revenue per property, channel, currency and check-in month,
    as the finished runs left them: the newest stored row of each group."""
    stored = lake.read_runs(spark, out, TOTALS, lake.run_numbers(spark, out, TOTALS))
    amounts = F.struct(*pickup.AMOUNTS)
    return (stored.groupBy(*pickup.GROUP).agg(F.max_by(amounts, "run").alias("newest"))
            .select(*pickup.GROUP, "newest.*"))


def _new_versions(spark: SparkSession, root: str, known: DataFrame | None) -> DataFrame:
    """Versions that came or went since the last run.  Webhooks are a log, so known ones
    are left out before their signatures are checked; reservations may change in place."""
    webhooks = read_table(spark, root, "webhooks")
    direct = pickup.direct_versions(read_table(spark, root, "reservations"))
    if known is None:
        direct = direct.withColumn("sign", F.lit(1))
    else:
        webhooks = webhooks.join(known.where("event_id IS NOT NULL").select("event_id"), "event_id", "left_anti")
        direct = pickup.version_changes(direct, known.where("channel = 'direct'"))
    channels = pickup.channel_versions(webhooks, read_table(spark, root, "channel_secrets"))
    return direct.unionByName(channels.withColumn("sign", F.lit(1)))


def booking_pickup_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What each day's new, changed and cancelled bookings added to or took from every
    check-in month.

    Only bookings with new, changed or deleted versions are counted again.  The difference
    to what was stored of them goes to ``out/run=<n>``: ``versions`` and ``changes`` with their
    signs, and ``totals`` with the new totals of the months that changed.  A run without
    news writes nothing, and one that stopped halfway is done again by the next.
    """
    out, work = out or run_dir(spark, "booking_pickup"), run_dir(spark, "booking_pickup_work")
    finished = lake.run_numbers(spark, out, TOTALS)
    known = lake.read_runs(spark, out, "versions", finished).drop("run") if finished else None
    _new_versions(spark, root, known).write.parquet(f"{work}/versions")
    new = spark.read.parquet(f"{work}/versions")
    if not new.isEmpty():
        run = f"{out}/run={max(lake.run_numbers(spark, out), default=0) + 1}"
        new.write.parquet(f"{run}/versions")
        _count_again(new, known).write.parquet(f"{run}/changes")
        changes = spark.read.parquet(f"{run}/changes").withColumns({"sign": F.lit(1), "changed": F.lit(True)})
        if finished:
            before = monthly_totals(spark, out).withColumns({"sign": F.lit(1), "changed": F.lit(False)})
            changes = changes.drop("day").unionByName(before)
        (changes.groupBy(*pickup.GROUP)
         .agg(*[F.sum(name).cast(kind).alias(name) for name, kind in pickup.AMOUNTS.items()],
              F.max("changed").alias("changed"))
         .where("changed").drop("changed").write.parquet(f"{run}/{TOTALS}"))
        finished.append(int(run.rpartition("=")[2]))
    changes = lake.read_runs(spark, out, "changes", finished) if finished else _count_again(new, None)
    return pickup.summed(changes.withColumn("sign", F.lit(1)), [*pickup.GROUP, "day"])


def _count_again(new: DataFrame, known: DataFrame | None) -> DataFrame:
    """How the pickup of the bookings in ``new`` differs from what their known versions gave."""
    if known is None:
        return pickup.pickup(new)
    touched = new.select(*pickup.BOOKING).distinct()
    old = known.join(touched, list(pickup.BOOKING), "left_semi")

    def standing(versions: DataFrame) -> DataFrame:
        return versions.groupBy(*pickup.VERSION).agg(F.sum("sign").alias("sign")).where("sign > 0")

    after = pickup.pickup(standing(old.unionByName(new))).withColumn("sign", F.lit(1))
    before = pickup.pickup(standing(old)).withColumn("sign", F.lit(-1))
    return pickup.summed(after.unionByName(before), [*pickup.GROUP, "day"])
