"""Write the tables anew without the personal data of guests who lapsed."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from innflow.operators import erasure
from innflow.session import run_dir
from innflow.sources.tables import read_table, table_path

LAPSED_BEFORE = "2025-01-01"


def erase_lapsed_guests(spark: SparkSession, root: str, before=LAPSED_BEFORE,
                        out: str | None = None) -> DataFrame:
    """Erase everybody last seen before the date ``before`` and count what was erased.

    The seven tables that hold guests go to the folder ``out``, laid out as ``root`` is;
    ``root`` stays as it is until its owner replaces it.  Who was erased is kept only
    in the executors' cache, which is emptied at the end; a lost part is found again.
    Requests without their email can't be replayed as bookings afterwards.  JSON that was cut
    off can't be read: such rows count as nobody's and keep what they hold.
    """
    out = out or run_dir(spark, "erase_lapsed_guests")
    peopled = {name: erasure.with_people(name, read_table(spark, root, name)) for name in erasure.TABLES}
    held = reduce(DataFrame.unionByName, [erasure.holders(name, df) for name, df in peopled.items()])
    held = held.persist(StorageLevel.DISK_ONLY)
    marked = erasure.due_holders(held, before).persist(StorageLevel.DISK_ONLY)
    try:
        secrets = read_table(spark, root, "channel_secrets")
        for name, df in peopled.items():
            erasure.erase(name, df, marked, secrets).write.parquet(table_path(out, name))
        erasure.erasure_report(marked).write.parquet(f"{out}/erased")
    finally:
        marked.unpersist()
        held.unpersist()
    return spark.read.parquet(f"{out}/erased")
