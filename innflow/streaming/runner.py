"""Plumbing shared by the streaming jobs.

Stateful results are written per micro-batch into ``<out>/batch_id=<n>`` and
each batch folder is overwritten as a whole, so a batch replayed after a
failure replaces its own output instead of adding to it.  Readers take the
row of the latest batch per key, or the one greatest by the columns ``newest``
where rows may arrive out of order.

After a run catches up, :func:`compact` folds the latest row per key into a
snapshot ``<out>/_compacted/through=<n>``; readers then read the newest
committed snapshot and only the batch folders after it (pruned by the
``batch_id`` partition column), so a read costs the number of keys plus the
recent updates, not the whole history.  Nothing is deleted: older snapshots
and batches stay until their owner removes them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BatchFn = Callable[[DataFrame, int], None]


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: folders as they are, a single file
    as a glob that matches exactly that file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def run_until_caught_up(stream: DataFrame, on_batch: BatchFn, checkpoint: str,
                        output_mode: str = "update") -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(on_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def write_batch(out: str) -> BatchFn:
    """A batch function that stores each micro-batch's rows under its batch id."""
    def _write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return _write


SNAPSHOTS = "_compacted"


def _committed_ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The ``n`` of every ``<prefix><n>`` sub-folder holding a success marker."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if (status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit()
                and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            ids.append(int(name[len(prefix):]))
    return ids


def _latest_with_batch(spark: SparkSession, out: str, keys: Sequence[str],
                       newest: Sequence[str]) -> DataFrame:
    snapshots = _committed_ids(spark, f"{out}/{SNAPSHOTS}", "through=")
    rows = spark.read.parquet(out)
    if snapshots:
        through = max(snapshots)
        snapshot = spark.read.parquet(f"{out}/{SNAPSHOTS}/through={through}")
        rows = (rows.where(F.col("batch_id") > through)
                .unionByName(snapshot.withColumn("batch_id",
                                                 F.col("batch_id").cast(rows.schema["batch_id"]
                                                                        .dataType))))
    cols = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols, "batch_id"), F.struct(*newest, "batch_id")).alias("_r"))
            .select(*keys, "_r.*"))


def latest_per_key(spark: SparkSession, out: str, keys: Sequence[str],
                   newest: Sequence[str] = ()) -> DataFrame:
    """The latest row per key from a folder written by :func:`write_batch`."""
    return _latest_with_batch(spark, out, keys, newest).drop("batch_id")


def compact(spark: SparkSession, out: str, keys: Sequence[str],
            newest: Sequence[str] = ()) -> None:
    """Fold the latest row per key, through the newest committed batch, into a
    snapshot that later reads start from.  Run it between stream runs; a
    snapshot cut short leaves no marker and is ignored."""
    batches = _committed_ids(spark, out, "batch_id=")
    if not batches:
        return
    through = max(batches)
    done = _committed_ids(spark, f"{out}/{SNAPSHOTS}", "through=")
    if done and max(done) >= through:
        return
    (_latest_with_batch(spark, out, keys, newest).where(F.col("batch_id") <= through)
     .write.mode("overwrite").parquet(f"{out}/{SNAPSHOTS}/through={through}"))
