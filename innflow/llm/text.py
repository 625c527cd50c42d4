"""Small pieces that several text operators share.

A *word* is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return, in every operator of this package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.session import run_dir

SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Words of a text as a long; 0 for null.  The first character of every
    word is the only one kept, so no array of words is built."""
    starts = F.regexp_replace(text, rf"{WORD}{SPACE}*", "w")
    leading = F.when(text.rlike(rf"^{SPACE}"), 1).otherwise(0)
    kept = F.length(F.regexp_replace(starts, rf"^{SPACE}+", ""))
    return F.coalesce(F.when(leading == 1, kept).otherwise(F.length(starts)),
                      F.lit(0)).cast("long")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work folder and read it
    back: later steps start from files that outlive any executor."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, id_col: str, text_col: str, schema: str,
              work: Callable[[Iterator[tuple[object, bytes]]], Iterator[tuple]],
              batch_rows: int = 1000) -> DataFrame:
    """Run ``work`` over ``(id, UTF-8 bytes)`` pairs of each partition.

    Null texts arrive as empty bytes.  Rows go through in Arrow batches, and
    results leave in batches of ``batch_rows``, so memory holds one batch only.
    """
    fields = pa.schema([_arrow_field(part) for part in schema.split(",")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs():
            for batch in batches:
                yield from zip(batch.column(0).to_pylist(),
                               (t.as_py() or b"" for t in batch.column(1)))

        rows: list[tuple] = []
        for row in work(pairs()):
            rows.append(row)
            if len(rows) >= batch_rows:
                yield _to_batch(rows, fields)
                rows = []
        if rows:
            yield _to_batch(rows, fields)

    texts = df.select(F.col(id_col), F.col(text_col).cast("binary"))
    return texts.mapInArrow(run, schema)


def id_field(df: DataFrame, id_col: str) -> str:
    """``<name> <type>`` of an id column, for the schemas of :func:`map_texts`."""
    return f"{id_col} {df.schema[id_col].dataType.simpleString().replace('bigint', 'long')}"


_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(),
                "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(),
                "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}


def _arrow_field(part: str) -> pa.Field:
    name, kind = part.split()
    return pa.field(name, _ARROW_TYPES[kind])


def _to_batch(rows: list[tuple], fields: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), fields)]
    return pa.RecordBatch.from_arrays(columns, schema=fields)


def default_parallelism(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")),
               spark.sparkContext.defaultParallelism)
