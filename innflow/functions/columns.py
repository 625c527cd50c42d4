"""Column expressions shared by the operators.

All are built-in Spark SQL expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.functions.rules import BLOCKING_STATUSES

MICROS_PER_DAY = 86_400_000_000
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blocking(status: str | Column = "status",
                statuses: Iterable[str] = BLOCKING_STATUSES) -> Column:
    """True for statuses that hold a room, ignoring case and padding."""
    return F.lower(F.trim(col(status))).isin(*statuses)


def nights(checkin: str | Column = "checkin", checkout: str | Column = "checkout") -> Column:
    return F.datediff(col(checkout), col(checkin))


def lead_days(checkin: str | Column = "checkin",
              created_at: str | Column = "created_at") -> Column:
    """Whole days from booking to check-in midnight (UTC), floored.

    Booking at 10:00 on the arrival day gives -1.  Integer arithmetic on
    microseconds keeps the floor exact.
    """
    diff = F.unix_date(col(checkin)).cast("long") * F.lit(MICROS_PER_DAY) - F.unix_micros(col(created_at))
    return ((diff - F.pmod(diff, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def month_key(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy-MM")


def utc_date(ts: str | Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def with_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, computed exactly once per row.

    The optimizer pushes later filters below projections by substituting each
    alias with its expression, so an expensive value (a JSON parse) referenced
    by several predicates would be recomputed for every reference.  Producing
    the value from a one-element generator keeps it a single evaluation:
    predicates on generated columns are not pushed below the generator.  A
    null value still yields its row.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def strict_date(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` text; null for anything else."""
    c = col(text)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def variant_text(value: str | Column, path: str) -> Column:
    """A JSON string inside a parsed value; null for anything that isn't a string."""
    found = F.try_variant_get(col(value), path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(col(value), path, "string"))


def contains_any(text: Column, words: Iterable[str]) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def round_half_up(x: Column, places: int) -> Column:
    """Round halves away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(x, places)


def fixed(x: Column, places: int) -> Column:
    """Fixed-point text with ``places`` decimals, halves rounded away from zero."""
    return F.format_string(f"%.{places}f", F.round(x.cast("double"), places))


def empty_to(c: Column, default) -> Column:
    """Replace null or empty string with a default (JavaScript-style ``x || d``)."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def string_array(values: Iterable[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")
