"""Labelled rows: which of them a model may learn from, and how many."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample(labelled: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows at random by id, or all if there are no more."""
    total = labelled.count()
    if total <= most:
        return labelled
    part = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000))
    return labelled.where(part < F.lit(int(1_000_000 * most / total)))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fold of rows that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0
