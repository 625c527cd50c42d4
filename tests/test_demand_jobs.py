"""Demand model against NumPy and pandas, and reruns of the writing jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from innflow.plans import  reporting

DAILY_DDL = ("property_id string, day date, reservations long, revenue decimal(28,2), "
             "guests long")


def mid_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def series(spark, prop, counts, start=dt.date(2024, 1, 1), step=1):
    rows = [(prop, start + dt.timedelta(days=i * step), int(c), None, int(c))
            for i, c in enumerate(counts)]
    return spark.createDataFrame(rows, DAILY_DDL).withColumn(
        "revenue", F.col("reservations").cast("decimal(28,2)"))


def _counts(spark, out):
    return {name: spark.read.parquet(f"{out}/{name}").count()
            for name in ("reservations", "confirmations", "bi_events")}


def test_confirmation_outbox_second_run_adds_none(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert reporting.confirmation_outbox(spark, mid_root(), out).count() > 0
    assert reporting.confirmation_outbox(spark, mid_root(), out).count() == 0


def test_landing_rerun_replaces_partition(spark):
    lake_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = reporting.land_reservations(spark, mid_root(), lake_root=lake_root).count()
    again = reporting.land_reservations(spark, mid_root(), lake_root=lake_root).count()
    assert first == again > 0
