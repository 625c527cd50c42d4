"""Demand that full nights hide: how many rooms guests would have booked had none been full."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.functions import rules

GROUP = ("property_id", "room_type", "high_season", "weekday")
HALVINGS = 100


def unseen_share(least: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """P(D = least) / P(D >= least) for Poisson demand with the given means.

    The series of the tail over its first term has only positive terms, so nothing
    cancels out, however unlikely the tail is."""
    term, tail, k = np.ones_like(mean), np.ones_like(mean), least.astype(float)
    while True:
        k = k + 1
        term = np.minimum(term * mean / k, 1e250)
        tail = np.minimum(tail + term, 1e250)
        if (term <= 1e-17 * tail).all() or (tail >= 1e250).all():
            return 1 / tail


def poisson_means(open_nights: np.ndarray, open_sum: np.ndarray, full: list[np.ndarray]) -> np.ndarray:
    """Likeliest mean demand of each group, where ``open_nights`` showed ``open_sum`` bookings
    in all and every ``full`` night only that demand was at least so much.

    Expectation-maximisation replaces a full night by the demand expected behind it and
    takes the mean again.  The mean that this leaves unchanged is found by halving the
    interval between the mean of what was booked and the most that it can be."""
    sizes = np.array([len(f) for f in full], int)
    owner, booked = np.repeat(np.arange(len(full)), sizes), np.concatenate([*full, np.empty(0)]).astype(float)
    total = open_sum + np.bincount(owner, booked, len(full))
    low, high = total / (open_nights + sizes), total / open_nights
    for _ in range(HALVINGS):
        mean = (low + high) / 2
        beyond = np.bincount(owner, booked * unseen_share(booked, mean[owner]), len(full))
        short = open_nights * mean < open_sum + beyond
        low, high = np.where(short, mean, low), np.where(short, high, mean)
    return (low + high) / 2


def unconstrained_demand(nights: DataFrame) -> DataFrame:
    """Booked and estimated demand per property, room type, season and weekday.

    ``nights`` has ``rooms`` and ``booked`` per night.  Groups are added up in Spark; only
    how many full nights had how many bookings goes on to the estimate, at most a
    row per group and a number per full night of one weekday.
    """
    full = F.col("booked") >= F.col("rooms")
    groups = (nights.withColumns({"high_season": F.month("night").isin(*rules.HIGH_SEASON_MONTHS),
                                  "weekday": F.weekday("night")})
              .groupBy(*GROUP).agg(
                  F.count(F.lit(1)).alias("nights"), F.count_if(full).alias("full_nights"),
                  F.avg("booked").alias("mean_booked"),
                  F.coalesce(F.sum(F.when(~full, F.col("booked"))), F.lit(0)).alias("open_sum"),
                  F.collect_list(F.when(full, F.col("booked"))).alias("full")))

    @F.pandas_udf("double")
    def estimated(nights: pd.Series, open_sum: pd.Series, full: pd.Series) -> pd.Series:
        return pd.Series(poisson_means((nights - full.map(len)).to_numpy(float), open_sum.to_numpy(float),
                                       full.to_list()))

    some = (F.col("full_nights") > 0) & (F.col("full_nights") < F.col("nights"))
    hidden = (groups.where(some).withColumn("mean_demand", F.greatest(
        "mean_booked", estimated("nights", "open_sum", "full"))))
    plain = groups.where(~some).withColumn(
        "mean_demand", F.when(F.col("full_nights") == 0, F.col("mean_booked")))
    return hidden.unionByName(plain).select(*GROUP, "nights", "full_nights", "mean_booked", "mean_demand")
