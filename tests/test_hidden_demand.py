"""Estimated demand against a plain search for the likeliest mean, and known demand."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from innflow.operators.hidden_demand import poisson_means
from innflow.plans.availability_push import availability_push_run, unconstrained_demand


def log_likelihood(mean, nights):
    total = 0.0
    for booked, rooms in nights:
        def chance(k):
            return math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        if booked < rooms:
            total += math.log(chance(booked))
        else:
            total += math.log(math.fsum(chance(k) for k in range(booked, booked + 200)))
    return total


def likeliest(nights):
    low, high = 1e-9, 300.0
    for _ in range(200):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        low, high = (a, high) if log_likelihood(a, nights) < log_likelihood(b, nights) else (low, b)
    return (low + high) / 2


def test_known_demand_is_recovered():
    rng = np.random.default_rng(5)
    for mean, rooms in ((2.0, 2), (6.0, 5), (30.0, 28), (110.0, 100)):
        demand = rng.poisson(mean, 20_000)
        booked = np.minimum(demand, rooms)
        open_ = booked < rooms
        got = poisson_means(np.array([open_.sum()]), np.array([booked[open_].sum()]), [booked[~open_]])[0]
        assert got == pytest.approx(mean, rel=0.03)
        assert booked.mean() < 0.97 * mean


def test_estimates_are_the_likeliest(spark, small_root):
    """Every group of the sample with some full nights, a few of them searched by hand."""
    args = (spark, small_root, "2024-01-01", "2025-06-30")
    groups = defaultdict(list)
    for r in availability_push_run(*args).collect():
        groups[r["property_id"], r["room_type"], r["night"].month in (12, 1, 2, 7, 8),
               r["night"].weekday()].append((r["booked"], r["rooms"]))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in unconstrained_demand(*args).collect()}
    assert got.keys() == groups.keys()
    searched = 0
    for key, nights in groups.items():
        n, full, mean_booked, mean = got[key]
        assert (n, full) == (len(nights), sum(b >= rooms for b, rooms in nights))
        assert mean_booked == pytest.approx(sum(b for b, _ in nights) / n)
        if full == n:
            assert mean is None
        elif not full:
            assert mean == mean_booked
        else:
            assert mean >= mean_booked
            if searched < 40:
                assert mean == pytest.approx(likeliest(nights), rel=1e-5)
                searched += 1
    assert searched > 5
