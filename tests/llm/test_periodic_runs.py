"""Periodic runs against a search of every start and period."""

import random

import numpy as np
import pytest

from innflow.llm.periodic_runs import described, find_runs, periodic_runs


def plain_runs(words, least_length=6, least_exponent=4):
    n, runs = len(words), []
    for period in range(1, n // least_exponent + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[i] == words[i + q] for i in range(start, start + length - q))
                          for q in range(1, period))
            if end > start and length >= max(least_length, least_exponent * period) and not smaller:
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_up(rng):
    words = []
    while len(words) < rng.randint(0, 90):
        if rng.random() < 0.5:
            words += [rng.randrange(4) for _ in range(rng.randint(1, 8))]
        else:
            words += [rng.randrange(3) for _ in range(rng.randint(1, 9))] * rng.randint(2, 7)
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(4)
    found = 0
    for _ in range(500):
        words = made_up(rng)
        runs = plain_runs(words)
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == runs
        found += len(runs)
    assert found > 300


@pytest.mark.parametrize("least_length, least_exponent", [(1, 3), (12, 5)])
def test_other_limits(least_length, least_exponent):
    rng = random.Random(8)
    for _ in range(200):
        words = made_up(rng)
        got = find_runs(np.array(words, np.int64), least_length, least_exponent).tolist()
        assert [tuple(r) for r in got] == plain_runs(words, least_length, least_exponent)


def test_texts(spark):
    texts = ["a b " * 3 + "a", "no no no no no no yes", "\tx y\nx  y x y x y z ha ha ha ha ha ha\x0b", None, "",
             " \n", "one two three", "a b " * 3 + "a", "é é é é é é", "a　a " * 7, "go " * 200_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r["doc_id"]: r for r in periodic_runs(docs.repartition(3)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs
        dropped = {j for s, length, p in runs for j in range(s + p, s + length)}
        assert got[i]["collapsed"] == b" ".join(w for j, w in enumerate(words) if j not in dropped).decode()
    assert got[2]["collapsed"] == "x y z ha"
    assert [tuple(r) for r in got[10]["runs"]] == [(0, 200_000, 1)] and got[10]["collapsed"] == "go"


def test_strongest_run(spark):
    text = "a b c " * 4 + "x x x x x x " + "y y y y y y y"
    docs = spark.createDataFrame([(1, text + " z z z z z z z"), (None, "word"), (2, "p q r s t " * 5)],
                                 "doc_id long, text string")
    first, second, third = sorted(described(periodic_runs(docs)).drop("runs_sha256", "collapsed_sha256").collect(),
                                  key=lambda r: r["doc_id"] or 9)
    assert tuple(first) == (1, 4, 18, 7, 1, 7000)
    assert tuple(second) == (2, 1, 0, 25, 5, 5000)
    assert tuple(third) == (None, 0, None, None, None, None)
    assert described(periodic_runs(docs.where("false"))).count() == 0
