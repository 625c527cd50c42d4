"""Periodic runs of words: stretches that repeat a few words over and over.

The dictionary of basic factors names every stretch of 1, 2, 4, 8, … words, equal
stretches alike; a name is made of the names of its two halves, so a stretch can
only recur where both halves do, and the others leave the search early.  Where
the next occurrence of a stretch starts within its own length, both lie in a
window twice as long, and such occurrences follow each other in an arithmetic
progression whose step is the period of the text there.  Neighbouring positions with the
same step belong to one run: joined, they extend it to its full length.  Each
length only proposes periods over half of it, so no run is found twice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.llm.text import id_field, map_texts

WORDS_AT_ONCE = 1 << 18


def _occurrences(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``at, names, next`` of the positions ``at`` (ascending) whose key recurs; the
    next place of the last occurrence is far away."""
    if not len(at):
        return at, at, at
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    same = keys[1:] == keys[:-1]
    following = np.append(np.where(same, at[1:], np.iinfo(np.int64).max), np.iinfo(np.int64).max)
    recurs = np.append(same, False) | np.append(False, same)
    names = np.cumsum(np.append(True, ~same))
    at, names, following = at[recurs], names[recurs], following[recurs]
    back = np.argsort(at)
    return at[back], names[back], following[back]


def find_runs(words: np.ndarray, least_length: int = 6, least_exponent: int = 4) -> np.ndarray:
    """``start, length, period`` of each run, ordered by start and period.

    ``words`` are non-negative numbers, equal for equal words; a negative one
    equals nothing, so it parts two texts.  A run keeps its smallest period, can't be
    extended, and is ``least_length`` words and ``least_exponent`` (at least 3)
    periods long or longer.
    """
    at = np.flatnonzero(words >= 0)
    at, names, following = _occurrences(words[at], at)
    found, size = [], 1
    while len(at):
        step = following - at
        near = np.flatnonzero((step <= size) & (2 * step > size))
        if len(near):
            start, step = at[near], step[near]
            first = np.append(True, (np.diff(start) != 1) | (np.diff(step) != 0))
            first = np.flatnonzero(first)
            last = np.append(first[1:], len(near)) - 1
            length = start[last] - start[first] + step[first] + size
            long = length >= np.maximum(least_length, least_exponent * step[first])
            found.append(np.stack([start[first], length, step[first]], axis=1)[long])
        # Two halves that recur make a stretch twice as long that may recur.
        half = np.searchsorted(at, at + size)
        half[half == len(at)] = 0
        whole = at[half] == at + size
        keys = names[whole] * (names.max() + 1) + names[half[whole]]
        at, names, following = _occurrences(keys, at[whole])
        size *= 2
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(runs: np.ndarray, n: int) -> np.ndarray:
    """True for words that some run holds after its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def _searched(texts: list[tuple[object, list[bytes]]], least_length: int,
              least_exponent: int) -> Iterator[tuple]:
    """Search several texts at once.  No two texts share a number, and a word that
    equals nothing parts them."""
    numbered, first_free = [], 0
    for _, words in texts:
        numbers = defaultdict(count(first_free).__next__)
        numbered += [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), [-1]]
        first_free += len(numbers)
    runs = find_runs(np.concatenate(numbered), least_length, least_exponent)
    start = 0
    for doc_id, words in texts:
        low, high = np.searchsorted(runs[:, 0], (start, start + len(words)))
        own = runs[low:high] - (start, 0, 0)
        kept = compress(words, ~repeated_words(own, len(words))) if len(own) else words
        yield doc_id, *own.T.tolist(), b" ".join(kept)
        start += len(words) + 1


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least_length: int = 6, least_exponent: int = 4) -> DataFrame:
    """``doc_id, runs, collapsed`` of every row.

    ``runs`` lists ``start, length, period`` in words, ordered by start and period;
    ``collapsed`` is the text with one period left of every run and single spaces
    between words.  Null and empty texts and those of spaces alone have no runs and an
    empty ``collapsed``; repeated rows and null ids are answered like any other.
    """
    def work(rows):
        held, size = [], 0
        for doc_id, text in rows:
            held.append((doc_id, text.split()))
            size += len(held[-1][1])
            if size >= WORDS_AT_ONCE:
                yield from _searched(held, least_length, least_exponent)
                held, size = [], 0
        if held:
            yield from _searched(held, least_length, least_exponent)

    schema = (f"{id_field(docs, id_col)},start array<long>,length array<long>,period array<long>,"
              "collapsed binary")
    found = map_texts(docs, id_col, text_col, schema, work)
    return found.select(F.col(id_col).alias("doc_id"),
                        F.arrays_zip("start", "length", "period").alias("runs"),
                        F.col("collapsed").cast("string").alias("collapsed"))


def described(found: DataFrame) -> DataFrame:
    """One flat row per text: its number of runs, the run with the most periods (the
    first of several) and digests of all runs and of the collapsed text."""
    def stronger(best, run):
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = F.when(F.size("runs") > 0, F.aggregate("runs", F.col("runs")[0], stronger))
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256)
                    .alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
