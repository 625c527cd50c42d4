"""Documents made up for these tests: ordinary ones and the odd cases."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "size long, score double, fingerprint string, block long, digest string, label int")


@pytest.fixture(scope="session")
def odd_docs():
    """Rows with nulls, empty and blank texts, copies, near copies, a long text and
    odd characters; the columns after ``n_chars`` clash with names of results."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []

    def add(text, source="a", doc_id=None):
        doc_id = len(rows) if doc_id is None else doc_id
        rows.append((doc_id, text, "en", source, None if text is None else len(text),
                     1, 0.5, "x", 2, "y", 3))

    for i in range(60):
        add(" ".join(rng.choices(words, k=rng.randint(1, 300))), source=f"s{i % 4}")
    base = " ".join(rng.choices(words, k=500))
    for i in range(12):
        parts = base.split(" ")
        parts[rng.randrange(500)] = f"new{i}"
        add(" ".join(parts), source="s0")
    for i in range(5):
        add(base.replace(" ", "  \n" if i % 2 else " "), source="s0")
    for text in (None, None, "", "", " \t\n", "One", "one  two", "a\x01b", "é\u3000ü\x1cz 😀",
                 "x" * 5000, "long " * 40_000, "line one\nline one\n\n  \nline one"):
        add(text, source=None if text is None else "t")
    add("the same row", doc_id=500)
    add("the same row", doc_id=500)
    return rows


@pytest.fixture(scope="session")
def odd_frame(spark, odd_docs):
    return spark.createDataFrame(odd_docs, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
