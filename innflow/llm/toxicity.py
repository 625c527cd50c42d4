"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams.

Words also count by their first letters, so that inflected forms too rare to
learn one by one share a weight.

Training is FTRL-proximal: every coordinate has its own learning rate, and an
L1 penalty keeps weights at exactly zero until enough examples speak for them.
What remains is a short list of weights, which is sent to every task; each
whole text is then scored where it lies, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.llm.labels import sample
from innflow.llm.text import id_field, map_texts

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# ASCII letters to lower case, ASCII punctuation to spaces.
FOLD = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))
WORDS_AT_ONCE = 1 << 16
STEM = 5      # bytes of a longer word that stand for all its forms
WEIGHTS_SCHEMA = "feature long, weight double"


@dataclass(frozen=True)
class Ftrl:
    """Settings of the learner.  ``max_examples`` bounds the labelled rows it is
    fitted on; with more, an even share of them is taken by a hash of their id."""

    bits: int = 20
    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0
    epochs: int = 6
    max_examples: int = 30_000


def features(text: bytes, bits: int):
    """Hashed words, stems, word pairs and pairs with one word between, in blocks.

    Feature 0 stands for the bias and is in the first block alone.
    """
    words = text.lower().translate(FOLD).split()
    shift = np.uint64(64 - bits)
    yield np.zeros(1, np.int64)
    for start in range(0, len(words), WORDS_AT_ONCE):
        part = words[start:start + WORDS_AT_ONCE + 2]
        h = np.fromiter(map(xxhash.xxh64_intdigest, part), np.uint64, len(part))
        stems = {w[:STEM] + b"*" for w in part if len(w) > STEM}
        stems = np.fromiter(map(xxhash.xxh64_intdigest, stems), np.uint64, len(stems))
        mixed = h * np.uint64(0x9E3779B97F4A7C15)
        pairs = (mixed[:-1] ^ h[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
        skips = (mixed[:-2] + h[2:]) * np.uint64(0x165667B19E3779F9)
        yield (np.concatenate([h, stems, pairs, skips]) >> shift).astype(np.int64)


def feature_ids(text: bytes, bits: int) -> np.ndarray:
    return np.unique(np.concatenate(list(features(text, bits)))).astype(np.int32)


def fit(rows: list[tuple[np.ndarray, int]], settings: Ftrl) -> tuple[np.ndarray, np.ndarray]:
    """Features with a weight other than zero, and these weights, from the
    :func:`feature_ids` and label of each example."""
    s = settings
    z, n = np.zeros(1 << s.bits), np.zeros(1 << s.bits)

    def weights(z, n):
        shrunk = np.sign(z) * np.maximum(np.abs(z) - s.l1, 0)
        return -shrunk / ((s.beta + np.sqrt(n)) / s.alpha + s.l2)

    order = np.random.default_rng(0)
    for _ in range(s.epochs):
        for i in order.permutation(len(rows)):
            at, label = rows[i]
            w = weights(z[at], n[at])
            gap = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            after = n[at] + gap * gap
            z[at] += gap - (np.sqrt(after) - np.sqrt(n[at])) / s.alpha * w
            n[at] = after
    w = weights(z, n)
    used = np.flatnonzero(w)
    return used, w[used]


def score(text: bytes, dense: np.ndarray, bits: int) -> float:
    """Probability that a text is toxic; each feature counts once."""
    hits = [part[dense[part] != 0] for part in features(text, bits)]
    total = dense[np.unique(np.concatenate(hits))].sum()
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", settings: Ftrl = Ftrl()) -> pd.DataFrame:
    """Fit on labelled texts: their features are computed where they lie, and one
    task learns from those of the bounded sample.

    Rows without a label are left out; a null text counts as empty.  Returns
    the weights that aren't zero: none if there are no examples.
    """
    def read(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                found = [feature_ids(bytes(t) if t is not None else b"", settings.bits) for t in part["text"]]
                yield part.drop(columns="text").assign(features=found)

    def learn(batches):
        held = pd.concat(list(batches) or [pd.DataFrame({"id": [], "digest": [], "label": [], "features": []})])
        held = held.sort_values(["id", "digest"], kind="stable")
        used, weights = fit(list(zip(held["features"], held["label"])), settings)
        yield pd.DataFrame({"feature": used, "weight": weights})

    rows = sample(labelled.where(F.col(label_col).isNotNull()), id_col, settings.max_examples)
    rows = rows.select(F.col(id_col).cast("string").alias("id"), F.xxhash64(text_col).alias("digest"),
                       F.col(label_col).cast("int").alias("label"), F.col(text_col).cast("binary").alias("text"))
    examples = rows.mapInPandas(read, "id string, digest long, label int, features array<int>")
    return examples.repartition(1).mapInPandas(learn, WEIGHTS_SCHEMA).toPandas()


def score_texts(docs: DataFrame, weights: pd.DataFrame, id_col: str = "doc_id",
                text_col: str = "text", settings: Ftrl = Ftrl()) -> DataFrame:
    """``doc_id, score`` for every row, from 0 to 1; a null or empty text has the
    bias alone.  Repeated rows get equal scores; other columns are not read."""
    used, values = weights["feature"].to_numpy(np.int64), weights["weight"].to_numpy(float)

    def work(rows):
        dense = np.zeros(1 << settings.bits)
        dense[used] = values
        for doc_id, text in rows:
            yield doc_id, score(text, dense, settings.bits)

    return map_texts(docs, id_col, text_col, f"{id_field(docs, id_col)},score double", work)
