"""Text quality by compression: which dictionary shortens a text more?

One Zstandard dictionary is trained on text labelled good, another on text
labelled bad.  A text is compressed with both, piece by piece so that the
dictionaries count at its end as much as at its start; the difference of the
sizes over their sum says what it resembles.  A logistic curve fitted on other
labelled rows turns that number into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.llm.labels import sample
from innflow.llm.text import id_field, map_texts

MODEL_SCHEMA = "good binary, bad binary, slope double, offset double"


@dataclass(frozen=True)
class Settings:
    """``max_examples`` bounds the labelled rows to learn from; each of them is learnt
    from and every text is scored whole."""

    max_examples: int = 8_000
    dictionary_bytes: int = 262_144
    piece: int = 1_024
    level: int = 3


def pieces(text: bytes, size: int) -> Iterable[bytes]:
    return (text[i:i + size] for i in range(0, len(text), size))


def build_dictionary(texts: list[bytes], settings: Settings) -> bytes:
    """A dictionary trained on whole texts.  If they are too few to train on, it is
    their pieces as they are, drawn by hash up to the size of a dictionary."""
    parts = [p for t in texts for p in pieces(t, settings.piece)]
    size = min(settings.dictionary_bytes, max(1_024, sum(map(len, parts)) // 8))
    try:
        return zstandard.train_dictionary(size, parts, k=256, d=8, level=settings.level).as_bytes()
    except (zstandard.ZstdError, ValueError):
        drawn = sorted(parts, key=xxhash.xxh64_intdigest)
        return b"".join(drawn[:settings.dictionary_bytes // settings.piece])


class Scorer:
    """Compares compressed sizes under a good and a bad dictionary."""

    def __init__(self, good: bytes, bad: bytes, settings: Settings):
        self.piece = settings.piece
        self.compressors = []
        for content in (good, bad):
            known = zstandard.ZstdCompressionDict(content) if content else None
            if known:
                known.precompute_compress(level=settings.level)
            self.compressors.append(zstandard.ZstdCompressor(
                level=settings.level, dict_data=known, write_content_size=False,
                write_dict_id=False))

    def difference(self, text: bytes) -> float:
        """From -1 (like bad text) to 1 (like good text); 0 for an empty text."""
        good, bad = (sum(len(c.compress(p)) for p in pieces(text, self.piece))
                     for c in self.compressors)
        return (bad - good) / (bad + good) if text else 0.0


def calibrate(x: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``(x, label)``, by Newton steps
    with a slight pull to zero, which keeps separable data finite."""
    points = np.column_stack([x * 100, np.ones(len(x))])
    w, pull = np.zeros(2), np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ w, -35, 35)))
        slope = points.T @ (points * (p * (1 - p))[:, None]) + pull
        step = np.linalg.solve(slope, points.T @ (label - p) - pull @ w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] * 100), float(w[1])


def fit(texts: list[bytes], labels: np.ndarray, settings: Settings) -> tuple:
    """Dictionaries from one half of the rows, the curve from the other half."""
    halves = np.arange(len(texts)) % 2 == 0
    good, bad = (build_dictionary([t for t, y, h in zip(texts, labels, halves) if h and y == want],
                                  settings) for want in (1, 0))
    scorer = Scorer(good, bad, settings)
    x = np.array([scorer.difference(t) for t, h in zip(texts, halves) if not h])
    return good, bad, *calibrate(x, labels[~halves])


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", settings: Settings = Settings()) -> tuple:
    """Fit in one task over the bounded sample; the model is two dictionaries of
    bounded size and two numbers.  Rows without a label are left out."""
    def run(batches):
        held = pd.concat(list(batches) or [pd.DataFrame({"id": [], "text": [], "label": []})])
        held = held.sort_values(["id", "text"], kind="stable")
        texts = [bytes(t) for t in held["text"]]
        model = fit(texts, held["label"].to_numpy(float), settings)
        yield pd.DataFrame([model], columns=["good", "bad", "slope", "offset"])

    rows = sample(labelled.where(F.col(label_col).isNotNull()), id_col, settings.max_examples)
    rows = rows.select(F.col(id_col).cast("string").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
                       F.col(label_col).cast("int").alias("label"))
    return tuple(rows.repartition(1).mapInPandas(run, MODEL_SCHEMA).first())


def score_texts(docs: DataFrame, model: tuple, id_col: str = "doc_id", text_col: str = "text",
                settings: Settings = Settings()) -> DataFrame:
    """``doc_id, score`` for every row: the probability that a text is good.

    Null and empty texts resemble neither side and get the curve's middle
    value; repeated rows get equal scores; other columns are not read.
    """
    good, bad, slope, offset = model

    def work(rows):
        scorer = Scorer(bytes(good), bytes(bad), settings)
        for doc_id, text in rows:
            z = slope * scorer.difference(text) + offset
            yield doc_id, 1 / (1 + math.exp(-max(-35.0, min(35.0, z))))

    return map_texts(docs, id_col, text_col, f"{id_field(docs, id_col)},score double", work)
