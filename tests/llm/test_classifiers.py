"""Held-out accuracy of both classifiers on texts made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from innflow.llm import compression_quality, toxicity
from innflow.llm.labels import held_out, sample

NASTY = ["grumblefork", "snotwaffle", "dunderclot"]      # invented insults


@pytest.fixture(scope="module")
def made_up(spark):
    """1,200 texts: a third has an insult or two; another third is symbols and noise."""
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("lo", "mi", "sta", "re", "qu") for b in ("ra", "ne", "tor", "lin", "ves")]
    rows = []
    for i in range(1_200):
        text = rng.choices(words, k=rng.randint(60, 200))
        if i % 3 == 0:
            text[rng.randrange(60)] = rng.choice(NASTY)
            text[rng.randrange(60)] = rng.choice(NASTY)
        if i % 3 == 1:
            text = [w + rng.choice(["***", "$$$", "###"]) for w in text]
        rows.append((i, " ".join(text), int(i % 3 == 0), int(i % 3 != 1)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def accuracy(scores, docs, label, threshold):
    rows = scores.join(docs, "doc_id").where(held_out(F.col("doc_id"))).select("score", label).collect()
    assert len(rows) > 150
    return np.mean([(s >= threshold) == y for s, y in rows])


def test_toxicity(made_up, odd_frame, no_docs):
    weights = toxicity.train(made_up.where(~held_out(made_up["doc_id"])))
    assert 0 < len(weights) < 20_000
    assert accuracy(toxicity.score_texts(made_up, weights), made_up, "toxic", 0.5) > 0.97
    odd = toxicity.score_texts(odd_frame, weights).collect()
    assert len(odd) == odd_frame.count() and all(0 <= r["score"] <= 1 for r in odd)
    assert toxicity.score_texts(no_docs, weights).count() == 0


def test_unseen_forms_of_a_word():
    """Every example inflects its invented insult anew, and so does the text to score."""
    plain = b"rain fell over the quiet town all day"
    examples = [(plain + b" dunderclot%d" % i if i % 2 else plain + b" visitor%d" % i, i % 2)
                for i in range(400)]
    used, weights = toxicity.fit([(toxicity.feature_ids(t, toxicity.Ftrl().bits), y) for t, y in examples], toxicity.Ftrl())
    dense = np.zeros(1 << toxicity.Ftrl().bits)
    dense[used] = weights
    assert toxicity.score(plain + b" dunderclotting", dense, toxicity.Ftrl().bits) > 0.5
    assert toxicity.score(plain + b" visitors", dense, toxicity.Ftrl().bits) < 0.5


def test_quality(made_up, odd_frame, no_docs):
    model = compression_quality.train(made_up.where(~held_out(made_up["doc_id"])))
    assert accuracy(compression_quality.score_texts(made_up, model), made_up, "quality", 0.3) > 0.97
    odd = compression_quality.score_texts(odd_frame, model).collect()
    assert len(odd) == odd_frame.count() and all(0 <= r["score"] <= 1 for r in odd)
    assert compression_quality.score_texts(no_docs, model).count() == 0


def test_dictionaries_learn_from_all_of_a_long_text():
    """Sentences that only the end of a long text holds are known to its dictionary."""
    rng = random.Random(3)
    early, late = ([" ".join("".join(rng.choices(letters, k=6)) for _ in range(12)) for _ in range(40)]
                   for letters in ("abcdefgh", "qrstuvwx"))
    text = " ".join(rng.choices(early, k=2_000) + rng.choices(late, k=2_000)).encode()
    settings = compression_quality.Settings(dictionary_bytes=16_384)
    known, other = (compression_quality.build_dictionary([t], settings) for t in (text, text[:len(text) // 2]))
    scorer = compression_quality.Scorer(known, other, settings)
    assert scorer.difference(" ".join(late[:5]).encode()) > 0.2


def test_nothing_to_learn_from(no_docs, odd_frame, made_up):
    none = toxicity.train(no_docs, label_col="label")
    assert {r["score"] for r in toxicity.score_texts(odd_frame, none).collect()} == {0.5}
    model = compression_quality.train(no_docs, label_col="label")
    assert {r["score"] for r in compression_quality.score_texts(odd_frame, model).collect()} == {0.5}
    one_label = made_up.where("quality = 1 AND doc_id < 100")
    model = compression_quality.train(one_label)
    assert all(r["score"] > 0.5 for r in compression_quality.score_texts(one_label, model).collect())


def test_sample_is_bounded_and_repeatable(made_up):
    taken = sample(made_up, "doc_id", 300)
    assert 230 < taken.count() < 370
    assert {r["doc_id"] for r in taken.collect()} == {r["doc_id"] for r in sample(made_up, "doc_id", 300).collect()}
