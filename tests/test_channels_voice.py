"""Webhook signatures, review sentiment and chat rules on hand-made rows."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from innflow.functions.hmac import hmac_sha256_hex, padded_keys
from innflow.operators import channels, reviews
from innflow.sources.tables import read_table

# Keys and messages made up for the test: empty, block-sized, longer than a
# block (hashed first), multi-byte characters, and an empty body.
HMAC_CASES = [
    ("", "payload"),
    ("k" * 64, '{"a":1}'),
    ("k" * 65, '{"a":1}'),
    ("s3crét-漢字", '{"guest":{"name":"João"}}'),
    ("secret", ""),
    ("x" * 200, "y" * 1000),
]


def python_hmac(key: str, msg: str) -> str:
    return hmac.new(key.encode("utf-8"), msg.encode("utf-8"), hashlib.sha256).hexdigest()


def test_hmac_matches_python(spark):
    df = spark.createDataFrame(HMAC_CASES, "secret string, body string")
    inner, outer = padded_keys(F.col("secret"))
    got = df.select("secret", "body", hmac_sha256_hex(inner, outer, F.col("body")).alias("h"))
    for r in got.collect():
        assert r["h"] == python_hmac(r["secret"], r["body"])


def test_verify_webhooks_matches_python(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    hooks = read_table(spark, root, "webhooks")
    secrets = read_table(spark, root, "channel_secrets")
    keys = {r["channel"]: r["secret"] for r in secrets.collect()}
    expected = []
    for r in hooks.collect():
        secret = keys.get(r["channel"])
        if secret is None:
            reason = "missing_secret"
        elif r["signature"] is None:
            reason = "missing_signature"
        elif r["body"] is None or r["signature"] != python_hmac(secret, r["body"]):
            reason = "bad_signature"
        else:
            reason = None
        expected.append((r["event_id"], r["channel"], reason is None, reason))
    got = [tuple(r) for r in channels.verify_webhooks(hooks, secrets).collect()]
    key = repr
    assert sorted(got, key=key) == sorted(expected, key=key)
    assert any(e[2] for e in expected) and not all(e[2] for e in expected)


def test_upper_case_signature_is_rejected(spark):
    secret, body = "abc", '{"x":1}'
    sig = python_hmac(secret, body)
    hooks = spark.createDataFrame(
        [(1, "booking", "p", None, sig, body), (2, "booking", "p", None, sig.upper(), body),
         (3, "booking", "p", None, None, body), (4, "hostelworld", "p", None, sig, body)],
        "event_id long, channel string, property_id string, received_at timestamp, "
        "signature string, body string")
    secrets = spark.createDataFrame([("booking", secret, None)],
                                    "channel string, secret string, rotated_at timestamp")
    got = {r["event_id"]: (r["valid"], r["reason"])
           for r in channels.verify_webhooks(hooks, secrets).collect()}
    assert got == {1: (True, None), 2: (False, "bad_signature"),
                   3: (False, "missing_signature"), 4: (False, "missing_secret")}


@pytest.mark.parametrize("text,label", [
    # Review texts made up for the test.
    ("Quarto limpo e staff muito simpatico, excelente!", "POSITIVE"),
    ("Sujo, barulhento e pessimo atendimento.", "NEGATIVE"),
    ("Chegamos as 14h.", "NEUTRAL"),
    ("", "NEUTRAL"),
    (None, "NEUTRAL"),
])
def test_sentiment_labels(spark, text, label):
    df = spark.createDataFrame([(1, "p", text)], "review_id long, property_id string, text string")
    row = reviews.score_sentiment(df).first()
    assert row["label"] == label
    assert 0 <= row["positive_score"] < 1 and 0 <= row["negative_score"] < 1


def test_decomposed_accents_score_like_composed(spark):
    import unicodedata
    # Made-up review in composed and decomposed Unicode forms.
    text = "Péssimo, não recomendo. Horrível."
    df = spark.createDataFrame(
        [(1, "p", unicodedata.normalize("NFC", text)), (2, "p", unicodedata.normalize("NFD", text))],
        "review_id long, property_id string, text string")
    got = {r["review_id"]: (r["label"], r["positive_score"], r["negative_score"])
           for r in reviews.score_sentiment(df).collect()}
    assert got[1] == got[2]
