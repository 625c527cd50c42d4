"""Targets against a plain reshare, and what the mix takes against the targets."""

import re
from collections import defaultdict

import pytest

from innflow.llm import mixing


def plain_targets(sizes, weights=(1, 2, 3), repeats=3):
    """Share everything by weight; cut what is too much and share it again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        rest = total - sum(capped.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: repeats * sizes[s] for s in free if share[s] > repeats * sizes[s]}
        if not over:
            return {**capped, **share}
        capped |= over


def test_targets_and_taken_words(odd_frame, odd_docs):
    sizes = defaultdict(int)
    for r in odd_docs:
        sizes[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    target, source = plain_targets(sizes), {r[0]: r[3] for r in odd_docs}
    rows = mixing.mix(odd_frame).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r[0] for r in odd_docs)
    taken = defaultdict(int)
    for r in rows:
        name = source[r["doc_id"]]
        assert r["source_size"] == sizes[name] and r["target"] == pytest.approx(target[name])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[name] += r["taken"]
    for name, words in taken.items():
        assert abs(words - target[name]) <= 2 * mixing.BLOCK_WORDS
    again = mixing.mix(odd_frame.repartition(5)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mixed_documents_hold_the_taken_words(odd_frame):
    mixed = mixing.mix(odd_frame.where("doc_id <> 500"))
    out = mixing.mixed_documents(odd_frame.where("doc_id <> 500"), mixed)
    assert out.columns == odd_frame.columns
    words = defaultdict(int)
    for r in out.collect():
        words[r["doc_id"]] += len(re.findall(r"[^\x20\x09-\x0D]+", r["text"]))
        assert r["n_chars"] == len(r["text"])
    assert words == {r["doc_id"]: r["taken"] for r in mixed.collect() if r["taken"]}


def test_rows_with_a_shared_or_missing_id(spark):
    rows = [(1, "a b c", "s"), (1, "a b c", "s"), (None, "d e", "s"), (2, "f", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed_documents(docs, mixing.mix(docs))
    assert sorted(map(str, got.collect())) == sorted(map(str, docs.collect()))


def test_repeated_rows_without_words_stay_apart(spark):
    rows = [(1, "", "s"), (1, "", "s"), (2, None, "s"), (2, None, "s"), (3, "a b", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(r["doc_id"] for r in mixing.mix(docs).collect()) == [1, 1, 2, 2, 3]


def test_source_counts_differ_between_shards(spark):
    sources = spark.createDataFrame([("=a", 1, 4_000_000, 4_000_000.0), ("=b", 1, 4_000_000, 4_000_000.0)],
                                    "source_key string, docs long, source_size long, target double")
    draws = mixing._draws(sources, 1, 3)
    assert draws.select("source_key", "block").distinct().count() == draws.count() == 2 * 31_250
    counts = [r["count"] for r in draws.groupBy("shard", "source_key").count().collect()]
    assert len(counts) == 16 and len(set(counts)) > 8
    assert all(abs(c - 31_250 / 8) < 6 * (31_250 / 8) ** 0.5 for c in counts)


def test_blocks_are_taken_in_no_regular_step(spark):
    sources = spark.createDataFrame([("=a", 25_000), ("=b", 10), ("=c", 1)], "source_key string, blocks long")
    orders = {}
    for r in mixing._permuted(sources, 1).collect():
        orders.setdefault(r["source_key"], {})[r["rank"]] = r["block"]
    for key, n in (("=a", 25_000), ("=b", 10), ("=c", 1)):
        assert sorted(orders[key]) == sorted(orders[key].values()) == list(range(n))
    steps = [orders["=a"][i + 1] - orders["=a"][i] for i in range(24_999)]
    assert len(set(steps)) > 15_000


def test_packed_blocks_hold_the_mix(odd_frame):
    docs = odd_frame.where("doc_id <> 500")
    mixed = mixing.mix(docs)
    blocks = mixing.packed_blocks(docs, mixed).collect()
    words = defaultdict(int)
    for r in blocks:
        assert len(r["text"].split(" ")) <= mixing.BLOCK_WORDS
        words[r["source"]] += len(r["text"].split(" "))
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken = defaultdict(int)
    for r in mixed.where("taken > 0").collect():
        taken[source[r["doc_id"]]] += r["taken"]
    assert words == taken
    assert len({(r["source"], r["block"], r["turn"]) for r in blocks}) == len(blocks)


def test_no_documents(no_docs):
    mixed = mixing.mix(no_docs)
    assert mixed.count() == 0 and mixing.mixed_documents(no_docs, mixed).count() == 0
