"""Exact and near duplicates against plain comparisons of all rows."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from innflow.llm import exact_dedup, fuse_filter, simhash
from innflow.llm.components import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_near_duplicates(odd_frame, odd_docs, no_docs):
    prints = {r[0]: plain_fingerprint(r[1]) for r in odd_docs}
    near = [(a, b) for a in prints for b in prints if a < b and bin(prints[a] ^ prints[b]).count("1") <= 2]
    roots = plain_roots(prints, near)
    got = simhash.near_duplicates(odd_frame).collect()
    assert sorted(map(tuple, got)) == sorted((r[0], f"{prints[r[0]]:016x}", roots[r[0]]) for r in odd_docs)
    assert len(set(roots.values())) < len(roots)
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("leaf, bits", [(4096, 2), (64, 2), (64, 1), (4096, 3)])
def test_links_reach_every_near_fingerprint(spark, leaf, bits):
    """Random fingerprints plus crowds around a few centres, also with leaves so
    small that the crowds must be divided."""
    rng = random.Random(leaf + bits)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for _ in range(3):
        centre = rng.getrandbits(64)
        for _ in range(200):
            prints.add(centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 5))}))
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    edges = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), bits, leaf)
    pairs = [tuple(r) for r in edges.collect()]
    assert all(a in signed and b in signed for a, b in pairs)
    order = sorted(signed)
    near = [(a, b) for i, a in enumerate(order) for b in order[i + 1:]
            if bin((a ^ b) & simhash.ALL_BITS).count("1") <= bits]
    assert plain_roots(order, pairs) == plain_roots(order, near)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100)] + [(200, 200 + i) for i in range(1, 50)] + [(7, 7), (300, 299)]
    random.Random(2).shuffle(edges)
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == ({i: 0 for i in range(101)} | {200 + i: 200 for i in range(50)} | {299: 299, 300: 299})
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("published", ["doc_id % 2 = 0", "true", "false", "doc_id < 70"])
def test_exact_copies(odd_frame, odd_docs, published):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    expected = []
    for text, rows in groups.items():
        keep = min(rows)[1]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, keep, len(rows), n == 0, digest) for n, (_, i) in enumerate(sorted(rows))]
    got = exact_dedup.find_copies(odd_frame.where(published), odd_frame.where(f"NOT ({published})"),
                                  digests_per_filter=20)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_equal_digests_of_different_texts_stay_apart(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b"), (2, "ab"), (3, "ac")], "doc_id long, text string")
    # A made-up hash that gives all three texts one digest.
    monkeypatch.setattr(exact_dedup, "digest_of", lambda text: F.lit("d"))
    rows = spark.createDataFrame([(1, "d"), (2, "d"), (3, "d")], "doc_id long, digest string")
    repeated = rows.select("digest").distinct()
    assert exact_dedup.unequal_copies(docs, rows, repeated, "doc_id", "text").count() == 1
    assert exact_dedup.unequal_copies(docs.where("doc_id < 3"), rows, repeated, "doc_id", "text").count() == 0


def test_one_id_with_two_texts_and_rows_loaded_twice(spark):
    """Copies are found although an id repeats, and exactly one row of them stays."""
    rows = [(1, "aaa", "x"), (1, "bbb", "x"), (2, "aaa", "y"), (3, "a a a", "z"), (4, "c", "z"), (4, "c", "z"),
            (None, "d", "z"), (5, "e", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    groups = exact_dedup.find_copies(docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1 OR doc_id IS NULL"))
    got = sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in groups.collect())
    assert got == [(0, 0, 1, True), (1, 1, 1, True), (1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True),
                   (4, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True)]
    left = exact_dedup.without_copies(docs, groups)
    assert left.columns == docs.columns
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, [
        (1, "aaa", "x"), (1, "bbb", "x"), (3, "a a a", "z"), (4, "c", "z"), (None, "d", "z"), (5, "e", "z")]))


def test_fuse_filter_holds_all_its_keys():
    rng = np.random.default_rng(1)
    others = rng.integers(0, 2**63, 100_000).astype(np.uint64)
    for n in (0, 1, 2, 3, 10, 500, 40_000):
        keys = rng.integers(0, 2**63, n).astype(np.uint64)
        built = fuse_filter.build(np.r_[keys, keys])
        assert fuse_filter.contains(built, keys).all()
        assert fuse_filter.contains(built, others).mean() < 0.006
    assert len(built[2]) < 1.3 * n
