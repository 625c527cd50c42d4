"""Near-duplicates by shingle sets against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from innflow.llm import set_sketch


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_classes(rows):
    """Smallest id reachable for each row, by comparing all rows."""
    sets = [plain_set(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * min(len(a), len(b)) >= 85 * max(len(a), len(b)):
                both = len(a & b)
                if 100 * both >= 85 * (len(a) + len(b) - both):
                    root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return [(rows[i][0], len(sets[i]), least[find(i)]) for i in range(len(rows))]


def test_odd_rows(odd_frame, odd_docs, no_docs):
    got = set_sketch.near_duplicates(odd_frame).collect()
    assert sorted(map(tuple, got)) == sorted(plain_classes([r[:2] for r in odd_docs]))
    assert set_sketch.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("leaf", [set_sketch.LEAF, 16])
def test_groups_around_the_threshold(spark, monkeypatch, leaf):
    """Made-up groups whose texts share 60% to 100% of their triples, chains of
    slowly changing texts, and ids that carry two texts."""
    monkeypatch.setattr(set_sketch, "LEAF", leaf)
    rng = random.Random(3)
    words, rows = [f"w{i}" for i in range(3000)], []
    for changes in (0, 1, 2, 3, 5, 8, 12, 20) * 2:
        base = rng.choices(words, k=rng.randint(150, 400))
        for _ in range(rng.choice([5, 40])):
            text = list(base)
            for _ in range(changes):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows), " ".join(text)))
    text = rng.choices(words, k=200)
    for _ in range(40):
        text = text[4:] + rng.choices(words, k=4)
        rows.append((len(rows), " ".join(text)))
    rng.shuffle(rows)
    expected = plain_classes(rows)
    got = set_sketch.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert 100 < len({e[2] for e in expected}) < len(rows) - 100


def test_one_id_with_two_texts(spark):
    one, two = " ".join(f"a{i}" for i in range(50)), " ".join(f"b{i}" for i in range(50))
    rows = [(1, one), (1, two), (5, one + " end"), (7, two + " end"), (None, one), (None, None)]
    got = set_sketch.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [
        (1, 48, 1), (1, 48, 1), (5, 49, 1), (7, 49, 1), (None, 48, 1), (None, 0, None)]))


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(7)
    for share in (0.2, 0.6, 0.85, 0.95):
        n = 2000
        common = rng.integers(0, 1 << 63, int(n * share), np.uint64)
        own = rng.integers(0, 1 << 63, (2, (n - len(common)) // 2), np.uint64)
        sets = [np.append(common, o) for o in own]
        a, b, both = (np.frombuffer(set_sketch.sketch(s), np.uint8) for s in (*sets, np.concatenate(sets)))
        assert (np.maximum(a, b) == both).all()
        possible, estimate = set_sketch.may_link(
            np.array([len(sets[0])]), np.array([len(sets[1])]), np.array([(a > b).sum()]),
            np.array([(a < b).sum()]), len(a), 0.85)
        assert abs(estimate[0] - share) < 0.1 and possible[0] == (share > 0.8)
