"""Fill-in-the-middle examples against plain slicing, and restored again."""

import hashlib
import random

import pytest

from innflow.llm.fill_in_middle import UNIT, SkipList, restored, transform


def plain(doc_id, text, seed=42):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text or "")
    assert "".join(units) == (text or "")
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text or ""
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("n", [0, 1, 15, 16, 17, 256, 257, 5000])
def test_every_rank_is_reached(n):
    rng = random.Random(n)
    text = "".join("é" * rng.randint(1, 4) + " " * rng.randint(1, 3) for _ in range(n))
    units = SkipList(text)
    ends = [0]
    for unit in UNIT.findall(text):
        ends.append(ends[-1] + len(unit))
    assert units.size == len(ends) - 1
    assert [units.reach(r) for r in range(len(ends))] == ends


def test_examples(spark, odd_frame, odd_docs, no_docs):
    marked = [(i, f"some {t} text with markers of its own", "", "", 0, 0, 0.0, "", 0, "", 0)
              for i, t in enumerate(["<P>", "<S>", "<M>", "<<P", "<S", "M>", ">", "< S >"] * 4, 1000)]
    marked.append((None, "a text without an id", *marked[0][2:]))
    rows = odd_docs + marked
    docs = odd_frame.union(spark.createDataFrame(marked, odd_frame.schema))
    made = transform(docs)
    got = made.select("*", restored(made["output"], made["form"]).alias("back")).collect()
    expected = sorted((repr(r[0]), *plain(r[0], r[1]), r[1] or "") for r in rows)
    assert sorted((repr(r[0]), *r[1:]) for r in got) == expected
    assert {r["form"] for r in got} == {"plain", "spm", "psm"}
    assert transform(no_docs).count() == 0
