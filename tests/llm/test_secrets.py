"""Spans against Python's regular expressions.  All credentials here are made up."""

import re

from innflow.llm import secrets

ASSIGN = re.compile(r"""((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
KEY = "AKIA" + "Z9" * 8
TEXTS = [None, "", "nothing", f"é😀 {KEY} and {KEY}x", 'Token = "abcdefgh1" token:short', "api_key='" + "0f" * 20 + "'",
         'secret="token" : abcdefghijk', "PASSWORD:=x password=password=12345678", "AKIA AKIAAKIA" + "A" * 9,
         "a\x01b token=abcdefghij\x01", "0123456789abcdef" * 3 + "g" + "ab" * 15, "ghp_" + "aB3" * 12,
         "token=" + "q1w2e3r4 " * 3 + "\n" * 5 + "secret: q1w2e3r4", "token=sharedvalue", "x " * 30_000 + KEY]


def plain(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    names = ("assign", "access", "hex")
    return ",".join(f"{names[k]}:{a}:{b}" for a, k, b in sorted(spans))


def test_spans_and_owners(spark):
    rows = [(i, t, "one", "x") for i, t in enumerate(TEXTS)]
    rows += [(100 + i, "token=sharedvalue", f"owner{i}", "x") for i in range(5)]
    rows += [(200, TEXTS[3], None, "x"), (200, TEXTS[3], None, "x"), (None, "token=abcdefghij", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kind string")
    got = secrets.find_secrets(docs).collect()
    assert sorted((str(r["doc_id"]), r["base_spans"]) for r in got) == sorted((str(i), plain(t)) for i, t, *_ in rows)
    for r in got:
        for kind in ("assign", "access", "hex"):
            assert r[f"n_{kind}"] == r["base_spans"].count(f"{kind}:")
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[11]["spans"] == "issued:0:40" and by_id[11]["base_spans"] == ""
    assert (by_id[13]["n_live"], by_id[13]["n_examples"]) == (0, 1)      # six owners share it
    assert (by_id[4]["n_assign"], by_id[4]["n_live"]) == (1, 1)
    assert secrets.find_secrets(docs.limit(0)).count() == 0
