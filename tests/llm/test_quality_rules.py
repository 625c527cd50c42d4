"""Measures against a plain count, and a cascade whose order doesn't matter."""

import re
from collections import Counter

from innflow.llm import quality_rules as q


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    count, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if count[window] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered), failed)


def test_measures_equal_plain_counts(odd_frame, odd_docs):
    got = sorted(map(tuple, q.judge(odd_frame).collect()))
    expected = sorted((r[0], *plain_measures(r[1])) for r in odd_docs)
    assert [g[:-1] for g in got] == expected
    assert not any(kept for *_, failed, kept in got if failed)


def test_no_documents(no_docs):
    assert q.judge(no_docs).count() == 0


def test_junk_goes_and_prose_stays():
    prose = " ".join(f"word{i} and so" for i in range(60)).encode()
    assert not any(rule(q.Text(prose)) for rule in q.RULES)
    assert q.symbol_heavy(q.Text(b"buy*** now### " * 40))
    assert q.shouting(q.Text(b"LOUD WORDS only " * 40))
    assert q.repeated_lines(q.Text(b"same line\n" * 5))
    assert q.one_word_rules(q.Text(b"spam spam and " * 20))
    assert q.odd_word_length(q.Text(b"a b c d " * 20))


def test_cheap_and_strict_rules_run_first():
    measured = {"shouting": (1.0, 10), "symbol_heavy": (0.1, 10), "repeated_lines": (5.0, 0)}
    rules = (q.repeated_lines, q.shouting, q.symbol_heavy)
    assert q.ordered(rules, measured) == (q.symbol_heavy, q.shouting, q.repeated_lines)
