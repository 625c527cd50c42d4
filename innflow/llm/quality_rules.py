"""Quality rules as a short-circuit cascade.

Each rule may reject a text.  What a rule costs and how much it rejects is
measured on a sample, and rules run in the order of rejections per second, so
that most bad texts leave after a cheap rule.  The verdict doesn't depend on
the order: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.llm.labels import sample
from innflow.llm.text import id_field, map_texts

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\f\r"


class Text:
    """A whole text and its measures, each computed when a rule first asks for it."""

    def __init__(self, data: bytes):
        self.data = data
        self.words = data.split()

    @cached_property
    def word_chars(self) -> int:
        """Code points in words: all but those of spaces."""
        return len(self.data.decode("utf-8", "replace")) - sum(map(self.data.count, map(_byte, SPACES)))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.data.count, map(_byte, SYMBOLS)))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines with a word."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def word_ids(self) -> np.ndarray:
        """A number for each word, equal for equal words."""
        known: dict[bytes, int] = {}
        return np.array([known.setdefault(w, len(known)) for w in self.words], np.int64)

    @cached_property
    def n_repeat_words(self) -> int:
        """Words covered by 3-word windows that occur twice or more."""
        ids = self.word_ids
        if len(ids) < 4:
            return 0
        size = int(ids.max()) + 1
        pairs = ids[:-1] * size + ids[1:]
        if size > 2_000_000:      # keeps the combined number within 64 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, window, count = np.unique(pairs[:-1] * size + ids[2:],
                                     return_inverse=True, return_counts=True)
        again = count[window] > 1
        covered = np.zeros(len(ids), bool)
        for i in range(3):
            covered[i:len(ids) - 2 + i] |= again
        return int(covered.sum())

    @property
    def base_failed(self) -> bool:
        """Under 50 words, or over half of them in repeated windows."""
        return len(self.words) < 50 or 100 * self.n_repeat_words > 50 * len(self.words)


def _byte(b: int) -> bytes:
    return bytes([b])


def symbol_heavy(t: Text) -> bool:
    """A symbol for every second word or more."""
    return 2 * t.n_symbols >= len(t.words)


def shouting(t: Text) -> bool:
    """More than half of the ASCII letters are capitals."""
    capitals = len(t.data) - len(t.data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    small = len(t.data) - len(t.data.translate(None, b"abcdefghijklmnopqrstuvwxyz"))
    return capitals > small


def repeated_lines(t: Text) -> bool:
    """More than half of the lines with a word repeat an earlier one."""
    return 2 * t.n_dup_lines > len(t.lines)


def one_word_rules(t: Text) -> bool:
    """One word makes up more than a third of the text."""
    return len(t.words) > 0 and 3 * int(np.bincount(t.word_ids).max()) > len(t.words)


def odd_word_length(t: Text) -> bool:
    """Words are under 2 or over 20 characters long on average."""
    return not 2 * len(t.words) <= t.word_chars <= 20 * len(t.words)


Rule = Callable[[Text], bool]
RULES: tuple[Rule, ...] = (repeated_lines, one_word_rules, odd_word_length, shouting, symbol_heavy)


def measure(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
            text_col: str = "text", rows: int = 2_000) -> dict[str, tuple[float, int]]:
    """Seconds spent and texts rejected by each rule alone, over about ``rows`` texts."""
    def run(batches):
        spent = {r.__name__: [0.0, 0] for r in rules}
        for batch in batches:
            for data in batch["text"]:
                for rule in rules:
                    text = Text(bytes(data or b""))
                    start = time.perf_counter()
                    spent[rule.__name__][1] += bool(rule(text))
                    spent[rule.__name__][0] += time.perf_counter() - start
        yield pd.DataFrame([(k, *v) for k, v in spent.items()],
                           columns=["rule", "seconds", "rejected"])

    taken = sample(docs, id_col, rows).select(F.col(text_col).cast("binary").alias("text"))
    spent = (taken.mapInPandas(run, "rule string, seconds double, rejected long")
             .groupBy("rule").agg(F.sum("seconds"), F.sum("rejected")).collect())
    return {r[0]: (r[1], r[2]) for r in spent}


def ordered(rules: tuple[Rule, ...], measured: dict[str, tuple[float, int]]) -> tuple[Rule, ...]:
    """Most rejections per second first; a rule that rejected nothing ranks by cost alone."""
    def rate(rule: Rule) -> float:
        seconds, rejected = measured.get(rule.__name__, (0.0, 0))
        return (rejected + 0.01) / (seconds + 1e-9)
    return tuple(sorted(rules, key=rate, reverse=True))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Measures and verdict of every whole text.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``.  Null and empty texts have no words
    and fail.  Repeated rows are judged alike; other columns are not read.
    """
    cascade = ordered(rules, measure(docs, rules, id_col, text_col))

    def work(rows):
        for doc_id, data in rows:
            t = Text(data)
            failed = t.base_failed
            kept = not failed and not any(rule(t) for rule in cascade)
            yield (doc_id, len(t.words), t.word_chars, t.n_symbols, t.n_dup_lines,
                   t.n_repeat_words, failed, kept)

    return map_texts(docs, id_col, text_col,
                     f"{id_field(docs, id_col)},n_words long,word_chars long,n_symbols long,"
                     "n_dup_lines long,n_repeat_words long,base_failed boolean,kept boolean", work)
