"""Byte-pair encoding and decoding as streaming transducers.

Encoding reads a text in pieces and emits token ids as soon as they are
*stable*: no later input can change them.  Two bounds make that possible.

* The split pattern decides a word's end from the next few characters.
* Within one very long word, a boundary between two tokens can only be
  removed by a chain of merges that reaches it from the right.  The longest
  such chain over the merge list is its *sufficient lookahead*, computed once
  per vocabulary; a boundary followed by that many bytes is final.

Memory is therefore constant however long a text, or a word in it, may be.
Decoding feeds token bytes to an incremental UTF-8 state machine, which holds
back the bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import regex
from pyspark.sql import DataFrame

from innflow.llm.text import id_field, map_texts

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RUNS = [regex.compile(p) for p in (r"\p{L}+", r"\p{N}+", r"[^\s\p{L}\p{N}]+", r"\s+")]
SPLIT_LOOKAHEAD = 4       # characters after a word's end that can still move it
BLOCK_CHARS = 1 << 16     # text read at a time
CACHED_WORDS = 1_000_000  # words whose ids a Python worker remembers
PART_IDS = 1 << 16        # most ids in one row


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE vocabulary in the tokenizers library's JSON layout."""

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        letters = _byte_letters()
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.bytes_of |= {i: text.encode() for text, i in self.specials.items()}
        self.first = [0] * 256
        for letter, byte in letters.items():
            self.first[byte] = vocab[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.parts = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        self.rank = {(a, b): r for r, (a, b, _) in enumerate(self.parts)}
        self.lookahead = self._sufficient_lookahead()
        self.window = 2 * self.lookahead + max(map(len, self.bytes_of.values()))
        self.special = (regex.compile("|".join(map(regex.escape, self.specials)))
                        if self.specials else None)
        self.hold = SPLIT_LOOKAHEAD + max(map(len, self.specials), default=0)
        self.cache: dict[str, tuple[int, ...]] = {}
        self.cached_words = cached_words

    def _sufficient_lookahead(self) -> int:
        """Most bytes right of a token boundary that decide whether it stays.

        Merge ``r`` joins its left part with ``right`` at a boundary if
        ``right`` forms there, for which its bytes must be seen, and if no
        earlier merge takes a piece of ``right``'s end for a token further
        right, which depends on as many bytes as that merge needs itself.
        """
        made = {ab: (r, b) for r, (_, b, ab) in reversed(list(enumerate(self.parts)))}
        ranks: dict[int, list[int]] = {}    # by left part: merges in order ...
        reach: dict[int, list[int]] = {}    # ... and the furthest need so far
        longest = 0
        for r, (left, right, _) in enumerate(self.parts):
            further, piece, until = 0, right, r
            while True:
                if piece in ranks:
                    k = bisect_left(ranks[piece], until)
                    further = max(further, reach[piece][k - 1] if k else 0)
                if piece not in made:
                    break
                until, piece = made[piece]
            need = len(self.bytes_of[right]) + further
            ranks.setdefault(left, []).append(r)
            so_far = reach.setdefault(left, [])
            so_far.append(max(need, so_far[-1] if so_far else 0))
            longest = max(longest, need)
        return longest

    def merge(self, data: bytes) -> list[int]:
        """Token ids of one word: the leftmost of the lowest-ranked pairs merges first."""
        ids = list(map(self.first.__getitem__, data))
        rank, none = self.rank.get, len(self.parts)
        ranks = list(map(rank, zip(ids, ids[1:]), repeat(none)))
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            ids[at] = self.parts[best][2]
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank((ids[at - 1], ids[at]), none)
            if at < len(ranks):
                ranks[at] = rank((ids[at], ids[at + 1]), none)
        return ids

    def _stable(self, data: bytes) -> tuple[list[int], bytes]:
        """The stable ids at the start of an unfinished word, and its other bytes."""
        out: list[int] = []
        while len(data) >= self.window:
            done = 0
            for i in self.merge(data[:self.window]):
                if done + len(self.bytes_of[i]) + self.lookahead > self.window:
                    break
                out.append(i)
                done += len(self.bytes_of[i])
            data = data[done:]
        return out, data

    def _word(self, word: str) -> tuple[int, ...]:
        out, rest = self._stable(word.encode())
        ids = (*out, *self.merge(rest))
        if len(word) <= 40:
            if len(self.cache) >= self.cached_words:
                self.cache.clear()
            self.cache[word] = ids
        return ids

    def _ids(self, words: list[str]) -> list[int]:
        known, word = self.cache.get, self._word
        return list(chain.from_iterable([known(w) or word(w) for w in words]))

    def encode(self, pieces: Iterable[str]) -> Iterator[list[int]]:
        """Ids of a text that arrives in pieces, in lists as they become stable."""
        text, run, tail = "", None, b""
        for piece in pieces:
            text += piece
            while self.special and (hit := self.special.search(text)):
                yield from self._finish(text[:hit.start()], run, tail)
                yield [self.specials[hit.group()]]
                text, run, tail = text[hit.end():], None, b""
            limit = len(text) - self.hold
            if limit <= 0:
                continue
            if run:
                end = self._run_end(text, run)
                ids, tail = self._stable(tail + text[:min(end, limit)].encode())
                yield ids
                text = text[min(end, limit):]
                if end > limit:
                    continue
                yield self.merge(tail)
                run, tail = None, b""
                limit = len(text) - self.hold
            words = SPLIT.findall(text)
            used = len(text)
            while words and used > limit:
                used -= len(words.pop())
            yield self._ids(words)
            text = text[used:]
            if len(text) > BLOCK_CHARS:   # one word that is longer than a block
                run = next(r for r in RUNS if r.match(text, 1))
                cut = len(text) - self.hold
                ids, tail = self._stable(text[:cut].encode())
                yield ids
                text = text[cut:]
        yield from self._finish(text, run, tail)

    @staticmethod
    def _run_end(text: str, run: regex.Pattern) -> int:
        """Where a long word goes on to; the last space before a word belongs to that word."""
        hit = run.match(text)
        end = hit.end() if hit else 0
        return end - 1 if run is RUNS[3] and 0 < end < len(text) else end

    def _finish(self, text: str, run: regex.Pattern | None, tail: bytes) -> Iterator[list[int]]:
        if run:
            end = self._run_end(text, run)
            ids, tail = self._stable(tail + text[:end].encode())
            yield ids
            yield self.merge(tail)
            text = text[end:]
        yield self._ids(SPLIT.findall(text))

    def decode(self, ids: Iterable[list[int]]) -> Iterator[str]:
        """Text of id lists; bytes of an unfinished character wait for the next list,
        and bytes that are no UTF-8 become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for part in ids:
            yield machine.decode(b"".join(map(self.bytes_of.__getitem__, part)))
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=2)
def load(definition: str, cached_words: int = CACHED_WORDS) -> ByteBpe:
    return ByteBpe(definition, cached_words)


def blocks(text: str) -> Iterator[str]:
    return (text[i:i + BLOCK_CHARS] for i in range(0, len(text), BLOCK_CHARS))


def in_parts(ids: Iterable[list[int]], size: int) -> Iterator[list[int]]:
    """The same ids in lists of ``size`` and a last one with the rest; one empty list if there are none."""
    held: list[int] = []
    for found in ids:
        held += found
        while len(held) > size:
            yield held[:size]
            held = held[size:]
    yield held


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id",
                 text_col: str = "text", part_ids: int = PART_IDS, cached_words: int = 300_000) -> DataFrame:
    """The token ids of each whole text: its id, ``text_sha256, part, ids``.

    A text with more than ``part_ids`` ids has several rows, numbered from 0 and
    one after another; null and empty texts have one row without ids.  Texts that
    share an id are told apart by their digest.  Workers hold lists of ids here, so they
    remember fewer words (``cached_words``) than for digests alone.  ``definition`` is the text of
    the vocabulary's JSON file, so executors need no file of their own.
    """
    def work(rows):
        bpe = load(definition, cached_words)
        for doc_id, data in rows:
            digest = hashlib.sha256(data).hexdigest()
            ids = bpe.encode(blocks(data.decode("utf-8", "replace")))
            for part, found in enumerate(in_parts(ids, part_ids)):
                yield doc_id, digest, part, found

    return map_texts(docs, id_col, text_col,
                     f"{id_field(docs, id_col)},text_sha256 string,part int,ids array<int>", work,
                     batch_rows=100)


def encode_round_trip(docs: DataFrame, definition: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode each whole text, decode the ids again, and return digests of both.

    Null and empty texts have no tokens; repeated ids and rows stay as they
    are; other columns are not read.  ``definition`` is the text of the
    vocabulary's JSON file, so executors need no file of their own.
    """
    def work(rows):
        bpe = load(definition)
        number = [str(i) for i in range(max(bpe.bytes_of) + 1)]
        for doc_id, data in rows:
            n, ids_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()

            def emitted():
                nonlocal n
                for ids in bpe.encode(blocks(data.decode("utf-8", "replace"))):
                    if ids:
                        joined = ",".join(map(number.__getitem__, ids))
                        ids_hash.update(f",{joined}".encode() if n else joined.encode())
                        n += len(ids)
                        yield ids

            for part in bpe.decode(emitted()):
                text_hash.update(part.encode())
            yield doc_id, n, ids_hash.hexdigest(), text_hash.hexdigest()

    return map_texts(docs, id_col, text_col,
                     f"{id_field(docs, id_col)},n_tokens long,ids_sha256 string,decoded_sha256 string", work)
