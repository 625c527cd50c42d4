"""Token ids against the tokenizers library, and exact round trips."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from innflow.llm import bpe, queries

LIBRARY = Tokenizer.from_str(queries.vocabulary())
OWN = bpe.ByteBpe(queries.vocabulary())


def encode(text, piece):
    return [i for ids in OWN.encode(text[k:k + piece] for k in range(0, len(text), piece)) for i in ids]


def same(text, piece):
    expected = LIBRARY.encode(text, add_special_tokens=False).ids
    assert encode(text, piece) == expected
    assert "".join(OWN.decode([[i] for i in expected])) == LIBRARY.decode(expected, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "e", " ", "  ", "\n", "\t", "é", "ÃÂ", "-", "=", "1", "'s", "'re", "😀", "the",
                                 "<|endoftext|>", "<|endo", "\u3000", "\x1c", "_"]), max_size=60),
       st.integers(1, 30))
def test_pieces_of_any_size(parts, piece):
    same("".join(parts), piece)


@pytest.mark.parametrize("letters", [["a"], ["a", "b"], ["="], ["-", "="], [" "], ["ÃÂ"], ["1", "0"], [" ", "\n"],
                                     ["the", "in", "g"]])
def test_words_longer_than_a_block(monkeypatch, letters):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 300)
    rng = random.Random(3)
    for end in ("", " y", "\n", "<|endoftext|>"):
        text = "x " + "".join(rng.choices(letters, k=rng.randint(900, 2500))) + end
        same(text, rng.randint(1, 500))


def test_bytes_that_are_no_text():
    ids = [[OWN.first[b]] for b in (0xC3, 0x28, 0xF0, 0x9F, 0x98, 0x80, 0xE2, 0x82)]
    assert "".join(OWN.decode(ids)) == "\ufffd(😀\ufffd"


def test_every_document(odd_frame, odd_docs, no_docs):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text, *_ in odd_docs:
        ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), digest(",".join(map(str, ids))), digest(text or "")))
    got = bpe.encode_round_trip(odd_frame, queries.vocabulary()).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert bpe.encode_round_trip(no_docs, queries.vocabulary()).count() == 0


def test_token_ids_of_every_document(odd_frame, odd_docs, no_docs):
    """Whole ids in numbered parts, also of rows that share an id."""
    docs = [*odd_docs, (500, "another text", *odd_docs[-1][2:])]
    frame = odd_frame.unionByName(odd_frame.sparkSession.createDataFrame(docs[-1:], odd_frame.schema))
    texts = {}
    for doc_id, digest, part, ids in bpe.encode_texts(frame, queries.vocabulary(), part_ids=1000).collect():
        assert len(ids) <= 1000
        texts.setdefault((doc_id, digest), {}).setdefault(part, []).append(ids)
    assert len(texts) == len({(r[0], r[1]) for r in docs}) and max(map(len, texts.values())) > 30
    for doc_id, text, *_ in docs:
        parts = texts[doc_id, hashlib.sha256((text or "").encode()).hexdigest()]
        ids = [i for part in sorted(parts) for i in parts[part][0]]
        assert ids == LIBRARY.encode(text or "", add_special_tokens=False).ids
    assert bpe.encode_texts(no_docs, queries.vocabulary()).count() == 0


def test_pipeline_ends_with_token_ids(odd_frame, odd_docs):
    name, last = corpus_pipeline.STAGES[-1]
    rows = last(odd_frame.sparkSession, odd_frame, "").where("doc_id < 60").collect()
    assert {r["doc_id"]: "".join(OWN.decode([r["ids"]])) for r in rows} == {r[0]: r[1] for r in odd_docs[:60]}
