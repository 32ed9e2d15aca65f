"""Byte-level encoding against the tiktoken library, and round trips; texts are made up."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from martsmith.llm.byte_bpe import PATTERN, ByteBpe, decode_ids, document_round_trips, encode_texts, ranks_path
from martsmith.llm.text import read_table
from tests.llm.rows import by_id, documents


@pytest.fixture(scope="module")
def reference():
    with open(ranks_path(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(ranks_path())


def same(bpe, reference, texts):
    ids = bpe.encode(texts)
    assert [i.tolist() for i in ids] == [reference.encode_ordinary(t or "") for t in texts]
    assert bpe.decode(ids) == [(t or "").encode() for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=60), st.text("aeinst' \n.é1", max_size=400)), max_size=5))
def test_any_texts(bpe, reference, texts):
    same(bpe, reference, texts)


def test_long_pieces(bpe, reference):
    r = random.Random(3)
    runs = [c * n for c in "=- a\n0" for n in (255, 256, 257, 5_000)]
    mixed = ["".join(r.choices(letters, k=3_000)) for letters in ("ab", "ACGT", "the", "日本語", "-=", "etaoinshrdlu")]
    same(bpe, reference, [*runs, *mixed, " ".join(mixed)])


def test_ids_of_part_of_a_character(bpe):
    ids = bpe.encode(["☃"])[0]
    first, rest = bpe.decode([ids[:1], ids[1:]])
    assert len(ids) > 1 and first and rest and first + rest == "☃".encode()


def test_every_document(spark, sf001, reference):
    got = by_id(document_round_trips(spark, sf001))
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf001, "documents").collect()}
    assert set(got) == set(texts)
    for doc_id, text in texts.items():
        ids = np.array(reference.encode_ordinary(text), "<u4")
        digests = hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()
        assert tuple(got[doc_id])[1:] == (len(ids), *digests)


def test_odd_rows(spark, bpe):
    docs = documents(spark, [(1, None), (1, ""), (None, "a b"), (3, "word " * 50_000), (3, "x")])
    docs = docs.withColumnRenamed("lang", "ids").withColumnRenamed("source", "content")
    back = decode_ids(encode_texts(docs, bpe), bpe)
    texts = sorted((r.doc_id or 0, bytes(r.content).decode()) for r in back.collect())
    assert texts == [(0, "a b"), (1, ""), (1, ""), (3, "word " * 50_000), (3, "x")]
    assert decode_ids(encode_texts(docs.limit(0), bpe), bpe).count() == 0
