"""Packed sequences give back every document's ids, and subset sums equal trying all choices."""

from __future__ import annotations

import zlib
from collections import defaultdict
from functools import cache
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martsmith.llm.packing import CAPACITY, fullest, pack, packed_documents
from martsmith.llm.text import lean, read_table
from martsmith.llm.tokens import WordTokenizer, tokenizer_path
from tests.llm.rows import documents


@cache
def _whole():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture
def plain():
    return _whole()


def check(rows, texts, plain, capacity=CAPACITY):
    """``texts``: (doc_id, text), ids unique."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == {i for i, _ in texts}
    for i, text in texts:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity and at & at - 1 == 0  # no padding at all


def test_documents_come_back_whole(spark, sf001, plain):
    texts = [(r.doc_id, r.text) for r in read_table(spark, sf001, "documents").collect()]
    check(packed_documents(spark, sf001).collect(), texts, plain)


def test_odd_texts(spark, plain):
    texts = [(1, None), (2, ""), (3, "  a  "), (4, "x" * 20_000), (5, "one, two. " * 9_000), (6, "H̱ Å <|endoftext|> it's"), (None, "b")]
    docs = documents(spark, texts).withColumnRenamed("lang", "length")
    check(pack(docs, WordTokenizer(tokenizer_path()), capacity=64, window=3).collect(), texts, plain, 64)
    assert pack(documents(spark, {}), WordTokenizer(tokenizer_path())).collect() == []
    assert len(pack(documents(spark, [(1, ""), (1, "")]), WordTokenizer(tokenizer_path())).collect()) == 2


WORDS = ["the", "The,", "THE.", "it's", "don't.", "a,b", "x.", ".", ",", "é.", "É", "3.5", "<|endoftext|>", "<|EndOfText|>.", " ", "ẖ", "ß,", "..."]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS + [" ", "\n"])).map("".join), max_size=4))
def test_word_by_word_equals_whole_texts(texts):
    plain = _whole()
    ids, bounds = WordTokenizer(tokenizer_path()).encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 12), st.integers(1, 3), max_size=4), st.integers(0, 40))
def test_subset_sums_equal_all_choices(lengths, capacity):
    chosen = fullest(lengths, capacity)
    totals = [sum(n * k for n, k in zip(lengths, ks)) for ks in product(*(range(c + 1) for c in lengths.values()))]
    assert all(chosen[n] <= lengths[n] for n in chosen)
    assert sum(n * k for n, k in chosen.items()) == max(t for t in totals if t <= capacity)


def test_tasks_leave_little_memory_behind():
    """Words are remembered for the next task, but not as objects that fill the worker process meanwhile."""
    words = [f"word{i}x" for i in range(3_000)]
    tokenizer = WordTokenizer(tokenizer_path())
    ids, bounds = tokenizer.encode(pa.array(words))
    tokenizer.stow()
    tokenizer.stow()
    assert not tokenizer._loaded[tokenizer.path][1]
    again, same = tokenizer.encode(pa.array(words[::-1]))
    assert len(tokenizer._loaded[tokenizer.path][1]) >= len(words)
    parts = lambda ids, bounds: [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert parts(again, same) == parts(ids, bounds)[::-1]


def test_arrow_gives_memory_back_after_each_result(monkeypatch):
    results, given_back = [], []
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: given_back.append(len(results))))
    for batch in lean(lambda batches: (b.slice(1) for b in batches))(iter([pa.record_batch({"n": [k, k]}) for k in range(3)])):
        results.append(batch.column(0).to_pylist())
    assert results == [[0], [1], [2]]
    assert given_back == [1, 2, 3, 3]
