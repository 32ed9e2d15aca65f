"""Secret spans against the rules run one by one by Python's regular expressions.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martsmith.llm import secrets
from martsmith.llm.automaton import compile_patterns
from martsmith.llm.secrets import BASE_RULES, MORE_RULES, Scanner, find_secrets
from martsmith.llm.text import read_table
from tests.llm.rows import by_id, documents

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
BASE = Scanner(BASE_RULES)


def base_spans(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def joined(spans):
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in spans)


def test_documents_equal_single_patterns(spark, sf001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}
    rows = by_id(secrets.document_secrets(spark, sf001))
    assert rows.keys() == texts.keys()
    assert sum(r.n_assign + r.n_access + r.n_hex for r in rows.values()) > 0
    for i, text in texts.items():
        spans = base_spans(text)
        assert rows[i].base_sha256 == hashlib.sha256(joined(spans).encode()).hexdigest()
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == [sum(k == j for _, k, _ in spans) for j in range(3)]
        assert set(filter(None, joined(spans).split(","))) <= set(rows[i].spans.split(","))


PARTS = ["password", "secret", "TOKEN", "api_key", "apikey", "passwd", "=", ":", " ", '"', "'", "AKIA", "A1B2C3D4E5F6G7H8",
         "0123456789abcdef", "deadbeef", "x", "é", "\n", "abc", "-", "=="]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_any_mix_equals_single_patterns(text):
    data = text.encode()
    place = secrets._characters(data, BASE.scan(data))
    assert [(place[s], k, place[e]) for s, k, e in BASE.scan(data)] == base_spans(text)


@pytest.mark.parametrize("text, kind", [
    ("-----BEGIN RSA PRIVATE KEY-----", "private_key"),
    ("use ghp_" + "a1B2" * 9, "github"),
    ("xoxb-123456789012-abcdefgh", "slack"),
    ("postgres://me:pass.word@host/db", "url_login"),
])
def test_further_kinds(spark, text, kind):
    assert kind in [s.kind for s in find_secrets(documents(spark, {1: text}), BASE_RULES + MORE_RULES).first().spans]


def test_odd_texts(spark):
    texts = {1: None, 2: "", 3: "é\U0001f600 password=abcdef1", 4: "f" * 300_000, 5: "token=key secret=token: abcdefgh"}
    docs = documents(spark, texts).withColumnRenamed("lang", "spans")
    rows = by_id(find_secrets(docs.union(docs), BASE_RULES))
    for i, text in texts.items():
        assert ",".join(f"{s.kind}:{s.start}:{s.end}" for s in rows[i].spans) == joined(base_spans(text))
    assert find_secrets(documents(spark, {}), BASE_RULES).collect() == []


def test_automaton_is_minimal():
    # Ends in "ab": the start, after a, after ab.
    assert len(compile_patterns(["ab|[a]b"], search=True).accepts) == 3
    assert compile_patterns(["x{2,3}y?"]).moves.shape == (6, 256)
