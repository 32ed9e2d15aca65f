"""Exact copies against grouping by text in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martsmith.llm import exact_dedup
from martsmith.llm.exact_dedup import find_copies
from martsmith.llm.text import read_table
from martsmith.session import run_folder
from tests.llm.rows import by_id, documents


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def expected(texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[plain(t)].append(i)
    keep = {k: min(ids, key=lambda i: (-len(texts[i] or ""), i)) for k, ids in groups.items()}
    return {i: (keep[plain(t)], len(groups[plain(t)]), keep[plain(t)] == i) for i, t in texts.items()}


def answers(rows):
    return {i: (r.keep_id, r.group_size, r.kept) for i, r in rows.items()}


ODD = {1: None, 2: "", 3: " \t\n\x0b\x0c\r", 4: "a b", 5: "ab", 6: "a  b", 7: "a\u00a0b", 8: "\U0001f600 x", 9: "\U0001f600x ",
       10: "x" * 300_000, 11: "x " * 300_000, 12: "A b", 13: "c", 14: "c"}


def test_documents_equal_brute_force(spark, sf001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}
    rows = by_id(exact_dedup.document_copies(spark, sf001))
    assert answers(rows) == expected(texts)
    assert all(r.text_sha256 == hashlib.sha256(plain(texts[i]).encode()).hexdigest() for i, r in rows.items())


def test_odd_texts(spark):
    docs = documents(spark, ODD).withColumnRenamed("lang", "digest").withColumnRenamed("source", "keeper")
    assert answers(by_id(find_copies(docs))) == expected(ODD)
    assert find_copies(documents(spark, {})).collect() == []


@pytest.mark.parametrize("digest", [lambda t: F.substring(F.sha2(t, 256), 1, 1), lambda t: F.lit("same")])
def test_texts_that_share_a_digest_are_told_apart(spark, digest):
    assert answers(by_id(find_copies(documents(spark, ODD), digest=digest))) == expected(ODD)


def test_state_carries_over_to_later_documents(spark):
    folder = run_folder(spark, "test_exact_dedup")
    first = {i: t for i, t in ODD.items() if i % 2}
    assert answers(by_id(find_copies(documents(spark, first), folder, batch_bytes=1))) == expected(first)
    assert answers(by_id(find_copies(documents(spark, ODD), folder, batch_bytes=1))) == expected(ODD)


def test_repeated_rows_and_missing_ids(spark):
    rows = find_copies(documents(spark, [(1, "a"), (1, "a"), (None, "b"), (None, "b "), (2, "c")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in rows) == [
        (0, 0, 2), (0, 0, 2), (1, 1, 2), (1, 1, 2), (2, 2, 1)]


def test_later_documents_without_ids_count_by_their_text(spark):
    folder = run_folder(spark, "test_exact_dedup")
    find_copies(documents(spark, [(None, "a"), (1, "b")]), folder).collect()
    rows = find_copies(documents(spark, [(None, "a"), (1, "b"), (None, "c"), (None, "b")]), folder).collect()
    assert sorted((r.doc_id or 0, r.group_size, r.digest) for r in rows) == sorted(
        (i, n, hashlib.sha256(t.encode()).hexdigest()) for i, n, t in [(0, 1, "a"), (0, 1, "c"), (0, 2, "b"), (1, 2, "b")]
    )
