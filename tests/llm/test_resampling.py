"""Resampling towards a target, against plain loops over words; small texts are made up."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from hypothesis import given, settings
from hypothesis import strategies as st

from martsmith.llm.resampling import Features, resample, resampled_documents
from martsmith.llm.text import read_table
from tests.llm.rows import by_id, documents


def buckets(text, features=Features()):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, features.longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % features.buckets for run in runs]


def expected(texts, target, features=Features(), percent=10):
    found = {i: buckets(t, features) for i, t in texts.items()}
    own = Counter(b for _, all_of in found.values() for b in all_of)
    wanted = Counter(b for t in target for b in buckets(t, features)[1])
    n, m = own.total() + features.buckets, wanted.total() + features.buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * n / ((own[b] + 1) * m))) for b in own}
    rows = {}
    for i, (n_words, all_of) in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in all_of)
        rows[i] = [len(all_of), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((-rows[i][2], i) for i, (n_words, _) in found.items() if n_words >= 20)
    for rank, (_, i) in enumerate(able[: percent * len(able) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


def answers(df):
    return {i: tuple(r)[1:] for i, r in by_id(df).items()}


def test_every_document(spark, sf001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}
    target = [r.text for r in read_table(spark, sf001, "benchmark").collect()]
    assert answers(resampled_documents(spark, sf001)) == expected(texts, target)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("aB0é .\x00\n", max_size=30)), min_size=1, max_size=6), st.integers(1, 4))
def test_features_of_joined_texts(texts, longest):
    features = Features(longest, 50)
    document, bucket, n_words = features.find([None if t is None else t.encode() for t in texts])
    for i, text in enumerate(texts):
        n, all_of = buckets(text, features)
        assert (n_words[i], Counter(bucket[document == i].tolist())) == (n, Counter(all_of))


def test_runs_of_words_and_ties(spark):
    features = Features(3, 500)
    texts = {i: " ".join(["same"] * 25) if i % 3 else f"word{i} and more of it " * 5 for i in range(60)}
    texts |= {100: None, 101: "", 102: "too short", 103: "\x00 . "}
    docs = documents(spark, texts).withColumnRenamed("lang", "score").withColumnRenamed("source", "rank")
    target = documents(spark, {1: "more of it", 2: None})
    assert answers(resample(docs, target, 50, features=features)) == expected(texts, ["more of it", None], features, 50)


def test_empty_tables_and_repeated_ids(spark):
    docs = documents(spark, [(5, "a b " * 10)] * 3 + [(None, "c d " * 10)])
    nothing = docs.limit(0)
    assert resample(nothing, docs).count() == 0
    assert sorted(r["rank"] for r in resample(docs, nothing, 100).collect()) == [1, 2, 3, 4]
    assert {r["rank"] for r in resample(docs, docs, 10).collect()} == {None}
