"""The classifier on held-out labels, and rates that meet their targets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martsmith.llm import mixing
from martsmith.llm.mixing import DOMAINS, TARGETS, fit_rates
from martsmith.llm.text import read_table
from tests.conftest import data_dir
from tests.llm.rows import documents


def test_held_out_documents_are_told_apart(spark):
    folder = data_dir("sf0.1")
    docs = read_table(spark, folder, "documents")
    marked = mixing.labelled_domains(read_table(spark, folder, "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    rows = mixing.domain_shares(docs, *mixing.fit_domains(docs, marked.filter(~held_out))).join(marked.filter(held_out), "doc_id").collect()
    toxic = [(r.shares[2] > 0.5, r.label == 2) for r in rows]
    assert len(rows) > 500
    assert sum(a == b for a, b in toxic) / len(toxic) > 0.9
    assert sum(max(range(3), key=r.shares.__getitem__) == r.label for r in rows) / len(rows) > 0.9


def test_the_fit_takes_only_features_with_weight(spark):
    """Parts of fewer than four documents, or of all, weigh nothing; the fit's vectors need no place for them."""
    docs = documents(spark, {i: f"all {'kind' if i % 2 else 'odd'} rare{chr(97 + i)}" for i in range(12)})
    marked = spark.range(12).select(F.col("id").alias("doc_id"), ((F.col("id") + 1) % 2).cast("double").alias("label"))
    model, labels = mixing.fit_domains(docs, marked)
    assert model.stages[-1].numFeatures == 2
    rows = mixing.domain_shares(docs, model, labels).collect()
    assert len(rows) == 12 and all(r.shares[(r.doc_id + 1) % 2] > 0.9 for r in rows)


def test_document_rates_meet_the_target_weights(spark, sf001):
    rows = mixing.document_rates(spark, sf001).collect()
    total = sum(r.n_tokens for r in rows)
    assert len(rows) == read_table(spark, sf001, "documents").count()
    assert min(r.rate for r in rows) >= 0
    for name in DOMAINS:
        assert sum(r.rate * r.n_tokens * r[f"p_{name}"] for r in rows) == pytest.approx(TARGETS[name] * total, abs=0.001 * total)


def test_rates_stay_in_bounds_and_odd_rows_are_rated(spark):
    rows = [(1, 100, [1.0, 0.0]), (1, 100, [1.0, 0.0]), (None, 0, [0.5, 0.5]), (3, 100, [0.0, 1.0])]
    shared = spark.createDataFrame(rows, "doc_id long, n_tokens long, shares array<double>")
    rates = sorted((r.doc_id or 0, round(r.rate, 3)) for r in fit_rates(shared, {0: 500.0, 1: 0.0}, most=1.0).collect())
    assert rates[1:] == [(1, 1.0), (1, 1.0), (3, 0.0)] and 0 <= rates[0][1] <= 1
    assert fit_rates(shared.filter("false"), {0: 1.0, 1: 1.0}).collect() == []


def test_targets_are_met_with_most_rates_at_the_bound(spark):
    """Few documents are toxic, the others hardly; the toxic ones must answer for most of the change."""
    toxic = F.when(F.col("id") % 30 == 0, 0.9).otherwise((F.col("id") % 7 + 1) / 200)
    shared = spark.range(3000).select("id", (F.col("id") % 50 + 50).alias("n_tokens"), F.array(1 - toxic, toxic).alias("shares"))
    total = lambda df, k: df.select(F.sum(F.col("n_tokens") * F.col("shares")[k] * F.col("rate"))).first()[0]
    before = [total(shared.withColumn("rate", F.lit(1.0)), k) for k in (0, 1)]
    rated = fit_rates(shared, {0: before[0], 1: 0.6 * before[1]}, most=1.0)
    assert total(rated, 0) == pytest.approx(before[0], rel=0.01)
    assert total(rated, 1) == pytest.approx(0.6 * before[1], rel=0.03)


@pytest.mark.parametrize("marks", [[], [(1, 1, 0), (2, 1, 0)], [(1, 1, 1), (2, 0, 0), (3, 0, 0), (4, 1, 1)], [(1, 1, 0), (2, 0, 0), (9, 1, 1)]])
@pytest.mark.parametrize("n", [0, 8])
def test_missing_documents_labels_and_domains(spark, tmp_path, marks, n):
    texts = {i: ("kind words " if i % 2 else "odd signs ") * 5 for i in range(n)}
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = mixing.document_rates(spark, str(tmp_path)).collect()
    assert len(rows) == n
    domains = {2 if toxic else 1 - quality for i, quality, toxic in marks if i < n} or {0, 1, 2}
    for r in rows:
        shares = [r[f"p_{name}"] for name in DOMAINS]
        assert sum(shares) == pytest.approx(1) and r.rate >= 0
        assert {k for k, share in enumerate(shares) if share > 0} <= domains


@pytest.mark.parametrize("targets, most", [([2000.0, 500.0, 100.0], 1.0), ([9000.0, 0.0, 0.0], 2.0), ([1000.0, 1000.0, 1000.0], float("inf"))])
def test_rates_come_as_close_as_a_long_search(spark, targets, most):
    """Plain projected gradient steps over all rates at once, in the same measure of distance."""
    r = np.random.default_rng(6)
    tokens, shares = r.integers(10, 100, 80), r.dirichlet([0.6, 0.4, 0.3], 80)
    sums = (tokens[:, None] * shares).T
    scale = np.linalg.pinv((shares * tokens[:, None]).T @ shares)
    distance = lambda rates: (sums @ rates - targets) @ scale @ (sums @ rates - targets)
    rates, step = np.ones(80), 1 / np.linalg.eigvalsh(sums.T @ scale @ sums).max()
    for _ in range(50_000):
        rates = np.clip(rates - step * (sums.T @ scale @ (sums @ rates - targets)), 0, most)
    rows = [(i, int(t), s.tolist()) for i, (t, s) in enumerate(zip(tokens, shares))]
    rated = fit_rates(spark.createDataFrame(rows, "doc_id long, n_tokens long, shares array<double>"), dict(enumerate(targets)), most)
    found = np.array([x.rate for x in sorted(rated.collect())])
    assert found.min() >= 0 and found.max() <= most
    assert distance(found) <= distance(rates) * 1.02 + 0.001 * distance(np.zeros(80))
