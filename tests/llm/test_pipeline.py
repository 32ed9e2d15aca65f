"""The stages in a row: what must go goes, and nothing else does."""

from __future__ import annotations

import corpus_pipeline
from martsmith.llm import mixing
from martsmith.llm.text import read_table
from tests.conftest import data_dir
from tests.llm.rows import documents


def test_stages_over_the_documents(spark, sf001, monkeypatch):
    seen = [read_table(spark, sf001, "documents")]
    keep = corpus_pipeline.written
    monkeypatch.setattr(corpus_pipeline, "written", lambda df, purpose: seen.append(keep(df, purpose)) or seen[-1])
    packed = corpus_pipeline.run(spark, sf001)
    raw, good, distinct, dissimilar, mixed = (d.collect() for d in seen[:5])
    assert len(seen) == 6 and len(raw) > len(good) > len(distinct) > len(dissimilar) >= len(mixed) > 0
    assert all(d.columns == seen[0].columns for d in seen[:5])
    texts = ["".join((r.text or "").split(" ")) for r in distinct]
    assert len(set(texts)) == len(texts)
    toxic = {r.doc_id for r in read_table(spark, sf001, "labels").collect() if r.toxic}
    clean = [r for r in dissimilar if r.doc_id not in toxic]
    left = {r.doc_id for r in mixed}
    assert sum(r.doc_id in left for r in clean) > 0.85 * len(clean)
    assert {r.doc_id for r in packed.collect()} == left
    assert mixing.DOMAINS == tuple(corpus_pipeline.KEEP)


def test_good_documents_lose_their_boilerplate(spark, sf001):
    own = lambda i: " ".join(chr(97 + i % 26) + chr(97 + i // 26) + chr(97 + j) for j in range(26))
    docs = documents(spark, {i: f"Home Contact Imprint\n{own(i)}" for i in range(101)} | {200: "too short"})
    good = corpus_pipeline.good_documents(spark, docs, sf001)
    assert good.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in good.collect()} == {i: (own(i), len(own(i))) for i in range(101)}


def test_scattered_edits_keep_documents_apart(spark, sf001):
    """Two edits in 90 words: 79 of 95 shingles of four words are shared, but only 76 of 96 of five."""
    words = [f"w{i}" for i in range(90)]
    edited = [*words[:30], "x", *words[31:60], "y", *words[61:]]
    docs = documents(spark, {1: " ".join(words), 2: " ".join(edited), 3: " ".join([*words[:-1], "z"])})
    assert {r.doc_id for r in corpus_pipeline.dissimilar_documents(spark, docs, sf001).collect()} == {1, 2}


def test_mixing_drops_toxic_documents_and_keeps_the_others(spark):
    """On the larger tables, whose labels are enough to tell toxic documents apart."""
    folder = data_dir("sf0.1")
    left = {r.doc_id for r in corpus_pipeline.mixed_documents(spark, read_table(spark, folder, "documents"), folder).select("doc_id").collect()}
    labels = read_table(spark, folder, "labels").collect()
    kept = lambda mark: [r.doc_id in left for r in labels if r.toxic == mark]
    assert sum(kept(1)) < 0.4 * len(kept(1))
    assert sum(kept(0)) > 0.98 * len(kept(0))


def test_one_whole_article_is_left_of_many_versions(spark, sf001):
    lines = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(30)]
    versions = {i: "\n".join([*lines[: i % 30], f"version {chr(97 + i % 26)}{chr(97 + i // 26)}", *lines[i % 30 :]]) for i in range(150)}
    docs = documents(spark, versions)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.written(stage(spark, docs, sf001), "test_versions")
    assert [r.text for r in docs.collect()] == [versions[0]]


def test_copies_under_a_repeated_id_go(spark, sf001):
    docs = documents(spark, [(1, "same text"), (5, "same  text"), (5, "another"), (None, "sametext"), (None, "third"), (7, "another")])
    left = corpus_pipeline.distinct_documents(spark, docs, sf001).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, "third"), (5, "another"), (5, "same  text")]


def test_no_documents(spark, tmp_path):
    documents(spark, {}).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
