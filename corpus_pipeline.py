"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and ``run`` writes
its result to the shared folder before the next one reads it.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm import exact_dedup, mixing, near_dedup, packing, quality
from martsmith.llm.text import SPACES, read_table, without
from martsmith.llm.tokens import WordTokenizer, tokenizer_path
from martsmith.session import written

# Of each domain's expected tokens, the part that the mix is to keep.  Every document counts a little
# for the toxic domain, so the part left there is that of documents that hardly belong to it.
KEEP = {"good": 1.0, "poor": 1.0, "toxic": 0.3}


def _only(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose doc_id ``verdicts`` keeps, one row each; documents without an id stay."""
    kept = verdicts.filter("kept and doc_id is not null").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, F.col("doc_id") == F.col("_id"), "left_semi").unionByName(docs.filter("doc_id is null"))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the boilerplate lines of their host.

    Near copies count as one document there: an article that a host has in many versions is no boilerplate.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    groups = near_dedup.near_duplicates(docs).filter("n_shingles > 0 and doc_id is not null")
    copies = groups.select("doc_id", F.col("component_id").alias("group")).distinct()
    good = quality.kept_documents(docs, others, copies)
    return good.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts; rows that repeat an id are told apart by their texts."""
    kept = exact_dedup.find_copies(docs).filter("kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_kept")).distinct()
    digest = exact_dedup.sha256(without(F.col("text"), SPACES))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_kept"))
    return docs.withColumn("_digest", digest).join(kept, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).drop("_digest")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by shingles of five words."""
    return _only(docs, near_dedup.near_duplicates(docs, words=5))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn at the rates that bring each domain to its target.

    No document is seen more than once, so rates are probabilities here; a hash of the id draws.
    """
    shared = mixing.document_shares(spark, docs, sf_dir)
    targets = {k: KEEP[name] * n for k, (name, n) in enumerate(zip(mixing.DOMAINS, mixing.domain_totals(shared)))}
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    return _only(docs, mixing.fit_rates(shared, targets, most=1.0).select("doc_id", (chance < F.col("rate")).alias("kept")))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 4096 tokens."""
    return packing.pack(docs, WordTokenizer(tokenizer_path()))


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("mixing", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
