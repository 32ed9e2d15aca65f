"""Draw the documents that a target text resembles most, with some chance for all others.

Texts become counts of hashed features: runs of one or more consecutive words, each in
one of some thousand buckets.  How much more frequent a bucket is in the target texts
than in the corpus is its gain, and a document's weight is the sum of its features'
gains.  Adding a fixed random number to each weight and taking the highest sums draws
documents without replacement, in proportion to their weights' exponentials.

Features are found for a batch of texts at once.  The texts are joined with a separator,
one regular expression cuts out all words, and a search for each run's ends among the
places where documents begin tells which runs cross from one document into the next.

Two passes read the texts: one adds up buckets, of which each task sends as many numbers
as there are buckets, and one weighs documents.  Ranks come from value ranges that are
counted side by side, so no task sorts all documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.llm.text import read_table
from martsmith.operators.ranking import rank_desc
from martsmith.session import written

# Digits, a-z and everything beyond ASCII, as bytes of UTF-8; or the separator between documents.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+|\x00")
_SEPARATOR = b"\x00"

# Bytes of text that are joined at most; a longer text is joined with few others.
_JOINED = 4_000_000


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` words, each in one of ``buckets``."""

    longest: int = 1
    buckets: int = 10_000

    def find(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every feature's document and bucket, and every document's number of words; null is an empty text."""
        joined = _SEPARATOR.join([(t or b"").replace(_SEPARATOR, b" ") for t in texts]).lower()
        coded = pa.array(_WORD.findall(joined), pa.large_binary()).dictionary_encode()
        names, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
        between = codes == (names.index(_SEPARATOR) if _SEPARATOR in names else -1)
        # Words before each document's first one; documents end where the next begins.
        begins = np.concatenate([[0], np.flatnonzero(between) - np.arange(between.sum())])[: len(texts)]
        codes = codes[~between]
        document = np.searchsorted(begins, np.arange(len(codes)), "right") - 1
        found, run, hashes = [], codes, [crc32(name) for name in names]
        for length in range(1, self.longest + 1):
            if length > 1:
                # The run that is one word shorter goes on with the next word.
                both, run = np.unique(run[: len(run) - 1] * len(names) + codes[length - 1 :], return_inverse=True)
                hashes = [crc32(b" " + names[k % len(names)], hashes[k // len(names)]) for k in both.tolist()]
            inside = document[: len(run)] == document[length - 1 :]
            bucket = np.array(hashes, np.int64)[run] % self.buckets if len(run) else run
            found.append((document[: len(run)][inside], bucket[inside]))
        documents, buckets = map(np.concatenate, zip(*found))
        return documents, buckets, np.bincount(document, minlength=len(texts))


def _parts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Rows whose texts are joined, with these texts."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // _JOINED
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for a, b in zip(starts, [*starts[1:], len(sizes)]):
            rows = batch.slice(a, b - a)
            yield rows, rows.column(column).cast(pa.large_binary()).to_pylist()


def bucket_counts(docs: DataFrame, features: Features, text: str = "text") -> np.ndarray:
    """How many features of all ``docs`` are in each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for _, texts in _parts(batches, 0):
            total += np.bincount(features.find(texts)[1], minlength=features.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = docs.select(text).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(features.buckets, np.int64)
    for row in sums.collect():  # one row per bucket
        total[row.bucket] = row.n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of how much more frequent it is in the target, rounded down.

    Every bucket counts once more than it was seen, so none is impossible.
    """
    per_corpus, per_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = ((t + 1.0) * per_corpus / ((s + 1.0) * per_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(docs: DataFrame, bucket_gains: np.ndarray, features: Features, text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row; texts without words have weight 0."""
    kind = dict(docs.dtypes)["doc_id"]

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _parts(batches, 1):
            document, bucket, n_words = features.find(texts)
            # Sums of whole numbers this small are exact in doubles.
            weight = np.bincount(document, bucket_gains[bucket], len(texts)).astype(np.int64)
            columns = [n_words, np.bincount(document, minlength=len(texts)), weight]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_words", "n_features", "weight"]
            )

    return docs.select("doc_id", text).mapInArrow(weighed, f"doc_id {kind}, n_words long, n_features long, weight long")


def _chance(doc_id: Column, seed: int) -> Column:
    """A random number that depends on the id alone, 1000 times one of the standard Gumbel distribution, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, features: Features = Features()
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_features, weight, score and rank.

    Of the documents with ``least_words`` words, ``percent`` of a hundred (rounded down) are drawn: those
    with the highest scores, which rank from 1 on, ties by the smaller doc_id.  All others have a null
    rank.  Null texts count as empty, and other columns are ignored.  Rows that repeat a doc_id are
    weighed and drawn each.  An empty target gives weights by rarity alone.
    """
    found = gains(bucket_counts(docs, features), bucket_counts(target, features))
    scored = written(
        weigh(docs, found, features).withColumn("score", F.col("weight") + _chance(F.col("doc_id"), seed)), "resampling_scores"
    )
    able = scored.filter(F.col("n_words") >= least_words)
    drawn = percent * able.count() // 100
    if drawn == 0:
        return scored.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    first = rank_desc(able, "score", "first").filter(F.col("first") <= drawn)
    least = first.agg(F.min("score")).first()[0]
    # The random part spreads even equal texts over thousands of scores, so few documents share one.
    nth = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    rank = F.col("first") + nth - 1
    chosen = first.withColumn("rank", F.when(rank <= drawn, rank))
    others = scored.filter((F.col("n_words") < least_words) | (F.col("score") < least)).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return chosen.select(columns).unionByName(others.select(columns))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight against the benchmark texts, and the rank of the tenth that is drawn."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
