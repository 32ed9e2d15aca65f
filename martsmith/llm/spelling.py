"""Group spelling variants: rare words that are one edit away from a much more frequent word.

Two words are near when one inserted, deleted or replaced character makes one of the
other.  That is so exactly when their common beginning and their common end together
cover the longer word but for one character.

Candidates come from keys.  The longer word of a near pair, of m characters, has its
edit in one of up to four stretches, and outside of that stretch the two words agree.
So each word is listed, for m and for each stretch, under its characters before and
behind the stretch.  Words of one key are laid into padded matrices of code points, and
blocks of rows are compared with blocks of rows.  A pair counts only where its common
beginning ends in the key's stretch, so it is found once.

A key with very many words is dealt out as pairs of blocks over many tasks.  Tasks send
one row per word, never pairs: how many near words were met, and the most frequent one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.text import upper_to_lower
from martsmith.operators.joins import checked_broadcast
from martsmith.session import written

# Runs of Latin letters: ASCII and those of Western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 7
LEAST_COUNT = 2

# How many times as frequent a word's form must be.
TIMES = 10

# Stretches of at least three characters that an edit may lie in.
STRETCHES = 4

# Words of one key that a task compares with each other or with as many others.
BLOCK = 256

# Characters compared at once.
_CELLS = 2_000_000


def letter_runs(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(doc_id, word) for each run of letters with ``least_letters`` or more, A-Z in lower case; null texts have none."""
    runs = F.regexp_extract_all(upper_to_lower(F.col("text")), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).filter(F.length("word") >= least_letters)


def count_words(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    long = words.filter(F.length("word") >= least_letters)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count)


def _keys(counts: DataFrame) -> DataFrame:
    """(word, n, longer, begin, end, key): a word's keys, for near pairs whose longer word has ``longer`` characters."""
    size = F.length("word")
    stretches = F.least(F.lit(STRETCHES), F.ceil(F.col("longer") / 3)).cast("int")
    edge = lambda i: F.floor(i * F.col("longer") / F.col("stretches")).cast("int")
    behind = F.col("longer") - F.col("end")
    key = F.xxhash64("longer", "begin", F.substr("word", F.lit(1), F.col("begin")), F.substr("word", size - behind + 1, behind))
    return (
        counts.select("word", "n", F.explode(F.array(size, size + 1)).alias("longer"))
        .withColumn("stretches", stretches)
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("stretches") - 1)))
        .withColumns({"begin": edge(F.col("i")), "end": edge(F.col("i") + 1)})
        .select("word", "n", "longer", "begin", "end", key.alias("key"))
    )


def _dealt(keys: DataFrame) -> DataFrame:
    """``keys`` with ``side``: 0 where all words of a key meet, 1 and 2 where only words of different sides do."""
    crowded = written(keys.groupBy("key").count().filter(F.col("count") > BLOCK), "spelling_crowded")
    if crowded.isEmpty():
        return keys.withColumn("side", F.lit(0))
    blocks = crowded.select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own, other = F.col("own"), F.col("other")
    met = (
        keys.join(checked_broadcast(blocks), "key", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.hash("word"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    side = F.when(own == other, 0).when(own < other, 1).otherwise(2)
    pair = F.when(F.col("blocks") == 1, F.col("key")).otherwise(F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    return met.select("word", "n", "longer", "begin", "end", pair.alias("key"), side.alias("side"))


def _matrix(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of ``words`` with zeros behind them, the same from the last to the first, and the words' lengths."""
    padded = words.astype(np.str_)
    width = max(1, padded.dtype.itemsize // 4)
    forward = padded.view(np.uint32).reshape(len(words), width)
    sizes = np.strings.str_len(padded)
    places = sizes[:, None] - 1 - np.arange(width)
    return forward, np.where(places >= 0, np.take_along_axis(forward, np.maximum(places, 0), 1), 0), sizes


def _same_until(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every row of ``a`` and every row of ``b`` in each group, how many first code points agree."""
    return np.argmin(a[:, :, None, :] == b[:, None, :, :], axis=3)


def _near(words: np.ndarray, groups: np.ndarray, longer: np.ndarray, begin: np.ndarray, end: np.ndarray, side: np.ndarray):
    """For each place of ``groups`` (rows of ``words``, or -1): how many of the group are near, and the place of the first."""
    forward, backward, sizes = _matrix(words)
    count, size = groups.shape
    tile = max(1, min(size, math.isqrt(_CELLS // forward.shape[1])))
    at_once = max(1, _CELLS // (tile * tile * forward.shape[1]))
    found, first = np.zeros((count, size), np.int64), np.full((count, size), size)
    for g in range(0, count, at_once):
        for i in range(0, size, tile):
            a = groups[g : g + at_once, i : i + tile]
            for j in range(0, size, tile):
                b = groups[g : g + at_once, j : j + tile]
                before = _same_until(forward[a], forward[b])
                behind = _same_until(backward[a], backward[b])
                one, other = a[:, :, None], b[:, None, :]
                longest = np.maximum(sizes[one], sizes[other])
                near = (before + behind >= longest - 1) & (np.abs(sizes[one] - sizes[other]) <= 1) & (one != other)
                near &= (longest == longer[one]) & (longest == longer[other]) & (begin[one] == begin[other])
                near &= (begin[one] <= before) & (before < end[one]) & (one >= 0) & (other >= 0)
                near &= (side[one] == 0) | (side[one] != side[other])
                found[g : g + at_once, i : i + tile] += near.sum(2)
                nearest = np.where(near.any(2), near.argmax(2) + j, size)
                first[g : g + at_once, i : i + tile] = np.minimum(first[g : g + at_once, i : i + tile], nearest)
    return found, first


def _compared(rows: pa.Table) -> pa.RecordBatch:
    """(word, n_near, form_n, form) of the words in ``rows`` that have near words under their key.

    Rows are ordered by key, then from the most frequent word to the least.
    """
    words = rows.column("word").to_numpy()
    n, longer, begin, end, key, side = (rows.column(c).to_numpy() for c in ("n", "longer", "begin", "end", "key", "side"))
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    sizes = np.diff(starts, append=len(key))
    starts, sizes = starts[sizes > 1], sizes[sizes > 1]
    # Groups of about one size and width are compared together.
    height = 1 << np.ceil(np.log2(sizes)).astype(np.int64)
    width = np.ceil(np.log2(longer[starts]) * 2).astype(np.int64)
    results = []
    for kind in np.unique(height << 8 | width):
        chosen = (height << 8 | width) == kind
        place = np.arange(kind >> 8)
        inside = place < sizes[chosen][:, None]
        groups = starts[chosen][:, None] + place
        used, groups = groups[inside], np.where(inside, np.cumsum(inside).reshape(inside.shape) - 1, -1)
        found, first = _near(words[used], groups, longer[used], begin[used], end[used], side[used])
        g, i = np.nonzero(found)
        results.append((used[groups[g, i]], found[g, i], used[groups[g, first[g, i]]]))
    own, found, best = map(np.concatenate, zip(*results)) if results else (np.zeros(0, np.int64),) * 3
    columns = [pa.array(words[own], pa.string()), pa.array(found), pa.array(n[best]), pa.array(words[best], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "form_n", "form"])


def _near_words(counts: DataFrame) -> DataFrame:
    """(word, n_near, best) of all words with near ones; ``best`` is the most frequent as (-n, word)."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, rows]).combine_chunks() if waiting else rows
            # The last key may go on in the next batch.
            key = waiting.column("key").to_numpy()
            cut = int(np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))[-1])
            if cut:
                yield _compared(waiting.slice(0, cut))
                waiting = waiting.slice(cut)
        if waiting:
            yield _compared(waiting)

    dealt = _dealt(_keys(counts)).repartition("key").sortWithinPartitions("key", F.desc("n"), "word")
    found = dealt.mapInArrow(compared, "word string, n_near long, form_n long, form string")
    best: Column = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where forms lead in the end.  Each turn doubles the steps that were followed."""
    roots = written(forms.toDF("word", "root"), "spelling_roots")
    while True:
        further = roots.join(roots.toDF("_word", "_root"), F.col("root") == F.col("_word"), "left")
        if further.filter("_word is not null").isEmpty():
            return roots
        roots = written(further.select("word", F.coalesce("_root", "root").alias("root")), "spelling_roots")


def spelling_variants(counts: DataFrame, times: int = TIMES) -> DataFrame:
    """One row per word of ``counts`` (word, n): word, form, root, n, n_near and form_n.

    A word's form is its most frequent near word (ties: the first by code points), if that is at least
    ``times`` as frequent; else null.  root is where forms lead in the end, the word itself without one.
    Words must be distinct and not null.  n_near is 0 for words without near ones.
    """
    counts = written(counts.select("word", "n"), "spelling_counts")
    best_n = -F.col("best.less")
    formed = best_n >= times * F.col("n")
    found = counts.join(_near_words(counts), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, F.col("best.form")).alias("form"), F.when(formed, best_n).alias("form_n"),
    )
    found = written(found, "spelling_forms")
    roots = _roots(found.filter("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
