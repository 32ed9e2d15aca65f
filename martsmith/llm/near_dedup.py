"""Near-duplicate documents: groups linked by word shingles with a Jaccard similarity of 0.8 or more.

1. Each text becomes its set of hashed five-word shingles, a digest of the set, and
   a sketch: the smallest SKETCH hashes, all from one hash function.  Texts with
   equal sets are one class from here on.
2. Inverted lists hold the classes by retained hash.  Two similar sets share most of
   their sketches, so each class is listed only under its rarest hashes, as many
   as it takes to meet every similar one; passages that many texts share then
   bring few strangers together.
3. Classes that meet are compared in blocks: one matrix product gives the overlaps of
   some hundred sketches with each other.  The part of the union that both sketches
   cover estimates the similarity; for small sets it is the whole union.
4. Where an estimate leaves it open, the same blocks are compared with whole sets.

Members of each list first meet only one of them, which joins a group of any size in
about one comparison per text.  Then lists that still have several groups are cut into
blocks, and every two blocks that can hold a link meet, in a task of their own if the
list is long.  Tasks send links, never the pairs they compared.

Steps are written to the shared folder, so a lost executor costs one step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.components import smallest_reachable
from martsmith.llm.text import lean, read_table
from martsmith.operators.joins import checked_broadcast
from martsmith.session import written

WORDS = 5
SIMILAR_PERCENT = 80
SKETCH = 64

# Similar sets share at least this part of a sketch in all but some of a million pairs.
LEAST_SHARED = 36 / 64

# Members of a block; two blocks are compared at once.  Larger blocks copy fewer rows of long lists.
BLOCK = 768

# Rows that short lists are gathered to.
GATHERED = 512

_SLICE = 500
_CELLS = 4_000_000


def shingle_sets(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """Each text's distinct hashed shingles in order; texts with fewer words have one, without words none."""
    cut = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = cut.flatten().dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in names), np.uint64, len(names))
    codes, bounds = coded.indices.to_numpy(), cut.offsets.to_numpy()
    real = (names != "")[codes] if len(names) else np.zeros(0, bool)
    before = np.concatenate([[0], np.cumsum(real)])
    all_words, bounds = hashes[codes[real]] if len(names) else hashes, before[bounds - bounds[0]]
    sets = []
    for a, b in zip(bounds, bounds[1:]):
        own = all_words[a:b]
        n = min(words, len(own))
        mixed = np.full(len(own) - n + 1 if n else 0, n, np.uint64)
        for k in range(n):
            mixed = (mixed ^ own[k : len(own) - n + k + 1]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        sets.append(np.unique(mixed >> np.uint64(1)).astype(np.int64))
    return sets


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_digest, sketch) of every row."""
    kind = dict(docs.dtypes)["doc_id"]

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _SLICE):
                part = batch.slice(at, _SLICE)
                sets = shingle_sets(part.column(1), words)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, sets), pa.int64()),
                     pa.array([xxhash.xxh3_128_hexdigest(s.tobytes()) for s in sets], pa.string()),
                     pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_digest", "sketch"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        lean(sketched), f"doc_id {kind}, n_shingles long, set_digest string, sketch array<long>"
    )


def _lists(classes: DataFrame) -> DataFrame:
    """(value, id, before): each class under its rarest retained hashes; ``before`` are the smaller ones of these."""
    postings = classes.select("id", "n_shingles", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = postings.groupBy("value").count().filter("count > 1")
    listed = F.sort_array(F.collect_list(F.struct("count", "value")))
    by_class = postings.join(shared, "value").groupBy("id", "n_shingles", "size").agg(listed.alias("listed"))
    # Sets this small, and all that are similar, have every hash in their sketch: nothing is left to chance.
    small = 100 * F.col("n_shingles") <= SIMILAR_PERCENT * SKETCH
    least = F.when(small, F.ceil(F.col("size") * SIMILAR_PERCENT / 100)).otherwise(F.ceil(F.col("size") * LEAST_SHARED))
    # Hashes that only this class has come first among its rarest, and meet nobody.
    used = F.greatest(F.lit(0), F.size("listed") - least + 1).cast("int")
    values = by_class.select("id", F.slice("listed", F.lit(1), used)["value"].alias("values"))
    return values.select("id", "values", F.explode("values").alias("value")).select(
        "value", "id", F.filter("values", lambda v: v < F.col("value")).alias("before")
    )


def _stars(lists: DataFrame) -> DataFrame:
    """Each list's members meet one of them.  Few orders of ids serve all lists, so hubs recur."""
    order = F.struct(F.xxhash64("id", F.pmod("value", F.lit(4))).alias("order"), "id")
    hubs = lists.groupBy("value").agg(F.min(order).alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    pairs = written(
        lists.join(hubs, "value").select("id", F.col("hub.id").alias("hub")).filter("id != hub").distinct(), "near_dedup_stars"
    )
    parts = checked_broadcast(pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")))
    rays = pairs.join(parts, "hub").select("id", "hub", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.lit(2).alias("side"))
    centres = parts.select(
        F.col("hub").alias("id"), "hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("side")
    )
    nothing = F.array().cast("array<long>")
    return rays.unionByName(centres).select(
        F.xxhash64("hub", "part").alias("key"), "side", "id", F.col("id").alias("group"), nothing.alias("before")
    )


def _blocks(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Lists with several groups, cut into blocks; every two blocks meet unless both are of the list's largest group."""
    placed = lists.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    sizes = placed.groupBy("value", "group").count()
    main = sizes.groupBy("value").agg(
        F.max(F.struct("count", "group"))["group"].alias("main"), F.sum("count").alias("n"), F.max("count").alias("most")
    ).filter("n > most")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    others, in_main, short = F.col("others"), F.col("group") == F.col("main"), F.col("n") <= 2 * BLOCK
    own = F.when(short, 0).when(in_main, others + F.pmod(F.hash("id"), blocks(F.col("most")))).otherwise(F.pmod(F.hash("id"), others))
    last = F.when(short, 0).when(in_main, others - 1).otherwise(others + blocks(F.col("most")) - 1)
    met = (
        placed.join(main, "value").withColumn("others", blocks(F.col("n") - F.col("most")))
        .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    )
    first, second = F.least("own", "other"), F.greatest("own", "other")
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    return met.select(F.xxhash64("value", first, second).alias("key"), side.alias("side"), "id", "group", "before")


def _shared(hashes: pa.ListArray) -> np.ndarray:
    """How many hashes each two of the rows have in common."""
    n = len(hashes)
    rows = np.repeat(np.arange(n), pc.list_value_length(hashes).to_numpy())
    _, column, count = np.unique(hashes.flatten().to_numpy(), return_inverse=True, return_counts=True)
    several = count[column] > 1
    rows, column = rows[several], (np.cumsum(count > 1) - 1)[column[several]]
    total, width = np.zeros((n, n), np.int32), max(1, _CELLS // n)
    for at in range(0, int(column.max(initial=-1)) + 1, width):
        here = (column >= at) & (column < at + width)
        held = np.zeros((n, min(width, int(column.max()) + 1 - at)), np.float32)
        held[rows[here], column[here] - at] = 1
        total += (held @ held.T).astype(np.int32)
    return total


def _covered(hashes: pa.ListArray, sizes: np.ndarray) -> np.ndarray:
    """How many hashes of each row (first axis) lie where both its sketch and another row's (second axis) cover their sets."""
    ends = hashes.offsets.to_numpy() - hashes.offsets[0].as_py()
    flat = hashes.flatten().to_numpy()
    whole = np.diff(ends) == sizes
    limit = np.where(whole, np.iinfo(np.int64).max, flat[ends[1:] - 1])
    return np.stack([np.searchsorted(flat[a:b], limit, "right").astype(np.int32) for a, b in zip(ends, ends[1:])])


def _compared(rows: pa.Table) -> pa.RecordBatch:
    """(id, hub, key): links between rows of one key, and without a hub the rows that only whole sets can decide on."""
    rows = rows.combine_chunks()
    key, side, sizes = (rows.column(c).to_numpy() for c in ("key", "side", "n_shingles"))
    hashes, before = (rows.column(c).chunk(0) for c in ("hashes", "before"))
    group = rows.column("group").combine_chunks().dictionary_encode().indices.to_numpy()
    meet = (key[:, None] == key) & (group[:, None] != group) & ((side[:, None] == 0) | (side[:, None] != side))
    meet = np.triu(meet)
    if meet.any():  # pairs that share several lists are compared in one of them
        meet &= _shared(before) == 0
    link = unclear = np.zeros_like(meet)
    if meet.any():
        common, covered = _shared(hashes), _covered(hashes, sizes)
        union = covered + covered.T - common
        whole = pc.list_value_length(hashes).to_numpy() == sizes
        whole = whole[:, None] & whole
        link = meet & whole & (np.int64(100) * common >= np.int64(SIMILAR_PERCENT) * union)
        alike = 100 * np.minimum(sizes[:, None], sizes) >= SIMILAR_PERCENT * np.maximum(sizes[:, None], sizes)
        unclear = meet & ~whole & alike & (common >= LEAST_SHARED * union)
    a, b = np.nonzero(link)
    left = np.flatnonzero(unclear.any(0) | unclear.any(1))
    ids = rows.column("id").combine_chunks()
    columns = [ids.take(np.concatenate([a, left])), pa.concat_arrays([ids.take(b), pa.nulls(len(left), ids.type)]),
               pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(key[left])])]
    return pa.RecordBatch.from_arrays(columns, ["id", "hub", "key"])


def _by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows ordered by key, about GATHERED at a time without cutting a key."""
    waiting = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        waiting = pa.concat_tables([waiting, rows]) if waiting else rows
        key = waiting.column("key").to_numpy()
        starts, at = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])), 0
        while at < starts[-1]:  # the last key may go on in the next batch
            end = int(starts[max(np.searchsorted(starts, at + GATHERED, "right") - 1, np.searchsorted(starts, at, "right"))])
            yield waiting.slice(at, end - at)
            at = end
        waiting = waiting.slice(at)
    if waiting:
        yield waiting


def _compare(meetings: DataFrame, sets: DataFrame) -> DataFrame:
    """The results of :func:`_compared` for all who meet, by the ``hashes`` in ``sets`` (id, n_shingles, hashes)."""
    kind = dict(meetings.dtypes)["id"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_key(batches):
            yield _compared(rows)

    ordered = meetings.join(sets, "id").repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(lean(compared), f"id {kind}, hub {kind}, key long")


def _whole_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(id, n_shingles, hashes) with all hashes of the documents in ``wanted``."""
    kind = dict(docs.dtypes)["doc_id"]

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _SLICE):
                part = batch.slice(at, _SLICE)
                sets = shingle_sets(part.column(1), words)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, sets), pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["id", "n_shingles", "hashes"]
                )

    texts = docs.join(checked_broadcast(wanted.withColumnRenamed("id", "doc_id")), "doc_id").select("doc_id", "text")
    return texts.mapInArrow(lean(made), f"id {kind}, n_shingles long, hashes array<long>")


def _links(meetings: DataFrame, classes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """(id, hub) of all who meet and are similar."""
    meetings = written(meetings, "near_dedup_meetings")
    sketches = classes.select("id", "n_shingles", F.col("sketch").alias("hashes"))
    found = written(_compare(meetings, sketches), "near_dedup_estimates")
    links, unclear = found.filter("hub is not null"), found.filter("hub is null").select("key", "id").distinct()
    if not unclear.isEmpty():
        whole = _whole_sets(docs, unclear.select("id").distinct(), words)
        links = links.unionByName(_compare(meetings.join(unclear, ["key", "id"]), whole))
    return written(links.select("id", "hub").distinct(), "near_dedup_links")


def near_duplicates(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Words are cut at white space, A-Z in lower case.  A text with fewer than ``words`` words has
    all of them as one shingle; null and empty texts have none and no links.  component_id is the
    smallest doc_id that links lead to, and kept is true where it is the row's own.  Rows that
    repeat a doc_id are one document with all their links.  Rows without a doc_id are in no group
    unless a text with an equal set has one.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = written(_sketches(docs, words), "near_dedup_sketches")
    classes = written(
        sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("set_digest", "n_shingles").agg(
            F.min("doc_id").alias("id"), F.any_value("sketch").alias("sketch")
        ),
        "near_dedup_classes",
    )
    lists = written(_lists(classes), "near_dedup_lists")
    links = _links(_stars(lists), classes, docs, words)
    groups = smallest_reachable(links, "id", "hub")
    more = _links(_blocks(lists, groups), classes, docs, words)
    groups = smallest_reachable(more.unionByName(groups.toDF("id", "hub")), "id", "hub")
    members = classes.select("set_digest", "id").join(groups, "id", "left").select("set_digest", F.coalesce("group", "id").alias("id"))
    placed = written(
        sketches.join(members, "set_digest", "left").select("doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("component_id")),
        "near_dedup_placed",
    )
    own = F.col("component_id").eqNullSafe(F.col("doc_id")).alias("kept")
    return _one_group_per_id(placed).select("doc_id", "n_shingles", "component_id", own)


def _one_group_per_id(placed: DataFrame) -> DataFrame:
    """``placed`` with the groups joined that rows of one doc_id are in."""
    known = placed.filter("doc_id is not null")
    torn = known.groupBy("doc_id").agg(F.min("component_id").alias("least"), F.max("component_id").alias("most")).filter("least != most")
    torn = written(torn, "near_dedup_torn")
    if torn.isEmpty():
        return placed
    links = known.join(torn, "doc_id").select("component_id", "least").distinct()
    groups = smallest_reachable(links, "component_id", "least").toDF("component_id", "group")
    return placed.join(groups, "component_id", "left").withColumn("component_id", F.coalesce("group", "component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, by shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4)
