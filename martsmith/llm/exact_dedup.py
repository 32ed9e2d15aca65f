"""Exact deduplication with keyed state that outlives the run.

Documents become small content records: the SHA-256 digest of the text without
white space, the document's id, its length and where its text lies.  A stream
reads the records and keeps, per digest, the record that stays and how many
there are.  The state lives in RocksDB on disk, is saved to the shared folder and
never expires, so documents added later are held against all earlier ones.

A digest seen before is only a hit.  The texts of hits are compared whole with the
text that stays; should texts of one digest differ, they are grouped by full text.

Partial aggregation reduces a text copied a million times to one record per task
before the shuffle.  For the comparison, a large group is dealt out over many
tasks, each with its own copy of the text that stays.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.text import SPACES, read_table, without
from martsmith.operators.joins import checked_broadcast
from martsmith.session import run_folder, written

# Bytes of records that one micro-batch takes, so that state grows in bounded steps.
BATCH_BYTES = 16 << 30

# Copies that one task compares with the text that stays.
COPIES_PER_TASK = 2_000

_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # The run ends after its batches, so a partition of the state need not stay open.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _texts(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """The documents' texts without white space, with what the state keeps of them."""
    plain = docs.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).alias("chars"),
        F.input_file_name().alias("file"),
        without(F.col("text"), SPACES).alias("plain"),
    )
    return plain.withColumn("digest", digest(F.col("plain")))


def _grouped(texts: DataFrame, *keys: str) -> DataFrame:
    """Per key the record that stays (the longest text, then the smallest id) and the number of records."""
    keeper = F.struct("chars", F.bitwise_not("doc_id").alias("order"), "doc_id", "file")
    return texts.groupBy(*keys).agg(F.max(keeper).alias("keeper"), F.count(F.lit(1)).alias("n"))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _text_of_nameless() -> Column:
    return F.when(F.col("doc_id").isNull(), F.col("digest"))


def _recorded(spark: SparkSession, folder: str) -> DataFrame | None:
    """The documents that have a record in ``folder``, by _id, or by _text where they have no id; None before the first call."""
    try:
        records = spark.read.parquet(f"{folder}/records")
        return records.select(F.col("doc_id").alias("_id"), _text_of_nameless().alias("_text")).distinct()
    except AnalysisException:  # no records yet
        return None


def _run_state(spark: SparkSession, folder: str, batch_bytes: int) -> DataFrame:
    """Take the records in ``folder`` that are new into the state; all (digest, keeper, n) so far."""
    schema = spark.read.parquet(f"{folder}/records").schema
    records = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(f"{folder}/records")

    def save(changed: DataFrame, batch: int) -> None:
        # Each batch overwrites its own folder, so a batch that is repeated does no harm.
        changed.write.mode("overwrite").parquet(f"{folder}/groups/batch={batch}")

    with _settings(spark, _STATE):
        _grouped(records, "digest").writeStream.outputMode("update").foreachBatch(save).option(
            "checkpointLocation", f"{folder}/state"
        ).trigger(availableNow=True).start().awaitTermination()
    last = F.max(F.struct("batch", "keeper", "n")).alias("last")
    changes = spark.read.parquet(f"{folder}/groups")
    return changes.groupBy("digest").agg(last).select("digest", "last.keeper", "last.n")


def _differing(texts: DataFrame, copied: DataFrame) -> DataFrame:
    """Digests under which some text is not the one that stays, whole texts compared."""
    parts = F.ceil(F.col("n") / COPIES_PER_TASK).cast("int")
    hits = texts.join(copied.withColumn("parts", parts), "digest")
    stays = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (F.col("chars") == F.col("keeper.chars"))
    kept = hits.filter(stays).select(
        "digest", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("plain").alias("kept_text")
    )
    dealt = hits.select("digest", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"), "plain")
    return dealt.join(kept, ["digest", "part"]).filter("plain != kept_text").select("digest").distinct()


def find_copies(
    docs: DataFrame,
    folder: str | None = None,
    digest: Callable[[Column], Column] = sha256,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, digest, keep_file.

    Texts are equal when they are so without white space; of equal texts the longest
    stays, then the smallest doc_id.  Null counts as empty, and empty texts are equal.
    Rows that repeat a doc_id count each; equal rows share their answer.  Other
    columns of ``docs`` are ignored.

    With the ``folder`` of an earlier call, ``docs`` are all documents so far; those
    whose doc_id has a record there are not taken into the state again.  Documents
    without an id are known by their text: a later one counts if its text is new.
    """
    spark = docs.sparkSession
    texts = _texts(docs.select("doc_id", "text"), digest)
    new, known = texts.drop("plain"), folder and _recorded(spark, folder)
    if known:
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & _text_of_nameless().eqNullSafe(F.col("_text"))
        new = new.join(known, same, "left_anti")
    folder = folder or run_folder(spark, "exact_dedup")
    new.write.mode("append").parquet(f"{folder}/records")
    groups = _run_state(spark, folder, batch_bytes)
    copied = checked_broadcast(written(groups.filter("n > 1"), "exact_dedup_groups"))
    differing = written(_differing(texts, copied), "exact_dedup_differing")
    records = spark.read.parquet(f"{folder}/records")
    found = records.join(copied, "digest", "left")
    if not differing.isEmpty():
        mixed = texts.join(differing, "digest", "left_semi")
        regrouped = mixed.join(_grouped(mixed, "digest", "plain"), ["digest", "plain"])
        found = found.join(differing, "digest", "left_anti").unionByName(regrouped.drop("plain"))
    keep_id = F.when(F.col("n") > 1, F.col("keeper.doc_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
        F.coalesce("keeper.file", "file").alias("keep_file"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it, its group's size and its text's SHA-256."""
    return find_copies(read_table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")
