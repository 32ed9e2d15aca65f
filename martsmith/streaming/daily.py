"""Daily delivered orders and amount, updated as orders stream in.

Distinct order counts cannot be kept by a streaming aggregation, and a late
order must still update its own (possibly old) day, so each micro-batch
updates two small state tables:

* ``pairs``: every (order_date, id) already counted, one folder per batch,
  partitioned by day, so a batch only reads the days it touches;
* ``days``: the running result, one row per day, published as a new
  version per batch.

A batch counts its ids that no earlier batch counted and adds its amounts
(repeats included) to their days.  Replaying a batch after a failure
rewrites that batch's own folder and is skipped if its result was already
published, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martsmith import schemas
from martsmith.functions.orders import delivered
from martsmith.sources.store import TableStore
from martsmith.streaming.sources import FileStream

DAYS = "daily_delivered_revenue"
# Tasks that may share one day's pairs when a batch is written.
SALT = 8
_RESULT = "order_date date, orders bigint, amount decimal(22,2)"


def _update(spark: SparkSession, state: str, batch: DataFrame, batch_id: int) -> None:
    store = TableStore(spark, state)
    latest = store.latest(DAYS)
    if latest is not None and latest["run_id"] == f"batch-{batch_id}":
        return  # this batch was already published
    rows = batch.filter(delivered(F.col("status"))).select(
        F.to_date("created_at").alias("order_date"), "id", "total_amount"
    ).persist()
    pairs_dir = f"{state}/pairs"
    mine = rows.select("order_date", "id").distinct()
    # A few files per day touched, rewritten whole if this batch is replayed; the
    # id salt spreads a day holding much of the batch over several tasks.
    salted = mine.repartition("order_date", F.pmod(F.xxhash64("id"), F.lit(SALT)))
    salted.write.mode("overwrite").partitionBy("order_date").parquet(f"{pairs_dir}/batch_id={batch_id}")

    # Calendar days in one batch: a short list, used as a partition filter so only
    # the touched days' folders are read.
    days = [r[0] for r in rows.select("order_date").distinct().collect()]
    on_touched_days = F.col("order_date").isin([d for d in days if d is not None])
    if None in days:
        on_touched_days = on_touched_days | F.col("order_date").isNull()
    try:
        seen = (
            spark.read.schema("id bigint, batch_id bigint, order_date date")
            .parquet(pairs_dir)
            .filter((F.col("batch_id") < batch_id) & on_touched_days)
            .select(F.col("order_date").alias("_seen_day"), F.col("id").alias("_seen_id"))
        )
        fresh = mine.join(
            seen, F.col("order_date").eqNullSafe(F.col("_seen_day")) & (F.col("id") == F.col("_seen_id")), "left_anti"
        )
    except AnalysisException:
        fresh = mine
    new_orders = fresh.groupBy(F.col("order_date").alias("_day")).agg(F.count(F.lit(1)).alias("d_orders"))
    new_amount = rows.groupBy("order_date").agg(F.sum("total_amount").alias("d_amount"))
    delta = new_amount.join(new_orders, F.col("order_date").eqNullSafe(F.col("_day")), "left").select(
        "order_date", F.coalesce("d_orders", F.lit(0)).alias("d_orders"), "d_amount"
    )
    previous = store.read(DAYS) if latest is not None else spark.createDataFrame([], _RESULT)
    delta = delta.withColumnRenamed("order_date", "_delta_day")
    merged = previous.join(delta, F.col("order_date").eqNullSafe(F.col("_delta_day")), "full").select(
        F.coalesce(F.col("order_date"), F.col("_delta_day")).alias("order_date"),
        (F.coalesce(F.col("orders"), F.lit(0)) + F.coalesce(F.col("d_orders"), F.lit(0))).cast("bigint").alias("orders"),
        # NULL stays NULL until a day has an amount; NULL amounts are ignored.
        F.when(F.col("amount").isNull() & F.col("d_amount").isNull(), F.lit(None))
        .otherwise(F.coalesce(F.col("amount"), F.lit(0)) + F.coalesce(F.col("d_amount"), F.lit(0)))
        .cast("decimal(22,2)")
        .alias("amount"),
    )
    store.write(DAYS, merged, run_id=f"batch-{batch_id}")
    rows.unpersist()


def start_daily_delivered_revenue(
    spark: SparkSession, orders: FileStream, state: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start maintaining the daily result under the folder ``state``."""
    stream = orders.read(spark, schemas.SPECS_BY_SOURCE["shop_orders"])
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: _update(spark, state, df, batch_id)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_delivered_revenue(spark: SparkSession, state: str) -> DataFrame:
    store = TableStore(spark, state)
    if store.latest(DAYS) is None:
        return spark.createDataFrame([], _RESULT)
    return store.read(DAYS)
