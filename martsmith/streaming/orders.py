"""The order fact, maintained continuously from a stream of orders.

Orders arrive as files; users, cities and countries are fixed tables joined
to each micro-batch (stream-static joins, so no join state is kept).  The
file sink and the checkpoint together make the output exactly-once: a
restart resumes after the last committed batch, neither losing nor
repeating rows.  No watermark is set, so late orders are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martsmith import schemas
from martsmith.plans import facts
from martsmith.streaming.sources import FileStream


def start_mart_orders(
    spark: SparkSession,
    orders: FileStream,
    users: DataFrame,
    cities: DataFrame,
    countries: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    every: str = "1 minute",
) -> StreamingQuery:
    """Start appending order-fact rows for every arriving order to Parquet files at ``sink``.

    With ``available_now`` it ends once caught up; otherwise it takes a batch ``every`` so often.
    ``_refreshed_at`` is the time of the micro-batch that produced the row.
    """
    stream = orders.read(spark, schemas.SPECS_BY_SOURCE["shop_orders"])
    fact = facts.mart_orders(stream, users, cities, countries)
    writer = (
        fact.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def read_mart_orders(spark: SparkSession, sink: str) -> DataFrame:
    """The rows committed to the sink so far."""
    return spark.read.schema(schemas.MART_ORDERS).parquet(sink)
