"""City demand, maintained while orders and order lines both arrive as streams.

Lines may arrive long before their order and an order may be repeated, so
no row can be dropped as late and no join state can be trimmed by a
watermark.  Both streams are read by one query (a union, so one checkpoint
tracks both) and each micro-batch:

1. lands its delivered, located order rows (partitioned by city) and its
   lines reduced to per-order line statistics (partitioned by a bucket of the
   order id) in per-batch folders, rewritten whole on replay, so landing is
   idempotent;
2. finds the cities touched by the batch: those of its orders and of the
   already-landed orders its lines belong to;
3. recomputes demand for just those cities from everything landed so far,
   reading only those cities' order folders and the buckets of their orders,
   and publishes the result with those cities replaced.

After both streams are consumed the result equals the batch city demand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martsmith import schemas
from martsmith.functions.orders import delivered
from martsmith.plans import siting
from martsmith.sources.store import TableStore
from martsmith.streaming.sources import FileStream

DEMAND = "city_demand"
_ORDER_COLUMNS = [f.name for f in schemas.ORDERS.fields]
_ITEM_COLUMNS = ["order_id", "quantity"]
# Landed line statistics are split by order id into this many buckets.
BUCKETS = 64
# Tasks that may share one city's landed orders when a batch is written.
SALT = 8


def _bucket(order_id: Column) -> Column:
    return F.pmod(F.xxhash64(order_id), F.lit(BUCKETS)).cast("int")


def _tagged(stream: DataFrame, kind: str, columns: list[str], all_columns: dict) -> DataFrame:
    picked = [
        (F.col(name) if name in columns else F.lit(None).cast(dtype)).alias(name)
        for name, dtype in all_columns.items()
    ]
    return stream.select(F.lit(kind).alias("_kind"), *picked)


def _landed(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    return spark.read.schema(schema).parquet(path).filter(F.col("batch_id") <= batch_id).drop("batch_id")


def _update(spark, state: str, batch: DataFrame, batch_id: int, cities: DataFrame, countries: DataFrame) -> None:
    store = TableStore(spark, state)
    latest = store.latest(DEMAND)
    if latest is not None and latest["run_id"] == f"batch-{batch_id}":
        return  # already published
    orders_dir, items_dir = f"{state}/landing/orders", f"{state}/landing/items"
    new_orders = batch.filter((F.col("_kind") == "order") & delivered(F.col("status"))).filter(
        F.col("order_lat").isNotNull() & F.col("order_lon").isNotNull()
    ).select(*_ORDER_COLUMNS)
    new_items = batch.filter(F.col("_kind") == "item").select(*_ITEM_COLUMNS)
    # The id salt spreads a city holding much of the batch over several tasks.
    salted = new_orders.repartition("city_id", F.pmod(F.xxhash64("id"), F.lit(SALT)))
    salted.write.mode("overwrite").partitionBy("city_id").parquet(f"{orders_dir}/batch_id={batch_id}")
    new_stats = siting.line_stats(new_items).withColumn("bucket", _bucket(F.col("order_id")))
    new_stats.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(
        f"{items_dir}/batch_id={batch_id}"
    )

    order_schema = schemas.ORDERS.simpleString()[len("struct<") : -1].replace(":", " ") + ", batch_id bigint"
    landed_orders = _landed(spark, orders_dir, order_schema, batch_id)
    landed_stats = _landed(
        spark, items_dir, "order_id bigint, lines bigint, units bigint, bucket int, batch_id bigint", batch_id
    )

    touched_ids = new_orders.select(F.col("id").alias("_id")).unionByName(
        new_items.select(F.col("order_id").alias("_id"))
    ).distinct()
    # Cities are places, a bounded list: used as a partition filter, so only the
    # touched cities' landed orders are read again.
    cities_touched = [
        r[0]
        for r in landed_orders.join(touched_ids, F.col("id") == F.col("_id"), "left_semi")
        .select("city_id")
        .filter(F.col("city_id").isNotNull())
        .distinct()
        .collect()
    ]
    touched_cities = spark.createDataFrame([(c,) for c in cities_touched], "_city bigint")
    orders_c = landed_orders.filter(F.col("city_id").isin(cities_touched))
    # At most BUCKETS values: read only the buckets holding these orders' lines.
    buckets = [r[0] for r in orders_c.select(_bucket(F.col("id"))).distinct().collect()]
    stats_c = landed_stats.filter(F.col("bucket").isin(buckets)).join(
        orders_c.select(F.col("id").alias("_order")).distinct(), F.col("order_id") == F.col("_order"), "left_semi"
    )
    points = siting.order_points(orders_c, None, stats=stats_c.select("order_id", "lines", "units"))
    recomputed = siting.city_demand_from_points(points, cities, countries)
    if latest is None:
        result = recomputed
    else:
        kept = store.read(DEMAND).join(F.broadcast(touched_cities), F.col("city_id") == F.col("_city"), "left_anti")
        result = kept.unionByName(recomputed)
    store.write(DEMAND, result, run_id=f"batch-{batch_id}")


def start_city_demand(
    spark: SparkSession,
    orders: FileStream,
    order_items: FileStream,
    cities: DataFrame,
    countries: DataFrame,
    state: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining city demand under the folder ``state`` from two file streams."""
    order_stream = orders.read(spark, schemas.SPECS_BY_SOURCE["shop_orders"])
    item_stream = order_items.read(spark, schemas.SPECS_BY_SOURCE["shop_order_items"])
    columns = {f.name: f.dataType for f in schemas.ORDERS.fields}
    columns.update({"order_id": schemas.ORDER_ITEMS["order_id"].dataType, "quantity": schemas.ORDER_ITEMS["quantity"].dataType})
    both = _tagged(order_stream, "order", _ORDER_COLUMNS, columns).unionByName(
        _tagged(item_stream, "item", _ITEM_COLUMNS, columns)
    )
    writer = both.writeStream.foreachBatch(
        lambda df, batch_id: _update(spark, state, df, batch_id, cities, countries)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_city_demand(spark: SparkSession, state: str) -> DataFrame:
    store = TableStore(spark, state)
    if store.latest(DEMAND) is None:
        return spark.createDataFrame(
            [],
            "city_id bigint, city_name string, country_iso string, country_name string, city_lat double, "
            "city_lon double, delivered_orders bigint, revenue decimal(18,2), customers bigint, "
            "units_sold bigint, avg_order_value decimal(18,2)",
        )
    return store.read(DEMAND)
