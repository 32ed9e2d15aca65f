"""Streams stopped part-way and restarted end equal to the batch answer.

Input files are the test tables split by Spark into several files; they are
dropped into the watched folder in two steps, with a restart in between.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from martsmith import schemas
from martsmith.plans import facts, siting
from martsmith.sources.files import ParquetSource
from martsmith.sources.tables import Shop
from martsmith.streaming import daily, demand, orders
from martsmith.streaming.sources import FileStream
from tests.oracle import assert_rows_match


def split_into_files(df, order_by, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files in key order; return their paths, oldest key range first."""
    folder = tempfile.mkdtemp(prefix="split-")
    df.repartitionByRange(parts, order_by).write.mode("overwrite").parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def drop_files(paths, folder):
    for i, path in enumerate(paths):
        shutil.copy(path, os.path.join(folder, f"{os.path.basename(path)}-{i}.parquet"))


def test_order_fact_stream_survives_restart(spark, sf001):
    shop = Shop.read(spark, ParquetSource(sf001))
    files = split_into_files(shop.orders, "id", 4)
    inbox, work = tempfile.mkdtemp(prefix="inbox-"), tempfile.mkdtemp(prefix="work-")
    stream = FileStream(inbox, "*.parquet", files_per_batch=1)
    drop_files(files[:2], inbox)
    args = (spark, stream, shop.users, shop.cities, shop.countries, f"{work}/sink", f"{work}/checkpoint")
    orders.start_mart_orders(*args).awaitTermination()
    drop_files(files[2:], inbox)
    orders.start_mart_orders(*args).awaitTermination()
    got = orders.read_mart_orders(spark, f"{work}/sink")
    expected = facts.mart_orders(shop.orders, shop.users, shop.cities, shop.countries)
    columns = [c for c in expected.columns if c != "_refreshed_at"]
    assert_rows_match(got, expected.select(columns).collect(), columns)


def test_daily_revenue_counts_late_rows_once(spark, sf001):
    shop = Shop.read(spark, ParquetSource(sf001))
    # Newest orders arrive first, so every later file is late for days already reported.
    files = split_into_files(shop.orders, F.col("created_at").desc(), 4)
    inbox, work = tempfile.mkdtemp(prefix="inbox-"), tempfile.mkdtemp(prefix="work-")
    stream = FileStream(inbox, "*.parquet", files_per_batch=1)
    drop_files(files[:2], inbox)
    daily.start_daily_delivered_revenue(spark, stream, f"{work}/state", f"{work}/checkpoint").awaitTermination()
    drop_files(files[2:] + files[:1], inbox)  # the first file again, under a new name: a real repeat
    daily.start_daily_delivered_revenue(spark, stream, f"{work}/state", f"{work}/checkpoint").awaitTermination()
    got = daily.read_daily_delivered_revenue(spark, f"{work}/state")
    again = ParquetSource(sf001).read(spark, schemas.SPECS_BY_SOURCE["shop_orders"])
    first_file = spark.read.schema(schemas.ORDERS).parquet(files[0])
    spark_expected = (
        again.unionByName(first_file)
        .filter(F.col("status") == "delivered")
        .groupBy(F.to_date("created_at").alias("order_date"))
        .agg(F.count_distinct("id").alias("orders"), F.sum("total_amount").cast("decimal(22,2)").alias("amount"))
    )
    assert_rows_match(got, spark_expected.collect(), ["order_date", "orders", "amount"])


def test_city_demand_with_lines_before_orders(spark, sf001):
    shop = Shop.read(spark, ParquetSource(sf001))
    order_files = split_into_files(shop.orders, "id", 3)
    item_files = split_into_files(shop.order_items, "order_id", 3)
    order_inbox, item_inbox = tempfile.mkdtemp(prefix="orders-"), tempfile.mkdtemp(prefix="items-")
    work = tempfile.mkdtemp(prefix="work-")
    args = (
        spark,
        FileStream(order_inbox, "*.parquet", files_per_batch=1),
        FileStream(item_inbox, "*.parquet", files_per_batch=1),
        shop.cities,
        shop.countries,
        f"{work}/state",
        f"{work}/checkpoint",
    )
    drop_files(item_files, item_inbox)  # every line arrives before any order
    drop_files(order_files[:1], order_inbox)
    demand.start_city_demand(*args).awaitTermination()
    drop_files(order_files[1:], order_inbox)
    demand.start_city_demand(*args).awaitTermination()
    got = demand.read_city_demand(spark, f"{work}/state")
    expected = siting.city_demand(shop.orders, shop.order_items, shop.cities, shop.countries)
    assert_rows_match(got, expected.collect(), expected.columns)
