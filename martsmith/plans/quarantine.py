"""Split the shop extract into a clean layer and rows that are set aside.

Marts drop orders of unknown users and lines without their order or product, and count
orders twice where rows repeat an id; the mart checks then fail.  Here such rows leave
the extract first, each with the reason, and nothing is repaired or lost: clean and
set-aside rows together are the source.  What one table loses decides about the next:
a line goes when the last row of its order did.

Rows of an order id are told apart by a number given when the table is copied, so an id
that a large part of all rows repeat is dealt out like any others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith import schemas
from martsmith.operators.joins import checked_broadcast
from martsmith.plans import checks, facts, rfm
from martsmith.session import run_concurrently, written
from martsmith.sources.store import TableStore
from martsmith.sources.tables import RawLayer, Shop

REASON = "_reason"


def _known(rows: DataFrame, column: str, table: DataFrame, key: str = "id") -> DataFrame:
    """``rows`` with ``_known``: whether ``column`` is a key of ``table``."""
    keys = checked_broadcast(table.select(F.col(key).alias("_key")).filter("_key is not null").distinct())
    return rows.join(keys, F.col(column) == F.col("_key"), "left").withColumn("_known", F.col("_key").isNotNull()).drop("_key")


def judged_countries(countries: DataFrame) -> DataFrame:
    """Countries with a reason where a row of a smaller id has their code."""
    first = countries.filter("iso_code is not null").groupBy("iso_code").agg(F.min("id").alias("_first")).withColumnRenamed("iso_code", "_code")
    repeated = F.when(F.col("id") > F.col("_first"), "repeated iso_code")
    return countries.join(checked_broadcast(first), F.col("iso_code") == F.col("_code"), "left").select(countries.columns + [repeated.alias(REASON)])


def judged_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders with a reason where their user is unknown, or where another row stays for their id."""
    rows = written(_known(orders, "user_id", users).withColumn("_row", F.monotonically_increasing_id()), "quarantine_orders")
    stays = rows.filter("_known").groupBy("id").agg(F.min("_row").alias("_stays")).select("_stays")
    reason = F.when(~F.col("_known"), "unknown user").when(F.col("_stays").isNull(), "repeated id")
    return rows.join(stays, F.col("_row") == F.col("_stays"), "left").select(orders.columns + [reason.alias(REASON)])


def judged_order_items(order_items: DataFrame, kept_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with a reason where no row of their order is left, or their product is unknown."""
    with_order = _known(order_items, "order_id", kept_orders).withColumnRenamed("_known", "_has_order")
    reason = F.when(~F.col("_has_order"), "unknown order").when(~F.col("_known"), "unknown product")
    return _known(with_order, "product_id", products).select(order_items.columns + [reason.alias(REASON)])


def check_facts(shop: Shop) -> DataFrame:
    """The mart checks that compare counts and revenue, over marts built from ``shop``."""
    orders = facts.mart_orders(shop.orders, shop.users, shop.cities, shop.countries)
    lines = facts.mart_sales_items(shop.order_items, shop.orders, shop.users, shop.products, shop.cities, shop.countries)
    customers = written(rfm.mart_rfm_customers(shop.orders, shop.users), "quarantine_customers")
    parts = [
        checks.check_orders_count(shop.orders, orders),
        checks.check_sales_items_count(shop.order_items, lines),
        checks.check_rfm_distinct_users(shop.orders, customers),
        checks.check_rfm_revenue(shop.orders, customers),
    ]
    return reduce(DataFrame.unionByName, parts)


def quarantine(spark: SparkSession, shop: Shop, clean: TableStore, aside: TableStore) -> DataFrame:
    """Write clean rows to ``clean`` and all others, with their ``_reason``, to ``aside``; then check marts of the clean ones.

    Returns (table_name, id, reason, rows): how many rows of a source table and id were set aside for a
    reason.  ``aside`` has the tables that can lose rows: countries, orders and order_items.  Raises
    :class:`~martsmith.plans.checks.ChecksFailed` if a mart check fails all the same.
    """
    specs = {spec.target: spec for spec in schemas.SHOP_TABLES}

    def split(name: str, judged: DataFrame) -> None:
        judged = written(judged, f"quarantine_{name}")
        clean.write(name, judged.filter(F.col(REASON).isNull()), schema=specs[name].schema, sort_key="id")
        aside.write(name, judged.filter(F.col(REASON).isNotNull()), sort_key="id")

    for name in ("cities", "users", "products"):
        clean.write(name, getattr(shop, name), schema=specs[name].schema, sort_key="id")
    run_concurrently(
        lambda job: split(*job), [("countries", judged_countries(shop.countries)), ("orders", judged_orders(shop.orders, shop.users))]
    )
    split("order_items", judged_order_items(shop.order_items, clean.read("orders"), shop.products))
    checks.require(check_facts(Shop.read(spark, RawLayer(clean))))
    counts = [
        aside.read(name).groupBy("id", REASON).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(specs[name].source).alias("table_name"), "id", F.col(REASON).alias("reason"), "rows")
        for name in ("countries", "orders", "order_items")
    ]
    return reduce(DataFrame.unionByName, counts)
