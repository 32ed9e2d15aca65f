"""Data-quality profiles of the raw extracts and reports over the fact marts.

These surface what the marts silently drop or multiply: orphan keys,
repeated ids, unmatched places, status spellings that miss the exact
``'delivered'`` filter.  Every profile is a grouped aggregation or an
anti/semi join, so it partitions by its key and scales with the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.orders import is_delivered
from martsmith.operators.joins import checked_broadcast
from martsmith.operators.ranking import rank_desc


def orphan_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Order rows whose user is NULL or unknown (dropped by the facts and RFM)."""
    known = users.select(F.col("id").alias("_user_key"))
    orphans = orders.join(checked_broadcast(known), orders["user_id"] == known["_user_key"], "left_anti")
    return orphans.select(
        F.col("id").alias("order_id"),
        "user_id",
        "status",
        "total_amount",
        "created_at",
        is_delivered(F.col("status")).alias("is_delivered"),
    )


def orphan_order_items(order_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose order or product is missing (dropped by the sales mart)."""
    order_keys = orders.select(F.col("id").alias("_order_key")).distinct().withColumn("_has_order", F.lit(True))
    product_keys = checked_broadcast(
        products.select(F.col("id").alias("_product_key"), F.lit(True).alias("_has_product"))
    )
    flagged = order_items.join(order_keys, order_items["order_id"] == order_keys["_order_key"], "left").join(
        product_keys, F.col("product_id") == product_keys["_product_key"], "left"
    )
    out = flagged.select(
        F.col("id").alias("order_item_id"),
        "order_id",
        "product_id",
        F.col("_has_order").isNull().alias("missing_order"),
        F.col("_has_product").isNull().alias("missing_product"),
    )
    return out.filter(F.col("missing_order") | F.col("missing_product"))


def _repeated_id_versions(table: DataFrame) -> DataFrame:
    """Per id held by more than one row: ``copies`` and ``versions`` (distinct whole rows).

    Rows with different ids always differ, so only rows of repeated ids are
    compared whole.  Finding those ids needs just the id column (aggregated
    map-side); the wide rows of the few repeated ids are then grouped on all
    columns (NULLs compare equal), and exact repeats collapse map-side too.
    Adaptive execution broadcasts the repeated ids when they turn out few.
    """
    repeated = table.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("id")
    rows = table.join(repeated, "id", "left_semi")
    return (
        rows.groupBy(*table.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("id")
        .agg(F.sum("_copies").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("versions"))
    )


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id) for ids on more than one row: copies and distinct versions."""
    parts = [
        _repeated_id_versions(table).select(
            F.lit(name).alias("table_name"), F.col("id").cast("bigint"), "copies", "versions"
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct whole rows and the extra copies.

    Only repeated ids can hold repeated rows: extra copies are, per repeated
    id, its copies minus its distinct versions.
    """
    # Two one-row aggregates per table, combined without a join: tag, union and sum.
    rows = []
    for name, table in tables.items():
        total = table.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        extra = _repeated_id_versions(table).agg(
            F.coalesce(F.sum(F.col("copies") - F.col("versions")), F.lit(0)).cast("bigint").alias("extra_copies")
        )
        rows.append(total.select(F.lit(name).alias("table_name"), "rows", F.lit(0).cast("bigint").alias("extra_copies")))
        rows.append(extra.select(F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("rows"), "extra_copies"))
    combined = reduce(DataFrame.unionByName, rows).groupBy("table_name").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("extra_copies").cast("bigint").alias("extra_copies")
    )
    return combined.select(
        "table_name", "rows", (F.col("rows") - F.col("extra_copies")).alias("distinct_rows"), "extra_copies"
    )


def unmatched_places(orders: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Order counts per city id or country code that matches no place row (exact match)."""
    city_keys = checked_broadcast(cities.select(F.col("id").alias("_key")))
    iso_keys = checked_broadcast(countries.select(F.col("iso_code").alias("_key")))
    cities_missing = (
        orders.filter(F.col("city_id").isNotNull())
        .join(city_keys, F.col("city_id") == city_keys["_key"], "left_anti")
        .groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(F.lit("city_id").alias("kind"), F.col("city_id").cast("string").alias("value"), "orders")
    )
    countries_missing = (
        orders.filter(F.col("country_iso").isNotNull())
        .join(iso_keys, F.col("country_iso") == iso_keys["_key"], "left_anti")
        .groupBy("country_iso")
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(F.lit("country_iso").alias("kind"), F.col("country_iso").alias("value"), "orders")
    )
    return cities_missing.unionByName(countries_missing)


def status_profile(orders: DataFrame) -> DataFrame:
    """Rows, distinct ids and amount per status exactly as stored."""
    return orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("orders"),
        F.sum("total_amount").cast("decimal(22,2)").alias("amount"),
    ).withColumn("counts_as_delivered", is_delivered(F.col("status")))


def users_without_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Users whose id is no order's user_id, any status.

    Orders are first reduced to their distinct user ids (map-side), so a user
    with a third of all orders is one row before the anti join.
    """
    buyers = orders.select(F.col("user_id").alias("_user_key")).distinct()
    return users.join(buyers, users["id"] == buyers["_user_key"], "left_anti").select(
        F.col("id").alias("user_id"), "email", "registered_at"
    )


def daily_orders_by_status(mart_orders: DataFrame) -> DataFrame:
    return mart_orders.groupBy("order_date", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.sum("total_amount").cast("decimal(22,2)").alias("amount"),
    )


def country_monthly_delivered(mart_orders: DataFrame) -> DataFrame:
    return (
        mart_orders.filter(F.col("is_delivered"))
        .groupBy("country_name", F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("total_amount").cast("decimal(22,2)").alias("amount"),
        )
    )


def category_sales(mart_sales_items: DataFrame) -> DataFrame:
    return (
        mart_sales_items.filter(F.col("is_delivered"))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("line_amount").cast("decimal(28,2)").alias("amount"),
        )
    )


def product_revenue_rank(product_sales: DataFrame) -> DataFrame:
    """Products with delivered sales, ranked by amount (NULLs last, gaps)."""
    ranked = rank_desc(product_sales, "amount", "product_rank")
    return ranked.select(
        "product_id", "product_title", "amount", "units", F.col("product_rank").cast("int")
    )
