"""Fact marts: one row per order and one row per order line.

Joins run at the coarsest grain possible: users and place names are
attached to orders first (one row per order), products to the bare lines, and
only then do both meet, so the wide line rows cross the network once, partitioned by order.
Place tables are broadcast after a size check; users and products are
broadcast only when the check proves them small, otherwise the join
shuffles on the key and adaptive execution splits a hot key (a guest
account, a best-selling product) across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.orders import is_delivered
from martsmith.operators.joins import checked_broadcast
from martsmith.schemas import MART_ORDERS, MART_SALES_ITEMS
from martsmith.sources.store import conform


def refreshed_at(value=None) -> Column:
    """One refresh time for a whole run: the value given, else the query start time."""
    return F.current_timestamp() if value is None else F.lit(value).cast("timestamp")


def _orders_with_people_and_places(
    orders: DataFrame, users: DataFrame, cities: DataFrame, countries: DataFrame
) -> DataFrame:
    people = checked_broadcast(
        users.select(F.col("id").alias("_user_key"), "email", "full_name")
    )
    places = checked_broadcast(cities.select(F.col("id").alias("_city_key"), F.col("name").alias("city_name")))
    nations = checked_broadcast(
        countries.select(F.col("iso_code").alias("_iso_key"), F.col("name").alias("country_name"))
    )
    return (
        orders.join(people, orders["user_id"] == people["_user_key"], "inner")
        .join(places, orders["city_id"] == places["_city_key"], "left")
        .join(nations, orders["country_iso"] == nations["_iso_key"], "left")
    )


def mart_orders(
    orders: DataFrame,
    users: DataFrame,
    cities: DataFrame,
    countries: DataFrame,
    refreshed=None,
) -> DataFrame:
    """Every order with a known user, with customer, delivered flag, date and place names.

    Orders of NULL or unknown users drop out; unknown places keep the order
    with a NULL name.  Repeated rows or dimension keys repeat output rows.
    """
    joined = _orders_with_people_and_places(orders, users, cities, countries)
    out = joined.select(
        F.col("id").alias("order_id"),
        "user_id",
        "email",
        "full_name",
        "status",
        is_delivered(F.col("status")).alias("is_delivered"),
        "total_amount",
        F.to_date("created_at").alias("order_date"),
        "created_at",
        "city_id",
        "city_name",
        "country_iso",
        "country_name",
        "order_lat",
        "order_lon",
        refreshed_at(refreshed).alias("_refreshed_at"),
    )
    return conform(out, MART_ORDERS)


def mart_sales_items(
    order_items: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    products: DataFrame,
    cities: DataFrame,
    countries: DataFrame,
    refreshed=None,
) -> DataFrame:
    """Order lines with a known order, user and product, plus the line amount.

    ``line_amount`` = quantity x unit_price (NULL if either is NULL).
    """
    enriched = _orders_with_people_and_places(orders, users, cities, countries).select(
        F.col("id").alias("_order_key"),
        F.col("user_id"),
        "email",
        "full_name",
        F.col("status").alias("order_status"),
        F.col("created_at").alias("order_created_at"),
        "city_id",
        "city_name",
        "country_iso",
        "country_name",
        "order_lat",
        "order_lon",
    )
    catalogue = checked_broadcast(
        products.select(
            F.col("id").alias("_product_key"),
            F.col("title").alias("product_title"),
            "category",
            "subcategory",
            "brand",
            "color",
            "sizes",
            "material",
        )
    )
    # Products first: all lines of a best seller may meet in one task, where they are still narrow.
    lines = order_items.join(catalogue, order_items["product_id"] == catalogue["_product_key"], "inner")
    lines = lines.join(enriched, lines["order_id"] == enriched["_order_key"], "inner")
    out = lines.select(
        F.col("id").alias("order_item_id"),
        "order_id",
        "user_id",
        "email",
        "full_name",
        "order_status",
        is_delivered(F.col("order_status")).alias("is_delivered"),
        F.to_date("order_created_at").alias("order_date"),
        "order_created_at",
        "product_id",
        "product_title",
        "category",
        "subcategory",
        "brand",
        "color",
        "sizes",
        "material",
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).alias("line_amount"),
        "city_id",
        "city_name",
        "country_iso",
        "country_name",
        "order_lat",
        "order_lon",
        refreshed_at(refreshed).alias("_refreshed_at"),
    )
    return conform(out, MART_SALES_ITEMS)


def delivered_product_sales(
    order_items: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    products: DataFrame,
    cities: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Delivered amount and units per known product, over the lines of the sales-line fact.

    Lines are summed per product before products are joined, so a best seller is reduced to one
    row per task instead of meeting its product in a single one.
    """
    delivered = orders.filter(is_delivered(F.col("status")))
    placed = _orders_with_people_and_places(delivered, users, cities, countries).select(F.col("id").alias("_order_key"))
    lines = order_items.join(placed, order_items["order_id"] == placed["_order_key"], "inner")
    sums = lines.groupBy("product_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(28,2)").alias("amount"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    titles = checked_broadcast(products.select(F.col("id").alias("_product_key"), F.col("title").alias("product_title")))
    return sums.join(titles, sums["product_id"] == titles["_product_key"], "inner").drop("_product_key")
