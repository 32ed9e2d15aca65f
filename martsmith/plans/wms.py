"""Warehouse-management analyses: shipment timing, carriers, returns and stock.

Shipment status text is compared after trimming and lower-casing, because
the warehouse system stores case and space variants; order status is still
compared exactly.  Warehouses and carriers are small fixed tables and are
broadcast after a size check; shipments, orders and stock records are
joined on their keys with shuffles.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.geo import haversine_km
from martsmith.functions.orders import DELIVERED, hours_between, normalised_status
from martsmith.operators.distance import nearest_site, weighted_site_sums
from martsmith.operators.joins import checked_broadcast


def shipment_stage_durations(shipments: DataFrame) -> DataFrame:
    """Hours from creation to each stage, to the microsecond; out-of-order stages stay negative."""
    return shipments.select(
        F.col("id").alias("shipment_id"),
        "order_id",
        "warehouse_id",
        "carrier_id",
        "status",
        hours_between(F.col("picked_at"), F.col("created_at")).alias("hours_to_pick"),
        hours_between(F.col("packed_at"), F.col("created_at")).alias("hours_to_pack"),
        hours_between(F.col("shipped_at"), F.col("created_at")).alias("hours_to_ship"),
        hours_between(F.col("delivered_at"), F.col("created_at")).alias("hours_to_deliver"),
    )


def carrier_summary(shipments: DataFrame, carriers: DataFrame) -> DataFrame:
    """Volume, deliveries, cost, weight and mean transit hours per shipment carrier id."""
    is_delivered = normalised_status(F.col("status")) == DELIVERED
    transit = F.when(is_delivered, hours_between(F.col("delivered_at"), F.col("shipped_at")))
    per_carrier = shipments.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(F.when(is_delivered, F.lit(1))).alias("delivered"),
        F.sum("total_cost").cast("decimal(22,2)").alias("total_cost"),
        F.sum("weight_kg").cast("decimal(20,3)").alias("total_weight_kg"),
        F.avg(transit).alias("mean_transit_hours"),
    )
    names = checked_broadcast(carriers.select(F.col("id").alias("_carrier_key"), F.col("name").alias("carrier_name")))
    joined = per_carrier.join(names, per_carrier["carrier_id"] == names["_carrier_key"], "left")
    return joined.select(
        "carrier_id", "carrier_name", "shipments", "delivered", "total_cost", "total_weight_kg", "mean_transit_hours"
    )


def warehouse_order_distance(shipments: DataFrame, warehouses: DataFrame, orders: DataFrame) -> DataFrame:
    """Distance from the dispatching warehouse to the order's delivery point, per shipment."""
    points = orders.select(F.col("id").alias("_order_key"), "order_lat", "order_lon")
    sites = checked_broadcast(
        warehouses.select(F.col("id").alias("_warehouse_key"), F.col("lat").alias("wh_lat"), F.col("lon").alias("wh_lon"))
    )
    joined = shipments.join(points, shipments["order_id"] == points["_order_key"], "inner").join(
        sites, F.col("warehouse_id") == sites["_warehouse_key"], "inner"
    )
    return joined.select(
        F.col("id").alias("shipment_id"),
        "order_id",
        "warehouse_id",
        haversine_km(F.col("wh_lat"), F.col("wh_lon"), F.col("order_lat"), F.col("order_lon")).alias("distance_km"),
    )


def nearest_warehouse_per_city(cities: DataFrame, warehouses: DataFrame) -> DataFrame:
    """For every located city, the nearest active located warehouse (ties to the smaller id)."""
    located = cities.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    active = warehouses.filter(F.col("is_active"))
    return nearest_site(
        located.select(F.col("id").alias("city_id"), "lat", "lon"),
        "city_id",
        active.select("id", "lat", "lon"),
        "id",
        out_key="warehouse_id",
    )


def returns_by_warehouse(returns: DataFrame, shipments: DataFrame) -> DataFrame:
    """Returns, refunds and return rate per dispatching warehouse."""
    per_shipment = returns.groupBy(F.col("shipment_id").alias("_shipment_key")).agg(
        F.count(F.lit(1)).alias("_returns"), F.sum("refund_amount").alias("_refund")
    )
    joined = shipments.join(per_shipment, shipments["id"] == per_shipment["_shipment_key"], "left")
    counted = normalised_status(F.col("status")).isin(DELIVERED, "returned")
    per_warehouse = joined.groupBy("warehouse_id").agg(
        F.count(F.when(counted, F.lit(1))).alias("delivered"),
        F.coalesce(F.sum("_returns"), F.lit(0)).cast("bigint").alias("returns"),
        F.coalesce(F.sum("_refund"), F.lit(0)).cast("decimal(22,2)").alias("refund_amount"),
    )
    rate = F.when(F.col("delivered") > 0, F.col("returns").cast("double") / F.col("delivered"))
    return per_warehouse.withColumn("return_rate", rate)


def current_stock(inventory: DataFrame) -> DataFrame:
    """The latest record per (warehouse_id, product_id): latest updated_at, NULL oldest, ties to larger id.

    ``max_by`` aggregates partially on each partition, so no group is sorted whole.
    """
    latest = F.max_by(F.struct(*inventory.columns), F.struct("updated_at", "id"))
    return inventory.groupBy("warehouse_id", "product_id").agg(latest.alias("r")).select("r.*")


def inventory_below_reorder(inventory: DataFrame) -> DataFrame:
    """Current records whose on-hand minus reserved stock is below the reorder threshold."""
    current = current_stock(inventory)
    available = F.col("quantity_on_hand") - F.coalesce(F.col("reserved_qty"), F.lit(0))
    below = current.withColumn("available", available).filter(
        F.col("reorder_threshold").isNotNull()
        & F.col("quantity_on_hand").isNotNull()
        & (F.col("available") < F.col("reorder_threshold"))
    )
    return below.select(
        "warehouse_id",
        "product_id",
        F.col("id").alias("inventory_id"),
        F.col("available").cast("int"),
        "reorder_threshold",
        (F.col("reorder_threshold") - F.col("available")).cast("int").alias("shortfall"),
    )


def warehouse_stock_value(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Units on hand and their list-price value per warehouse, from current records."""
    current = current_stock(inventory)
    prices = checked_broadcast(
        products.select(F.col("id").alias("_product_key"), "price", F.lit(True).alias("_known"))
    )
    priced = current.join(prices, current["product_id"] == prices["_product_key"], "left")
    value = F.when(F.col("_known"), F.col("quantity_on_hand") * F.col("price"))
    return priced.groupBy("warehouse_id").agg(
        F.sum("quantity_on_hand").cast("bigint").alias("units"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,2)").alias("value"),
        F.count(F.when(F.col("_known").isNull(), F.lit(1))).alias("unknown_products"),
    )


def delivered_without_shipment(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Delivered order ids with no shipment record."""
    shipped = shipments.select(F.col("order_id").alias("_order_key")).distinct()
    missing = orders.filter(F.col("status") == DELIVERED).join(
        shipped, F.col("id") == shipped["_order_key"], "left_anti"
    )
    return missing.select(F.col("id").alias("order_id"), "user_id", "created_at").dropDuplicates()


def shipment_order_status_mismatch(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipment/order pairs whose delivery states disagree."""
    order_status = orders.select(F.col("id").alias("_order_key"), F.col("status").alias("order_status"))
    pairs = shipments.join(order_status, shipments["order_id"] == order_status["_order_key"], "inner")
    shipped = normalised_status(F.col("status"))
    order_delivered = F.coalesce(F.col("order_status") == DELIVERED, F.lit(False))
    mismatch = ((shipped == DELIVERED) & ~order_delivered) | (order_delivered & (shipped == "lost"))
    return pairs.filter(mismatch).select(
        F.col("id").alias("shipment_id"),
        "order_id",
        F.col("status").alias("shipment_status"),
        "order_status",
    )


def mart_shipments(shipments: DataFrame, warehouses: DataFrame, carriers: DataFrame) -> DataFrame:
    """Shipment fact: one row per shipment with its warehouse, carrier and stage times.

    Unknown warehouses and carriers keep the shipment with NULL names.
    """
    sites = checked_broadcast(
        warehouses.select(
            F.col("id").alias("_warehouse_key"),
            F.col("code").alias("warehouse_code"),
            F.col("city").alias("warehouse_city"),
            F.col("country_iso").alias("warehouse_country_iso"),
        )
    )
    names = checked_broadcast(
        carriers.select(
            F.col("id").alias("_carrier_key"), F.col("name").alias("carrier_name"), "service_level"
        )
    )
    joined = shipments.join(sites, F.col("warehouse_id") == sites["_warehouse_key"], "left").join(
        names, F.col("carrier_id") == names["_carrier_key"], "left"
    )
    return joined.select(
        F.col("id").alias("shipment_id"),
        "order_id",
        "warehouse_id",
        "warehouse_code",
        "warehouse_city",
        "warehouse_country_iso",
        "carrier_id",
        "carrier_name",
        "service_level",
        "status",
        (normalised_status(F.col("status")) == DELIVERED).alias("is_delivered"),
        "weight_kg",
        "total_cost",
        "created_at",
        "shipped_at",
        "delivered_at",
        hours_between(F.col("shipped_at"), F.col("created_at")).alias("hours_to_ship"),
        hours_between(F.col("delivered_at"), F.col("shipped_at")).alias("hours_in_transit"),
    )


def warehouse_coverage(points: DataFrame, warehouses: DataFrame, radius_km: float = 500.0) -> DataFrame:
    """Share of delivered, located order lines within ``radius_km`` of each active located warehouse.

    ``points`` are weighted order points (``lat``, ``lon``, ``weight`` = lines).
    """
    active = warehouses.filter(F.col("is_active") & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    sums = weighted_site_sums(points, active.select("id", "lat", "lon"), "id", radius_km=radius_km)
    return sums.select(
        F.col("id").alias("warehouse_id"),
        F.col("wsum").cast("bigint").alias("lines_within"),
        F.col("wcount").cast("bigint").alias("delivered_lines"),
        F.when(F.col("wcount") > 0, F.col("wsum") / F.col("wcount")).alias("coverage_share"),
    )


def shipment_sla_breaches(shipments: DataFrame, carriers: DataFrame, service_levels: DataFrame) -> DataFrame:
    """Shipments that took longer from creation to dispatch than their carrier's service level allows.

    Levels are compared after trimming and in lower case; of several limits the smallest counts.
    """
    level = normalised_status(F.col("service_level"))
    limits = service_levels.groupBy(level.alias("_level")).agg(F.min("max_dispatch_hours").alias("max_dispatch_hours"))
    bound = carriers.select(F.col("id").alias("_carrier_key"), F.col("name").alias("carrier_name"), "service_level").join(
        checked_broadcast(limits.filter(F.col("max_dispatch_hours").isNotNull())), level == F.col("_level")
    )
    timed = shipments.withColumn("hours_to_ship", hours_between(F.col("shipped_at"), F.col("created_at")))
    late = timed.join(checked_broadcast(bound), F.col("carrier_id") == F.col("_carrier_key")).filter(
        F.col("hours_to_ship") > F.col("max_dispatch_hours")
    )
    return late.select(
        F.col("id").alias("shipment_id"), "carrier_id", "carrier_name", "service_level", "hours_to_ship", "max_dispatch_hours"
    )


def mart_order_fulfilment(orders: DataFrame, shipments: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per order row: shipments, hours until all of them arrived, shipping cost, refunds and what is left.

    An order is complete once each of its shipments has arrived.  Returns are added up per shipment and
    shipments per order before they are joined, so busy keys are single rows.
    """
    refunded = normalised_status(F.col("status")) == "refunded"
    refunds = returns.filter(refunded).groupBy(F.col("shipment_id").alias("_shipment_key")).agg(F.sum("refund_amount").alias("refund"))
    per_order = (
        shipments.filter(F.col("order_id").isNotNull())
        .join(refunds, F.col("id") == F.col("_shipment_key"), "left")
        .groupBy(F.col("order_id").alias("_order_key"))
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.min("shipped_at").alias("first_shipped_at"),
            F.when(F.count("delivered_at") == F.count(F.lit(1)), F.max("delivered_at")).alias("completed_at"),
            F.sum("total_cost").alias("shipping_cost"),
            F.sum("refund").alias("refund_amount"),
        )
    )
    joined = orders.join(per_order, F.col("id") == F.col("_order_key"), "left")
    amount = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(22,2)")
    return joined.select(
        F.col("id").alias("order_id"), "user_id", "status", "total_amount", "created_at",
        F.coalesce("shipments", F.lit(0)).cast("bigint").alias("shipments"),
        "first_shipped_at",
        "completed_at",
        hours_between(F.col("completed_at"), F.col("created_at")).alias("hours_to_complete"),
        amount("shipping_cost").alias("shipping_cost"),
        amount("refund_amount").alias("refund_amount"),
        (F.col("total_amount") - amount("shipping_cost") - amount("refund_amount")).cast("decimal(24,2)").alias("net_amount"),
    )


def product_stock_cover(
    products: DataFrame, inventory: DataFrame, orders: DataFrame, order_items: DataFrame, as_of: _dt.datetime, days: int = 90
) -> DataFrame:
    """How many days each product's available stock lasts at the pace of its delivered sales in the ``days`` before ``as_of``.

    Null without sales, negative where more is reserved than there is.  Repeated order rows and
    repeated lines count once.
    """
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    stock = current_stock(inventory).groupBy(F.col("product_id").alias("_stocked")).agg(
        F.sum(zero("quantity_on_hand") - zero("reserved_qty")).alias("available")
    )
    since, until = (F.lit(t).cast("timestamp_ntz") for t in (as_of - _dt.timedelta(days=days), as_of))
    recent = orders.filter((F.col("status") == DELIVERED) & (F.col("created_at") >= since) & (F.col("created_at") < until))
    lines = order_items.filter(F.col("product_id").isNotNull()).select("id", "order_id", "product_id", "quantity").distinct()
    sold = (
        lines.join(recent.select(F.col("id").alias("_order_key")).distinct(), F.col("order_id") == F.col("_order_key"), "left_semi")
        .groupBy(F.col("product_id").alias("_sold")).agg(F.sum(zero("quantity")).alias("units_sold"))
    )
    joined = products.select(F.col("id").alias("product_id")).join(stock, F.col("product_id") == F.col("_stocked"), "left").join(
        sold, F.col("product_id") == F.col("_sold"), "left"
    ).select("product_id", zero("available").alias("available"), zero("units_sold").alias("units_sold"))
    cover = F.col("available").cast("double") * days / F.col("units_sold")
    return joined.withColumn("days_of_cover", F.when(F.col("units_sold") > 0, cover))
