"""What was packed into shipments: gaps against the orders, and costs by product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.orders import normalised_status
from martsmith.operators.joins import checked_broadcast, dealt


def order_packing_gaps(order_items: DataFrame, shipments: DataFrame, shipment_items: DataFrame) -> DataFrame:
    """Products of which more or fewer units were packed than ordered, for every order id with a shipment.

    All shipments of an order count together, and an order line counts once however often it is repeated.
    """
    sent = shipments.filter("order_id is not null").select(F.col("id").alias("shipment_id"), "order_id")
    n_lines, n_packed = order_items.count(), shipment_items.count()
    # Lines of an order stay together from here on: neither the join nor the grouping moves them again.
    lines = (
        dealt(order_items.filter("order_id is not null and product_id is not null"), n_lines, "order_id")
        .join(dealt(sent.select("order_id"), n_lines, "order_id"), "order_id", "left_semi")
        .groupBy("order_id", "product_id", "id").agg(F.max("quantity").alias("ordered"))
        .select("order_id", "product_id", "ordered", F.lit(None).cast("int").alias("packed"))
    )
    items = dealt(shipment_items.filter("shipment_id is not null and product_id is not null"), n_packed, "shipment_id")
    packed = items.join(dealt(sent, n_packed, "shipment_id"), "shipment_id").select(
        "order_id", "product_id", F.lit(None).cast("int").alias("ordered"), F.col("quantity").alias("packed")
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return (
        dealt(lines.unionByName(packed), n_lines + n_packed, "order_id")
        .groupBy("order_id", "product_id").agg(total("ordered"), total("packed"))
        .withColumn("gap", F.col("packed") - F.col("ordered"))
        .filter("gap <> 0")
    )


def mart_product_fulfilment_cost(
    shipments: DataFrame, shipment_items: DataFrame, returns: DataFrame, products: DataFrame
) -> DataFrame:
    """Shipping cost and refunds per product: each shipment's amounts, shared by the value of what was packed.

    Where nothing packed has a price, units count instead.  What no product can be charged with, such as the cost
    of shipments without items, is in the row without a product, so that the totals stay those of the shipments.
    """
    prices = checked_broadcast(products.select(F.col("id").alias("product_id"), F.greatest("price", F.lit(0)).alias("_price")))
    items = (
        shipment_items.filter("shipment_id is not null and quantity > 0")
        .groupBy("shipment_id", "product_id").agg(F.sum("quantity").alias("_units"))
        .join(prices, "product_id", "left")
        .withColumn("_value", F.col("_units") * F.coalesce(F.col("_price").cast("double"), F.lit(0.0)))
    )
    totals = items.groupBy("shipment_id").agg(F.sum("_value").alias("_all_value"), F.sum("_units").alias("_all_units"))
    refunds = (
        returns.filter(normalised_status(F.col("status")) == "refunded")
        .groupBy("shipment_id").agg(F.sum("refund_amount").alias("_refund"))
    )
    amounts = (
        shipments.select(F.col("id").alias("shipment_id"), F.col("total_cost").alias("_cost"))
        .join(refunds, "shipment_id", "left")
        .join(totals, "shipment_id", "left")
    )
    by_value = F.when(F.col("_all_value") > 0, F.col("_value") / F.col("_all_value"))
    share = F.coalesce(by_value, F.col("_units") / F.col("_all_units"), F.lit(1.0))
    charged = lambda c: F.sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) * share)
    return amounts.join(items, "shipment_id", "left").groupBy("product_id").agg(
        F.coalesce(F.sum("_units"), F.lit(0)).alias("units"),
        charged("_cost").alias("shipping_cost"),
        charged("_refund").alias("refund_amount"),
    )
