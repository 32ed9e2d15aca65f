"""Products that are often bought together.

A pair can't be more frequent than either of its products, so products of few baskets
are dropped before any pair is made.  Pairs are counted where they are made, and only
counts are shuffled.  A basket of thousands of products has millions of pairs; it is cut
into blocks of products, and each pair of blocks is a row of its own.  These rows are dealt
over as many tasks as their pairs need, so that the pairs a task counts stay bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.orders import delivered
from martsmith.operators.joins import dealt
from martsmith.session import written

# Products of one basket whose pairs a single row may make.
BLOCK = 64


def baskets(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """(order_id, product_id): the distinct known products of every order id that was delivered."""
    bought = orders.filter(delivered(F.col("status"))).select(F.col("id").alias("_order")).distinct()
    lines = order_items.filter("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    return lines.join(bought, F.col("order_id") == F.col("_order"), "left_semi")


def _ordered_pairs(first: Column, second: Column) -> Column:
    """Every value of ``first`` with each larger one of ``second``."""
    return F.flatten(F.transform(first, lambda a: F.transform(
        F.filter(second, lambda b: b > a), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))
    )))


def products_bought_together(orders: DataFrame, order_items: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs that at least ``min_orders`` baskets hold, with their shares and lift.

    share_a is the part of the baskets with product_a that also hold product_b, and share_b the other way
    round; lift is how many times more frequent the pair is than if products were bought independently.
    """
    held = written(baskets(orders, order_items), "baskets")
    n_baskets = held.select("order_id").distinct().count()
    frequent = written(held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_orders), "basket_products")
    products = F.sort_array(F.collect_list("product_id"))
    kept = held.join(frequent, "product_id", "left_semi").groupBy("order_id").agg(products.alias("products")).filter(F.size("products") > 1)

    last = F.floor((F.size("products") - 1) / BLOCK).cast("int")
    block = lambda i: F.slice("products", i * BLOCK + 1, F.lit(BLOCK))
    blocks = written(
        kept.select("order_id", "products", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("i"))
        .select("order_id", "products", "i", F.explode(F.sequence("i", "last")).alias("j"))
        .select("order_id", "i", "j", block(F.col("i")).alias("first"), block(F.col("j")).alias("second")),
        "basket_blocks",
    )
    a, b = F.size("first").cast("long"), F.size("second")
    n_pairs = blocks.agg(F.sum(F.when(F.col("i") == F.col("j"), a * (b - 1) / 2).otherwise(a * b)).cast("long")).first()[0] or 0
    pairs = (
        dealt(blocks, n_pairs, F.xxhash64("order_id", "i", "j"))
        .select(F.inline(_ordered_pairs(F.col("first"), F.col("second"))))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    )
    counted = (
        pairs.filter(F.col("orders") >= min_orders)
        .join(frequent.toDF("product_a", "n_a"), "product_a")
        .join(frequent.toDF("product_b", "n_b"), "product_b")
    )
    expected = F.col("n_a").cast("double") * F.col("n_b")
    return counted.select(
        "product_a", "product_b", "orders",
        (F.col("orders") / F.col("n_a")).alias("share_a"),
        (F.col("orders") / F.col("n_b")).alias("share_b"),
        (F.col("orders").cast("double") * F.lit(n_baskets) / expected).alias("lift"),
    )
