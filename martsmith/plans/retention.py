"""How many of each month's new customers order again later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martsmith.functions.orders import delivered


def customer_retention(orders: DataFrame, users: DataFrame) -> DataFrame:
    """(cohort_month, months_since, customers, cohort_size, retention).

    A customer is active in the months of their delivered orders and belongs to the first one's cohort.
    Orders of unknown users or without a time are left out.  Orders are reduced to a customer's months
    before users are joined, so an account with many orders is a short list.
    """
    active = (
        orders.filter(delivered(F.col("status")) & F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", (F.year("created_at") * 12 + F.month("created_at") - 1).alias("month"))
        .groupBy("user_id")
        .agg(F.collect_set("month").alias("months"))
    )
    known = active.join(users.select(F.col("id").alias("_user")), F.col("user_id") == F.col("_user"), "left_semi")
    first = F.array_min("months")
    cohorts = known.select(first.alias("first"), F.explode("months").alias("month")).groupBy(
        "first", (F.col("month") - F.col("first")).cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("customers"))
    # Every customer of a cohort is active in its first month.  One row per cohort and month is left here.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    month = F.make_date(F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"), F.lit(1))
    return cohorts.withColumn("cohort_size", size).select(
        month.alias("cohort_month"), "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )
