"""Approximate answers that trade a stated error for cheaper aggregation.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) merge map-side, so no (group, value) pairs are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.orders import delivered
from martsmith.operators.joins import checked_broadcast
from martsmith.plans import siting
from martsmith.session import written

# 2^16 registers keep the relative error of nearly every group far below 2% (one standard
# deviation is 0.4%), at 64 KB per group.
SKETCH_BITS = 16
# Groups whose estimate is below this are recounted exactly.
EXACT_BELOW = 200


def approx_city_customers(
    orders: DataFrame, order_items: DataFrame, cities: DataFrame, countries: DataFrame
) -> DataFrame:
    """Estimated distinct delivered customers per candidate city; small groups counted exactly.

    A sketch per group gives the estimate.  Groups the sketch calls small are
    recounted exactly from their (group, user) pairs, of which there are at
    most EXACT_BELOW per group, so the exact pass stays small however large
    the data.
    """
    keys = ["city_id", "city_name", "city_country_iso", "country_name", "city_lat", "city_lon"]
    points = siting.order_points(orders, order_items)
    placed = (
        points.join(siting.city_dimension(cities), F.col("city_id") == F.col("_city_key"), "inner")
        .join(siting.country_dimension(countries), F.col("country_iso") == F.col("_iso_key"), "inner")
        .select(*keys, "user_id")
    )
    sketch = F.hll_sketch_agg("user_id", SKETCH_BITS)
    estimates = written(
        placed.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).alias("_estimate")), "customer_estimates"
    )
    # A group is fixed by its city and country name; the other keys follow from the city.
    small = estimates.filter(F.col("_estimate") < EXACT_BELOW).select(
        F.col("city_id").alias("_small_city"), F.col("country_name").alias("_small_country")
    )
    exact = (
        placed.join(
            checked_broadcast(small),
            (F.col("city_id") == F.col("_small_city"))
            & F.col("country_name").eqNullSafe(F.col("_small_country")),
            "left_semi",
        )
        .groupBy(F.col("city_id").alias("_exact_city"), F.col("country_name").alias("_exact_country"))
        .agg(F.count_distinct("user_id").alias("_exact"))
    )
    joined = estimates.join(
        exact,
        (F.col("city_id") == F.col("_exact_city")) & F.col("country_name").eqNullSafe(F.col("_exact_country")),
        "left",
    )
    return joined.select(
        "city_id",
        "country_name",
        F.coalesce(F.col("_exact"), F.col("_estimate")).cast("double").alias("customers_estimate"),
    )


def approx_order_amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivered order amounts per country code.

    Every answer is an amount present in the group, within 1/accuracy of
    the target rank.
    """
    values = orders.filter(delivered(F.col("status")) & F.col("total_amount").isNotNull())
    per_country = values.groupBy("country_iso").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return per_country.select(
        "country_iso",
        "n",
        *[F.col("_q")[i].cast("decimal(12,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )
