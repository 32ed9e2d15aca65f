"""Ranking cities and countries as sites for a new warehouse.

Demand is measured on delivered orders that have both coordinates and at
least one line.  By default an order counts once per line (its amount is
summed per line and its point is weighted by its lines), which is how the
marts have always been defined; ``grain="order"`` counts each order once.

Lines are first reduced to one row per order (number of lines, units), and
exact repeats of an order row are collapsed into a ``copies`` count, so all
later steps work at order grain with weights instead of at line grain:

    points   = delivered located orders x lines per order   (one row per order row)
    demand   = points x places, grouped by place             (partial aggregation)
    distance = mean over points, per candidate               (operators.distance)

Candidate frames have one row per place (bounded by the place tables), so
the totals, min/max normalisation and final rank over them are cheap.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.functions.geo import haversine_km
from martsmith.functions.orders import delivered, percent
from martsmith.operators.distance import greedy_sites, new_site_savings, weighted_site_sums
from martsmith.operators.joins import checked_broadcast
from martsmith.session import written

LINE = "line"
ORDER = "order"

# Score weights: demand score, and final score (which adds distance).
DEMAND_WEIGHTS = {"orders": Decimal("0.55"), "revenue": Decimal("0.30"), "customers": Decimal("0.15")}
FINAL_WEIGHTS = {
    "orders": Decimal("0.45"),
    "revenue": Decimal("0.30"),
    "customers": Decimal("0.15"),
    "distance": Decimal("0.10"),
}

_ORDER_COLUMNS = ("id", "user_id", "total_amount", "city_id", "country_iso", "order_lat", "order_lon")


def _located_delivered(orders: DataFrame) -> DataFrame:
    return orders.filter(
        delivered(F.col("status")) & F.col("order_lat").isNotNull() & F.col("order_lon").isNotNull()
    )


def delivered_lines(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per (delivered located order row, line): the order's fields and the line's quantity."""
    lines = order_items.select(F.col("order_id").alias("_order_key"), "quantity")
    located = _located_delivered(orders).select(*_ORDER_COLUMNS)
    joined = located.join(lines, located["id"] == lines["_order_key"], "inner")
    return joined.select(
        F.col("id").alias("order_id"),
        "user_id",
        "total_amount",
        "city_id",
        "country_iso",
        "order_lat",
        "order_lon",
        "quantity",
    )


def line_stats(order_items: DataFrame) -> DataFrame:
    """Per order id: ``lines`` (line rows) and ``units`` (sum of quantities)."""
    return order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )


def order_points(orders: DataFrame, order_items: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Delivered located orders with at least one line, one row per distinct order row.

    Columns: the order's fields, ``copies`` (raw repeats of the row), ``lines``
    (its number of lines) and ``units`` (sum of line quantities).  Repeats
    collapse map-side before any shuffle, so an order id repeated on a large
    share of the rows never lands in one task whole.
    ``stats`` may give line statistics instead of lines, in several partial
    rows per order, which are added up.
    """
    if stats is None:
        per_order = line_stats(order_items)
    else:
        per_order = stats.groupBy("order_id").agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))
    per_order = per_order.withColumnRenamed("order_id", "_order_key")
    located = (
        _located_delivered(orders)
        .select(*_ORDER_COLUMNS)
        .groupBy(*_ORDER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    joined = located.join(per_order, located["id"] == per_order["_order_key"], "inner")
    return joined.select(
        F.col("id").alias("order_id"),
        *_ORDER_COLUMNS[1:],
        "copies",
        "lines",
        "units",
    )


def _weights(points: DataFrame, grain: str) -> DataFrame:
    """Add the revenue weight, unit count and distance weight of each point for ``grain``."""
    if grain not in (LINE, ORDER):
        raise ValueError(f"grain must be {LINE!r} or {ORDER!r}")
    line_rows = F.col("copies") * F.col("lines")
    return points.withColumns(
        {
            "revenue_part": F.col("total_amount")
            * (line_rows if grain == LINE else F.lit(1)).cast("decimal(20,0)"),
            "unit_part": F.col("units") * F.col("copies"),
            "weight": line_rows if grain == LINE else F.lit(1),
        }
    )


def _demand_measures() -> list[Column]:
    return [
        F.count_distinct("order_id").alias("delivered_orders"),
        F.sum("revenue_part").cast("decimal(18,2)").alias("revenue"),
        F.count_distinct("user_id").alias("customers"),
        F.sum("unit_part").cast("bigint").alias("units_sold"),
    ]


def _with_average(demand: DataFrame) -> DataFrame:
    average = F.round(
        F.col("revenue").cast("decimal(18,2)") / F.col("delivered_orders").cast("decimal(20,0)"), 2
    )
    return demand.withColumn("avg_order_value", average.cast("decimal(18,2)"))


def city_dimension(cities: DataFrame) -> DataFrame:
    return checked_broadcast(
        cities.select(
            F.col("id").alias("_city_key"),
            F.col("name").alias("city_name"),
            F.col("country_iso").alias("city_country_iso"),
            F.col("lat").alias("city_lat"),
            F.col("lon").alias("city_lon"),
        )
    )


def country_dimension(countries: DataFrame) -> DataFrame:
    return checked_broadcast(
        countries.select(
            F.col("iso_code").alias("_iso_key"),
            F.col("name").alias("country_name"),
            F.col("lat").alias("country_lat"),
            F.col("lon").alias("country_lon"),
        )
    )


def city_demand_from_points(
    points: DataFrame, cities: DataFrame, countries: DataFrame, grain: str = LINE
) -> DataFrame:
    places, nations = city_dimension(cities), country_dimension(countries)
    joined = (
        _weights(points, grain)
        .join(places, F.col("city_id") == places["_city_key"], "inner")
        .join(nations, F.col("country_iso") == nations["_iso_key"], "inner")
    )
    demand = joined.groupBy(
        "city_id", "city_name", "city_country_iso", "country_name", "city_lat", "city_lon"
    ).agg(*_demand_measures())
    return _with_average(demand.withColumnRenamed("city_country_iso", "country_iso"))


def country_demand_from_points(
    points: DataFrame, countries: DataFrame, grain: str = LINE
) -> DataFrame:
    nations = country_dimension(countries)
    joined = _weights(points, grain).join(
        nations, F.col("country_iso") == nations["_iso_key"], "inner"
    )
    demand = joined.groupBy("country_iso", "country_name", "country_lat", "country_lon").agg(
        *_demand_measures()
    )
    return _with_average(demand)


def city_demand(
    orders: DataFrame, order_items: DataFrame, cities: DataFrame, countries: DataFrame
) -> DataFrame:
    """Delivered demand per candidate city, revenue counted once per line."""
    return city_demand_from_points(order_points(orders, order_items), cities, countries)


def country_demand(orders: DataFrame, order_items: DataFrame, countries: DataFrame) -> DataFrame:
    """Delivered demand per candidate country, revenue counted once per line."""
    return country_demand_from_points(order_points(orders, order_items), countries)


def _everything() -> Window:
    # Candidate frames hold one row per place, so a window over all rows is small.
    return Window.partitionBy()


def with_shares(demand: DataFrame) -> DataFrame:
    """Add order_share and revenue_share: percent of the candidate totals, 2 places."""
    total_orders = F.sum("delivered_orders").over(_everything())
    total_revenue = F.sum("revenue").over(_everything())
    return demand.withColumns(
        {
            "order_share": percent(F.col("delivered_orders"), total_orders),
            "revenue_share": percent(F.col("revenue"), total_revenue),
        }
    )


def demand_shares(
    orders: DataFrame, order_items: DataFrame, cities: DataFrame, countries: DataFrame
) -> DataFrame:
    shared = with_shares(city_demand(orders, order_items, cities, countries))
    return shared.select("city_id", "country_iso", "country_name", "order_share", "revenue_share")


def _distance_points(points: DataFrame, grain: str) -> DataFrame:
    return _weights(points, grain).select(
        F.col("order_lat").alias("lat"), F.col("order_lon").alias("lon"), "weight"
    )


def mean_distances(
    points: DataFrame, candidates: DataFrame, key: str, lat: str, lon: str, grain: str = LINE
) -> DataFrame:
    """Per candidate ``key``: mean distance in km to every point (NULL without coordinates).

    Candidate rows sharing a key pool their distances.
    """
    sites = candidates.select(key, lat, lon)
    sums = weighted_site_sums(
        _distance_points(points, grain), sites, key, site_lat=lat, site_lon=lon
    )
    return sums.select(
        key,
        F.when(F.col("wcount") > 0, F.col("wsum") / F.col("wcount")).alias("avg_distance_km"),
    )


def city_mean_distance(
    orders: DataFrame, order_items: DataFrame, cities: DataFrame, countries: DataFrame
) -> DataFrame:
    points = written(order_points(orders, order_items), "order_points")
    demand = city_demand_from_points(points, cities, countries)
    return mean_distances(points, demand, "city_id", "city_lat", "city_lon")


def country_mean_distance(
    orders: DataFrame, order_items: DataFrame, countries: DataFrame
) -> DataFrame:
    points = written(order_points(orders, order_items), "order_points")
    demand = country_demand_from_points(points, countries)
    return mean_distances(points, demand, "country_iso", "country_lat", "country_lon")


def order_city_distance(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Distance from every located order row to the coordinates of its (located) city."""
    places = checked_broadcast(
        cities.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
            F.col("id").alias("_city_key"), F.col("lat").alias("city_lat"), F.col("lon").alias("city_lon")
        )
    )
    located = orders.filter(F.col("order_lat").isNotNull() & F.col("order_lon").isNotNull())
    joined = located.join(places, located["city_id"] == places["_city_key"], "inner")
    return joined.select(
        F.col("id").alias("order_id"),
        "city_id",
        haversine_km(F.col("order_lat"), F.col("order_lon"), F.col("city_lat"), F.col("city_lon")).alias(
            "distance_km"
        ),
    )


def order_location_outliers(orders: DataFrame, cities: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Orders whose point lies more than ``max_km`` from the city they name."""
    return order_city_distance(orders, cities).filter(F.col("distance_km") > F.lit(float(max_km)))


# ---------------------------------------------------------------- normalisation and scores

_UNIT = "decimal(21,20)"  # a value in [0, 1] with 20 decimals


def _min_max(col: str, integer_division: bool) -> Column:
    """(x - min) / (max - min) over all candidates; NULL when max = min or x is NULL.

    With ``integer_division`` the integer counts divide with truncation, so the
    result is 1 at the maximum and 0 everywhere else.
    """
    low = F.min(col).over(_everything())
    spread = F.nullif(F.max(col).over(_everything()) - low, F.lit(0))
    if integer_division:
        return F.floor((F.col(col) - low) / spread).cast(_UNIT)
    return ((F.col(col) - low).cast("decimal(20,2)") / spread.cast("decimal(20,2)")).cast(_UNIT)


def with_norms(candidates: DataFrame, integer_division: bool = True) -> DataFrame:
    """Min-max normalised orders, revenue, customers and inverted rounded distance."""
    return candidates.withColumns(
        {
            "norm_orders": _min_max("delivered_orders", integer_division),
            "norm_revenue": _min_max("revenue", False),
            "norm_customers": _min_max("customers", integer_division),
            "norm_distance": (F.lit(1) - _min_max("avg_distance_km", False)).cast(_UNIT),
        }
    )


def _weighted(weights: dict) -> Column:
    total = None
    for name, w in weights.items():
        term = F.lit(w) * F.col(f"norm_{name}")
        total = term if total is None else total + term
    return total


def with_scores(normed: DataFrame) -> DataFrame:
    """Demand, distance and final scores (4 places) and the rank by unrounded final score."""
    final = _weighted(FINAL_WEIGHTS)
    order = Window.orderBy(F.col("_final").desc_nulls_first())
    return (
        normed.withColumn("_final", final)
        .withColumns(
            {
                "demand_score": F.round(_weighted(DEMAND_WEIGHTS), 4).cast("decimal(5,4)"),
                "distance_score": F.round(F.col("norm_distance"), 4).cast("decimal(5,4)"),
                "final_score": F.round(F.col("_final"), 4).cast("decimal(5,4)"),
                "candidate_rank": F.rank().over(order).cast("bigint"),
            }
        )
        .drop("_final")
    )


_SHARED = (
    "delivered_orders",
    "revenue",
    "customers",
    "units_sold",
    "avg_order_value",
    "order_share",
    "revenue_share",
    "avg_distance_km",
    "demand_score",
    "distance_score",
    "final_score",
    "candidate_rank",
)


def _combine(demand: DataFrame, distances: DataFrame, key: str) -> DataFrame:
    combined = with_shares(demand).join(distances, key, "inner")
    return combined.withColumn(
        "avg_distance_km", F.round(F.col("avg_distance_km"), 2).cast("decimal(7,2)")
    )


def city_candidates(
    orders: DataFrame,
    order_items: DataFrame,
    cities: DataFrame,
    countries: DataFrame,
    grain: str = LINE,
    integer_division: bool = True,
    points: DataFrame | None = None,
) -> DataFrame:
    """Cities with demand, shares, distance and normalised measures, before scoring."""
    points = written(order_points(orders, order_items), "order_points") if points is None else points
    # One row per place; read for the site list and again for the scores.
    demand = written(city_demand_from_points(points, cities, countries, grain), "city_demand")
    distances = mean_distances(points, demand, "city_id", "city_lat", "city_lon", grain)
    return with_norms(_combine(demand, distances, "city_id"), integer_division)


def candidate_norms(
    orders: DataFrame, order_items: DataFrame, cities: DataFrame, countries: DataFrame
) -> DataFrame:
    normed = city_candidates(orders, order_items, cities, countries)
    return normed.select(
        "city_id",
        "country_name",
        *[F.col(c).cast("double").alias(c) for c in ("norm_orders", "norm_revenue", "norm_customers", "norm_distance")],
    )


def mart_warehouse_candidates(
    orders: DataFrame,
    order_items: DataFrame,
    cities: DataFrame,
    countries: DataFrame,
    grain: str = LINE,
    integer_division: bool = True,
    points: DataFrame | None = None,
) -> DataFrame:
    """Candidate cities ranked by demand and mean distance to all delivered lines.

    ``points`` may pass in :func:`order_points` already computed, to share it.
    """
    scored = with_scores(
        city_candidates(orders, order_items, cities, countries, grain, integer_division, points)
    )
    return scored.select("country_iso", "country_name", "city_id", "city_name", *_SHARED).orderBy(
        "candidate_rank", "city_id", "country_name"
    )


def mart_country_candidates(
    orders: DataFrame,
    order_items: DataFrame,
    countries: DataFrame,
    grain: str = LINE,
    integer_division: bool = True,
    points: DataFrame | None = None,
) -> DataFrame:
    """Candidate countries ranked by demand and mean distance to all delivered lines."""
    points = written(order_points(orders, order_items), "order_points") if points is None else points
    demand = written(country_demand_from_points(points, countries, grain), "country_demand")
    distances = mean_distances(points, demand, "country_iso", "country_lat", "country_lon", grain)
    scored = with_scores(with_norms(_combine(demand, distances, "country_iso"), integer_division))
    return scored.select(
        "country_iso",
        "country_name",
        F.round(F.col("country_lat").cast("decimal(20,10)"), 4).cast("decimal(7,4)").alias("lat"),
        F.round(F.col("country_lon").cast("decimal(20,10)"), 4).cast("decimal(7,4)").alias("lon"),
        *_SHARED,
    ).orderBy("candidate_rank", "country_iso", "country_name")


def top_warehouse_candidates(candidates: DataFrame, top: int = 10) -> DataFrame:
    """Rows ranked ``top`` or better; ties at the boundary stay, so the count can differ."""
    return candidates.filter(F.col("candidate_rank") <= top)


def top_city_per_country(candidates: DataFrame) -> DataFrame:
    """Per country code, the best-ranked candidate rows (ties kept)."""
    best = F.min("candidate_rank").over(Window.partitionBy("country_iso"))
    return (
        candidates.withColumn("_best", best)
        .filter(F.col("candidate_rank") == F.col("_best"))
        .select("country_iso", "country_name", "city_id", "city_name", "final_score", "candidate_rank")
    )


def greedy_multi_site_selection(
    orders: DataFrame, order_items: DataFrame, cities: DataFrame, countries: DataFrame, k: int = 3
) -> DataFrame:
    """Pick ``k`` candidate cities one at a time, each minimising the mean distance from
    delivered lines to their nearest chosen city.  Returns (step, city_id, mean_distance_km)."""
    points = written(order_points(orders, order_items), "order_points")
    demand = city_demand_from_points(points, cities, countries)
    sites = demand.select("city_id", "city_lat", "city_lon").distinct()
    return greedy_sites(
        _distance_points(points, LINE), sites, "city_id", k, site_lat="city_lat", site_lon="city_lon"
    )


def new_site_benefit(
    orders: DataFrame, order_items: DataFrame, cities: DataFrame, countries: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Per located candidate city: the mean way from delivered lines to the nearest active warehouse now and with
    one more in that city, and how many lines it would be closest to."""
    points = written(order_points(orders, order_items), "order_points")
    demand = city_demand_from_points(points, cities, countries)
    sites = demand.select("city_id", F.col("city_lat").alias("lat"), F.col("city_lon").alias("lon")).distinct()
    savings = new_site_savings(_distance_points(points, LINE), warehouses.filter("is_active"), sites, "city_id")
    return savings.select(
        "city_id", F.col("mean_now").alias("mean_km_now"), F.col("mean_with").alias("mean_km_with_site"),
        F.col("closer").cast("bigint").alias("lines_closer"),
    )
