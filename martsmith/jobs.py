"""Runnable jobs: each takes a SparkSession and the folder of source extracts.

The folder holds one Parquet dataset per source table
(``<folder>/shop_orders.parquet``, ``<folder>/wms_shipments.parquet``, ...).
In its place, all jobs but the streams also take any other source of tables, such
as a database (``sources.jdbc.JdbcSource``).
Every job reads the whole tables it needs and returns a DataFrame; jobs that
publish tables write them under the shared folder named by
``spark.checkpoint.dir`` and return their report.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith import schemas
from martsmith.plans import approx, baskets, checks, facts, forecast, loads, pipeline, profiling, quarantine
from martsmith.plans import packed, retention, rfm, siting, stock, wms
from martsmith.session import run_folder, written
from martsmith.sources.store import TableStore
from martsmith.sources.tables import Shop, Source, Wms, as_source
from martsmith.streaming import daily, demand, orders
from martsmith.streaming.sources import table_stream


# A folder of Parquet extracts, or any source of tables.
Extracts = str | Source


def _shop(spark: SparkSession, source_dir: Extracts) -> Shop:
    return Shop.read(spark, as_source(source_dir))


def _wms(spark: SparkSession, source_dir: Extracts) -> Wms:
    return Wms.read(spark, as_source(source_dir))


# Files that one micro-batch of the stream jobs takes.
FILES_PER_BATCH = 200


def _published(spark: SparkSession, name: str, mart: DataFrame, target: str | None) -> DataFrame:
    """Replace the mart ``name`` in ``target`` (default: a new folder) whole; the rows now in it."""
    store = _store(spark, target, "mart")
    store.write(name, mart, schema=pipeline.MART_SCHEMAS[name])
    return store.read(name)


def _all_tables(spark: SparkSession, source_dir: Extracts) -> dict[str, DataFrame]:
    source = as_source(source_dir)
    return {spec.source: source.read(spark, spec) for spec in schemas.ALL_TABLES}


# ------------------------------------------------------------------ facts


def _mart_orders(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    s = _shop(spark, source_dir)
    return facts.mart_orders(s.orders, s.users, s.cities, s.countries)


def mart_orders(spark: SparkSession, source_dir: Extracts, target: str | None = None) -> DataFrame:
    """Order fact: orders of known users with customer, delivered flag, date and place names.  Replaces the mart in ``target``."""
    return _published(spark, "orders", _mart_orders(spark, source_dir), target)


def _mart_sales_items(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    s = _shop(spark, source_dir)
    return facts.mart_sales_items(
        s.order_items, s.orders, s.users, s.products, s.cities, s.countries
    )


def mart_sales_items(spark: SparkSession, source_dir: Extracts, target: str | None = None) -> DataFrame:
    """Sales-line fact: lines of known orders, users and products with the line amount.  Replaces the mart in ``target``."""
    return _published(spark, "sales_items", _mart_sales_items(spark, source_dir), target)


# ------------------------------------------------------------------ RFM


def rfm_analysis_date(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """The day after the latest delivered order, the reference day for recency."""
    return rfm.analysis_date(_shop(spark, source_dir).orders)


def rfm_metrics(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Recency, frequency and monetary value per user over delivered orders."""
    return rfm.rfm_metrics(_shop(spark, source_dir).orders)


def rfm_percent_ranks(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """rfm_metrics with the exact percent rank of each metric across all users."""
    return rfm.rfm_percent_ranks(_shop(spark, source_dir).orders)


def approx_rfm_percent_ranks(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Percent ranks of the RFM metrics from quantile sketches, within 0.01."""
    ranked = rfm.rfm_percent_ranks(_shop(spark, source_dir).orders, exact=False)
    return ranked.select("user_id", "r_rank", "f_rank", "m_rank")


def rfm_scores(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """RFM scores 1-5, code and segment for every delivered user id."""
    return rfm.rfm_scores(_shop(spark, source_dir).orders)


def _mart_rfm_customers(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    s = _shop(spark, source_dir)
    return rfm.mart_rfm_customers(s.orders, s.users)


def mart_rfm_customers(spark: SparkSession, source_dir: Extracts, target: str | None = None) -> DataFrame:
    """RFM customer mart: known customers with their scores and segment.  Replaces the mart in ``target``."""
    return _published(spark, "rfm_customers", _mart_rfm_customers(spark, source_dir), target)


def rfm_segment_counts(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Customers, monetary total and customer share per RFM segment."""
    s = _shop(spark, source_dir)
    return rfm.rfm_segment_counts(rfm.mart_rfm_customers(s.orders, s.users))


def rfm_segment_transitions(spark: SparkSession, source_dir: Extracts, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """How customers moved between segments from their orders before ``cutoff`` to all data."""
    s = _shop(spark, source_dir)
    return rfm.rfm_segment_transitions(s.orders, s.users, cutoff)


# ------------------------------------------------------------------ siting


def delivered_lines(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Lines of delivered orders that have both coordinates."""
    s = _shop(spark, source_dir)
    return siting.delivered_lines(s.orders, s.order_items)


def city_demand(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Delivered demand per candidate city (orders, line-counted revenue, customers, units)."""
    s = _shop(spark, source_dir)
    return siting.city_demand(s.orders, s.order_items, s.cities, s.countries)


def country_demand(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Delivered demand per candidate country."""
    s = _shop(spark, source_dir)
    return siting.country_demand(s.orders, s.order_items, s.countries)


def demand_shares(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Each candidate city's share of candidate orders and revenue."""
    s = _shop(spark, source_dir)
    return siting.demand_shares(s.orders, s.order_items, s.cities, s.countries)


def order_city_distance(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Distance from each located order to its located city."""
    s = _shop(spark, source_dir)
    return siting.order_city_distance(s.orders, s.cities)


def order_location_outliers(spark: SparkSession, source_dir: Extracts, max_km: float = 100.0) -> DataFrame:
    """Orders more than ``max_km`` from the city they name."""
    s = _shop(spark, source_dir)
    return siting.order_location_outliers(s.orders, s.cities, max_km)


def city_mean_distance(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Mean distance from each candidate city to every delivered located line."""
    s = _shop(spark, source_dir)
    return siting.city_mean_distance(s.orders, s.order_items, s.cities, s.countries)


def country_mean_distance(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Mean distance from each candidate country to every delivered located line."""
    s = _shop(spark, source_dir)
    return siting.country_mean_distance(s.orders, s.order_items, s.countries)


def candidate_norms(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Min-max normalised measures of the city candidates, before weighting."""
    s = _shop(spark, source_dir)
    return siting.candidate_norms(s.orders, s.order_items, s.cities, s.countries)


def _mart_warehouse_candidates(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    s = _shop(spark, source_dir)
    return siting.mart_warehouse_candidates(s.orders, s.order_items, s.cities, s.countries)


def mart_warehouse_candidates(spark: SparkSession, source_dir: Extracts, target: str | None = None) -> DataFrame:
    """Cities ranked as sites for a new warehouse.  Replaces the mart in ``target``."""
    return _published(spark, "warehouse_candidates", _mart_warehouse_candidates(spark, source_dir), target)


def _mart_country_candidates(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    s = _shop(spark, source_dir)
    return siting.mart_country_candidates(s.orders, s.order_items, s.countries)


def mart_country_candidates(spark: SparkSession, source_dir: Extracts, target: str | None = None) -> DataFrame:
    """Countries ranked as sites for a new warehouse.  Replaces the mart in ``target``."""
    return _published(spark, "country_candidates", _mart_country_candidates(spark, source_dir), target)


def mart_warehouse_candidates_corrected(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """City ranking counting each order once, with fractional normalisation."""
    s = _shop(spark, source_dir)
    return siting.mart_warehouse_candidates(
        s.orders, s.order_items, s.cities, s.countries, grain=siting.ORDER, integer_division=False
    )


def mart_country_candidates_corrected(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Country ranking counting each order once, with fractional normalisation."""
    s = _shop(spark, source_dir)
    return siting.mart_country_candidates(
        s.orders, s.order_items, s.countries, grain=siting.ORDER, integer_division=False
    )


def top_warehouse_candidates(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Candidate cities ranked 10 or better, ties kept."""
    return siting.top_warehouse_candidates(_mart_warehouse_candidates(spark, source_dir))


def top_city_per_country(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """The best-ranked candidate cities of each country code."""
    return siting.top_city_per_country(_mart_warehouse_candidates(spark, source_dir))


def greedy_multi_site_selection(spark: SparkSession, source_dir: Extracts, k: int = 3) -> DataFrame:
    """``k`` cities chosen one by one to minimise mean distance to the nearest chosen site."""
    s = _shop(spark, source_dir)
    return siting.greedy_multi_site_selection(s.orders, s.order_items, s.cities, s.countries, k)


def new_site_benefit(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """How much a warehouse in each candidate city would shorten the way to delivered lines."""
    s = _shop(spark, source_dir)
    return siting.new_site_benefit(s.orders, s.order_items, s.cities, s.countries, _wms(spark, source_dir).warehouses)


def approx_city_customers(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Distinct delivered customers per candidate city from sketches; small cities exact."""
    s = _shop(spark, source_dir)
    return approx.approx_city_customers(s.orders, s.order_items, s.cities, s.countries)


def approx_order_amount_quantiles(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivered amounts per country code."""
    return approx.approx_order_amount_quantiles(_shop(spark, source_dir).orders)


# ------------------------------------------------------------------ checks


def check_orders_count(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Raw order rows against order-fact rows."""
    s = _shop(spark, source_dir)
    return checks.check_orders_count(s.orders, facts.mart_orders(s.orders, s.users, s.cities, s.countries))


def check_sales_items_count(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Raw order lines against sales-line fact rows."""
    s = _shop(spark, source_dir)
    mart = facts.mart_sales_items(s.order_items, s.orders, s.users, s.products, s.cities, s.countries)
    return checks.check_sales_items_count(s.order_items, mart)


def check_rfm_distinct_users(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Distinct delivered users against RFM customer rows."""
    s = _shop(spark, source_dir)
    return checks.check_rfm_distinct_users(s.orders, rfm.mart_rfm_customers(s.orders, s.users))


def check_rfm_revenue(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Delivered revenue against the RFM customers' monetary total."""
    s = _shop(spark, source_dir)
    return checks.check_rfm_revenue(s.orders, rfm.mart_rfm_customers(s.orders, s.users))


def check_candidates_not_empty(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Both candidate rankings have rows."""
    s = _shop(spark, source_dir)
    points = written(siting.order_points(s.orders, s.order_items), "order_points")
    return checks.check_candidates_not_empty(
        siting.mart_warehouse_candidates(s.orders, s.order_items, s.cities, s.countries, points=points),
        siting.mart_country_candidates(s.orders, s.order_items, s.countries, points=points),
    )


# ------------------------------------------------------------------ data quality and reports


def orphan_orders(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Orders whose user is NULL or unknown."""
    s = _shop(spark, source_dir)
    return profiling.orphan_orders(s.orders, s.users)


def orphan_order_items(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Order lines whose order or product is missing."""
    s = _shop(spark, source_dir)
    return profiling.orphan_order_items(s.order_items, s.orders, s.products)


def duplicate_keys(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Ids held by more than one row of a raw table, with copies and versions."""
    return profiling.duplicate_keys(_all_tables(spark, source_dir))


def exact_duplicate_rows(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Rows, distinct rows and extra copies of every raw table."""
    return profiling.exact_duplicate_rows(_all_tables(spark, source_dir))


def unmatched_places(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Orders per city id or country code that matches no place."""
    s = _shop(spark, source_dir)
    return profiling.unmatched_places(s.orders, s.cities, s.countries)


def status_profile(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Order statuses as stored, with rows, orders, amount and the delivered flag."""
    return profiling.status_profile(_shop(spark, source_dir).orders)


def users_without_orders(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Users who never placed an order."""
    s = _shop(spark, source_dir)
    return profiling.users_without_orders(s.users, s.orders)


def daily_orders_by_status(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Daily rows, distinct orders and amount per status, from the order fact."""
    return profiling.daily_orders_by_status(_mart_orders(spark, source_dir))


def country_monthly_delivered(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Delivered orders and amount per country and month, from the order fact."""
    return profiling.country_monthly_delivered(_mart_orders(spark, source_dir))


def category_sales(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Delivered lines, units and amount per product category."""
    return profiling.category_sales(_mart_sales_items(spark, source_dir))


def product_revenue_rank(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Products ranked by delivered sales amount."""
    s = _shop(spark, source_dir)
    return profiling.product_revenue_rank(
        facts.delivered_product_sales(s.order_items, s.orders, s.users, s.products, s.cities, s.countries)
    )


# ------------------------------------------------------------------ warehouse management


def shipment_stage_durations(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Hours from shipment creation to each stage."""
    return wms.shipment_stage_durations(_wms(spark, source_dir).shipments)


def carrier_summary(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Shipments, deliveries, cost, weight and transit hours per carrier."""
    w = _wms(spark, source_dir)
    return wms.carrier_summary(w.shipments, w.carriers)


def warehouse_order_distance(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Distance from the dispatching warehouse to the order's point, per shipment."""
    w = _wms(spark, source_dir)
    return wms.warehouse_order_distance(w.shipments, w.warehouses, _shop(spark, source_dir).orders)


def nearest_warehouse_per_city(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Nearest active warehouse of every located city."""
    return wms.nearest_warehouse_per_city(_shop(spark, source_dir).cities, _wms(spark, source_dir).warehouses)


def returns_by_warehouse(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Returns, refunds and return rate per dispatching warehouse."""
    w = _wms(spark, source_dir)
    return wms.returns_by_warehouse(w.returns, w.shipments)


def inventory_below_reorder(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Current stock records below their reorder threshold."""
    return wms.inventory_below_reorder(_wms(spark, source_dir).inventory)


def warehouse_stock_value(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Units on hand and their list-price value per warehouse."""
    return wms.warehouse_stock_value(_wms(spark, source_dir).inventory, _shop(spark, source_dir).products)


def delivered_without_shipment(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Delivered orders with no shipment record."""
    return wms.delivered_without_shipment(_shop(spark, source_dir).orders, _wms(spark, source_dir).shipments)


def shipment_order_status_mismatch(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Shipments whose delivery state disagrees with their order's status."""
    return wms.shipment_order_status_mismatch(_wms(spark, source_dir).shipments, _shop(spark, source_dir).orders)


def validate_marts(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """The six mart checks over marts built from the extracts; fails once listing failures."""
    s = _shop(spark, source_dir)
    points = written(siting.order_points(s.orders, s.order_items), "order_points")
    report = checks.validate_marts(
        s.orders,
        s.order_items,
        facts.mart_orders(s.orders, s.users, s.cities, s.countries),
        facts.mart_sales_items(s.order_items, s.orders, s.users, s.products, s.cities, s.countries),
        rfm.mart_rfm_customers(s.orders, s.users),
        siting.mart_warehouse_candidates(s.orders, s.order_items, s.cities, s.countries, points=points),
        siting.mart_country_candidates(s.orders, s.order_items, s.countries, points=points),
    )
    return checks.require(report)


# ------------------------------------------------------------------ loads and the mart pipeline


def _store(spark: SparkSession, target: str | None, purpose: str) -> TableStore:
    return TableStore(spark, target or run_folder(spark, purpose))


def shop_full_load(spark: SparkSession, source_dir: Extracts, target: str | None = None) -> DataFrame:
    """Copy the six shop extracts into a raw layer (default: a new folder under the shared directory)."""
    return loads.load_shop(spark, as_source(source_dir), _store(spark, target, "raw"))


def wms_full_load(spark: SparkSession, source_dir: Extracts, target: str | None = None) -> DataFrame:
    """Copy the five warehouse-management extracts into raw wms_* tables."""
    return loads.load_wms(spark, as_source(source_dir), _store(spark, target, "raw"))


def full_refresh_orders(spark: SparkSession, source_dir: Extracts, target: str | None = None) -> DataFrame:
    """Replace raw.orders with the orders extract and return the rows now in raw.orders."""
    store = _store(spark, target, "raw")
    loads.full_refresh(spark, as_source(source_dir), schemas.SPECS_BY_SOURCE["shop_orders"], store)
    return store.read("orders")


def reconcile_shop_counts(spark: SparkSession, source_dir: Extracts, raw_dir: str) -> DataFrame:
    """Source against raw counts for the six shop tables; fails once listing mismatches."""
    report = loads.reconcile_counts(spark, as_source(source_dir), TableStore(spark, raw_dir), schemas.SHOP_TABLES)
    return loads.require_reconciled(report)


def reconcile_wms_counts(spark: SparkSession, source_dir: Extracts, raw_dir: str) -> DataFrame:
    """Source against raw counts for the five warehouse tables; fails once listing mismatches."""
    report = loads.reconcile_counts(spark, as_source(source_dir), TableStore(spark, raw_dir), schemas.WMS_TABLES)
    return loads.require_reconciled(report)


def resume_shop_load(spark: SparkSession, source_dir: Extracts, raw_dir: str, run_id: str) -> DataFrame:
    """Finish the interrupted shop load ``run_id`` in ``raw_dir``: reload only unfinished tables."""
    return loads.load_shop(spark, as_source(source_dir), TableStore(spark, raw_dir), run_id=run_id, resume=True)


def consistent_snapshot_load(spark: SparkSession, source_dir: Extracts, target: str | None = None) -> DataFrame:
    """Load the six shop tables as of one point in time (the latest order time)."""
    return loads.snapshot_load(spark, as_source(source_dir), _store(spark, target, "raw"))


def quarantine_raw_rows(spark: SparkSession, source_dir: Extracts, target: str | None = None) -> DataFrame:
    """Split the shop extract into a clean raw layer and rows set aside with a reason; counts of the latter.

    Writes ``<target>/clean`` and ``<target>/set_aside`` (default: a new folder under the shared directory).
    """
    folder = target or run_folder(spark, "quarantine")
    return quarantine.quarantine(
        spark, _shop(spark, source_dir), TableStore(spark, f"{folder}/clean"), TableStore(spark, f"{folder}/set_aside")
    )


def build_marts(spark: SparkSession, source_dir: Extracts, target: str | None = None) -> DataFrame:
    """Rebuild the five marts from the extracts, publish them, validate; fails once on failed checks."""
    return pipeline.build_marts(spark, as_source(source_dir), _store(spark, target, "mart"))


# ------------------------------------------------------------------ streams


def stream_mart_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the order-fact stream over the orders extract until caught up; return the sink's rows."""
    work = run_folder(spark, "stream_mart_orders")
    s = _shop(spark, source_dir)
    query = orders.start_mart_orders(
        spark, table_stream(source_dir, "shop_orders", FILES_PER_BATCH), s.users, s.cities, s.countries,
        sink=f"{work}/sink", checkpoint=f"{work}/checkpoint",
    )
    query.awaitTermination()
    return orders.read_mart_orders(spark, f"{work}/sink")


def stream_daily_delivered_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the daily delivered revenue stream over the orders extract until caught up."""
    work = run_folder(spark, "stream_daily_delivered_revenue")
    query = daily.start_daily_delivered_revenue(
        spark, table_stream(source_dir, "shop_orders", FILES_PER_BATCH), state=f"{work}/state", checkpoint=f"{work}/checkpoint"
    )
    query.awaitTermination()
    return daily.read_daily_delivered_revenue(spark, f"{work}/state")


def stream_city_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the city demand stream over the orders and lines extracts until caught up."""
    work = run_folder(spark, "stream_city_demand")
    s = _shop(spark, source_dir)
    query = demand.start_city_demand(
        spark,
        table_stream(source_dir, "shop_orders", FILES_PER_BATCH),
        table_stream(source_dir, "shop_order_items", FILES_PER_BATCH),
        s.cities,
        s.countries,
        state=f"{work}/state",
        checkpoint=f"{work}/checkpoint",
    )
    query.awaitTermination()
    return demand.read_city_demand(spark, f"{work}/state")


def mart_shipments(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Shipment fact with warehouse, carrier and stage hours."""
    w = _wms(spark, source_dir)
    return wms.mart_shipments(w.shipments, w.warehouses, w.carriers)


def warehouse_coverage(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Share of delivered lines within 500 km of each active warehouse."""
    s = _shop(spark, source_dir)
    points = siting.order_points(s.orders, s.order_items)
    weighted = points.select(
        F.col("order_lat").alias("lat"), F.col("order_lon").alias("lon"), (F.col("copies") * F.col("lines")).alias("weight")
    )
    return wms.warehouse_coverage(weighted, _wms(spark, source_dir).warehouses)


def shipment_sla_breaches(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Shipments dispatched later than their carrier's service level allows."""
    w = _wms(spark, source_dir)
    levels = as_source(source_dir).read(spark, schemas.SPECS_BY_SOURCE["wms_service_levels"])
    return wms.shipment_sla_breaches(w.shipments, w.carriers, levels)


def mart_order_fulfilment(spark: SparkSession, source_dir: Extracts, target: str | None = None) -> DataFrame:
    """Each order with its shipments, hours to complete, shipping cost, refunds and net amount.  Replaces the mart in ``target``."""
    w = _wms(spark, source_dir)
    store = _store(spark, target, "mart")
    store.write("order_fulfilment", wms.mart_order_fulfilment(_shop(spark, source_dir).orders, w.shipments, w.returns))
    return store.read("order_fulfilment")


def product_stock_cover(spark: SparkSession, source_dir: Extracts, as_of: str = "2026-01-01 00:00:00", days: int = 90) -> DataFrame:
    """Days that each product's available stock lasts at its recent pace of sales."""
    s = _shop(spark, source_dir)
    inventory = _wms(spark, source_dir).inventory
    return wms.product_stock_cover(s.products, inventory, s.orders, s.order_items, _dt.datetime.fromisoformat(as_of), days)


def _extract(spark: SparkSession, source_dir: Extracts, table: str) -> DataFrame:
    return as_source(source_dir).read(spark, schemas.SPECS_BY_SOURCE[table])


def stock_fifo_layers(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Which receipt the units of each outgoing stock movement came from, first in first out."""
    return stock.stock_fifo_layers(_extract(spark, source_dir, "wms_stock_movements"))


def stockout_periods(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Periods in which a warehouse had run out of a product."""
    return stock.stockout_periods(_extract(spark, source_dir, "wms_stock_movements"))


def stock_record_differences(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Stock records that differ from the movements behind them."""
    return stock.stock_record_differences(_wms(spark, source_dir).inventory, _extract(spark, source_dir, "wms_stock_movements"))


def order_packing_gaps(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Products of which more or fewer units were packed than ordered."""
    items = _extract(spark, source_dir, "wms_shipment_items")
    return packed.order_packing_gaps(_shop(spark, source_dir).order_items, _wms(spark, source_dir).shipments, items)


def mart_product_fulfilment_cost(spark: SparkSession, source_dir: Extracts, target: str | None = None) -> DataFrame:
    """Shipping cost and refunds by the products packed.  Replaces the mart in ``target``."""
    w = _wms(spark, source_dir)
    items = _extract(spark, source_dir, "wms_shipment_items")
    store = _store(spark, target, "mart")
    products = _shop(spark, source_dir).products
    store.write("product_fulfilment_cost", packed.mart_product_fulfilment_cost(w.shipments, items, w.returns, products))
    return store.read("product_fulfilment_cost")


# ------------------------------------------------------------------ customers and baskets


def products_bought_together(spark: SparkSession, source_dir: Extracts, min_orders: int = 5) -> DataFrame:
    """Pairs of products in at least ``min_orders`` delivered orders, with shares and lift."""
    s = _shop(spark, source_dir)
    return baskets.products_bought_together(s.orders, s.order_items, min_orders)


def customer_retention(spark: SparkSession, source_dir: Extracts) -> DataFrame:
    """Share of each month's new customers who order again, by months since."""
    s = _shop(spark, source_dir)
    return retention.customer_retention(s.orders, s.users)


def country_order_forecast(spark: SparkSession, source_dir: Extracts, as_of: str = "2026-01-01") -> DataFrame:
    """Delivered orders per country for the three months from ``as_of``, and a test on the three before."""
    s = _shop(spark, source_dir)
    return forecast.country_order_forecast(s.orders, s.countries, _dt.date.fromisoformat(as_of))
