"""Physical-plan checks: filters and column lists reach the Parquet scans, the relational
queries run without Python, and customer-sized ranks avoid single-partition windows."""

from __future__ import annotations

import contextlib
import io

from martsmith import jobs
from martsmith.plans import facts, siting
from martsmith.sources.files import ParquetSource
from martsmith.sources.tables import Shop


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def order_fact(spark, folder):
    s = Shop.read(spark, ParquetSource(folder))
    return facts.mart_orders(s.orders, s.users, s.cities, s.countries)


def test_facts_and_rfm_run_without_python(spark, sf001):
    s = Shop.read(spark, ParquetSource(sf001))
    frames = {name: getattr(jobs, name)(spark, sf001) for name in ("rfm_scores", "city_demand", "status_profile")}
    frames["mart_orders"] = order_fact(spark, sf001)
    frames["mart_sales_items"] = facts.mart_sales_items(
        s.order_items, s.orders, s.users, s.products, s.cities, s.countries
    )
    for name, df in frames.items():
        text = plan_text(df)
        assert "PythonUDF" not in text and "EvalPython" not in text and "MapInPandas" not in text, name


def test_customer_ranks_use_no_global_rank_window(spark, sf001):
    for name in ("rfm_percent_ranks", "product_revenue_rank"):
        text = plan_text(getattr(jobs, name)(spark, sf001))
        assert "percent_rank(" not in text and " rank(" not in text, name


def test_delivered_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(jobs.delivered_lines(spark, sf001))
    assert "EqualTo(status,delivered)" in text
    assert "IsNotNull(order_lat)" in text and "IsNotNull(order_lon)" in text
    orders_scan = [line for line in text.splitlines() if "ReadSchema" in line and "status" in line]
    assert orders_scan and all("address" not in line for line in orders_scan)


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(order_fact(spark, sf001))
    user_scans = [line for line in text.splitlines() if "ReadSchema: struct<id:bigint,email" in line]
    assert user_scans and all("signup_lat" not in line for line in user_scans)


def test_lines_are_summed_before_products_are_joined(spark, sf001):
    s = Shop.read(spark, ParquetSource(sf001))
    df = facts.delivered_product_sales(s.order_items, s.orders, s.users, s.products, s.cities, s.countries)
    tree = plan_text(df).split("\n\n")[0].splitlines()
    depth = lambda word: min(len(line) - len(line.lstrip(" :+-*")) for line in tree if word in line)
    assert depth("Join") < depth("Aggregate")


def test_lines_meet_products_before_they_carry_customers(spark, sf001, monkeypatch):
    # As for catalogues and customers too many to be sent to every task.
    monkeypatch.setattr(facts, "checked_broadcast", lambda df: df)
    s = Shop.read(spark, ParquetSource(sf001))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        facts.mart_sales_items(s.order_items, s.orders, s.users, s.products, s.cities, s.countries).explain("extended")
    joins = [line for line in out.getvalue().split("== Optimized Logical Plan ==")[1].splitlines() if "Join Inner" in line]
    place = {key: next(i for i, line in enumerate(joins) if key in line) for key in ("_order_key", "_product_key")}
    assert place["_order_key"] < place["_product_key"]  # the plan's top comes first


def test_both_rankings_share_the_order_points(spark, sf001, monkeypatch):
    made = []
    points = siting.order_points
    monkeypatch.setattr(siting, "order_points", lambda *a: made.append(a) or points(*a))
    report = jobs.check_candidates_not_empty(spark, sf001).collect()
    assert len(made) == 1 and [r["passed"] for r in report] == [True, True]
