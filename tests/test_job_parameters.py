"""Jobs whose limits the caller may choose."""

from __future__ import annotations

from pyspark.sql import functions as F

from martsmith import jobs


def test_distance_limit_of_location_outliers(spark, sf001):
    far = jobs.order_location_outliers(spark, sf001, max_km=0.0)
    assert far.filter(F.col("distance_km") > 100).count() == jobs.order_location_outliers(spark, sf001).count() < far.count()


def test_number_of_selected_sites(spark, sf001):
    default = [r.city_id for r in jobs.greedy_multi_site_selection(spark, sf001).orderBy("step").collect()]
    assert [r.city_id for r in jobs.greedy_multi_site_selection(spark, sf001, k=2).orderBy("step").collect()] == default[:2]
    assert len(default) == 3


def test_cutoff_before_all_orders_leaves_no_earlier_segment(spark, sf001):
    columns = jobs.rfm_segment_transitions(spark, sf001).columns
    moved = jobs.rfm_segment_transitions(spark, sf001, cutoff="1990-01-01 00:00:00").collect()
    assert moved and all(r[columns[0]] is None for r in moved)
