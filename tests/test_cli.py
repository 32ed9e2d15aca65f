"""The command line runs a job and writes its result."""

from __future__ import annotations

import os
import tempfile

from martsmith.__main__ import _job_names, main


def test_cli_writes_a_job_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["top_warehouse_candidates", sf001, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() >= 10 and "candidate_rank" in written.columns


def test_cli_lists_only_jobs_that_run_on_a_folder():
    names = set(_job_names())
    assert {"build_marts", "shop_full_load", "mart_orders", "stream_city_demand"} <= names
    assert "resume_shop_load" not in names and "reconcile_shop_counts" not in names
