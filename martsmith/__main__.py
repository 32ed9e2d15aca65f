"""Run one job from the command line.

    python -m martsmith <job> <extracts folder> [--target DIR] [--output DIR] [--show N]

``<job>`` is any function of :mod:`martsmith.jobs` (``build_marts``,
``shop_full_load``, ``mart_warehouse_candidates``, ...).  ``--target`` is passed
to jobs that publish tables; ``--output`` writes the job's result as Parquet;
``--show`` prints its first rows.  The same works under ``spark-submit`` with the
package shipped via ``--py-files``.

In place of a folder, all jobs but the streams also take a database:

    python -m martsmith shop_full_load jdbc:mysql://shop/db --property user=reader --table shop_orders=orders

with the password in the environment variable JDBC_PASSWORD.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import SparkSession

from martsmith import jobs
from martsmith.sources.jdbc import JdbcSource


def _runs_on_a_folder(fn) -> bool:
    """True for jobs that need only (spark, folder); others take further arguments."""
    params = list(inspect.signature(fn).parameters.values())[2:]
    return all(p.default is not inspect.Parameter.empty for p in params)


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and _runs_on_a_folder(fn)
    )


def _source(extracts: str, properties: list[str], tables: list[str]) -> str | JdbcSource:
    if not extracts.startswith("jdbc:"):
        return extracts
    login = {"password": os.environ["JDBC_PASSWORD"]} if "JDBC_PASSWORD" in os.environ else {}
    pairs = lambda values: dict(value.split("=", 1) for value in values)
    return JdbcSource(extracts, login | pairs(properties), table_names=pairs(tables))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martsmith", description="Run a martsmith job.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("extracts", help="folder holding one Parquet dataset per source table, or a jdbc: URL")
    parser.add_argument("--property", action="append", default=[], metavar="NAME=VALUE", help="connection property of a database")
    parser.add_argument("--table", action="append", default=[], metavar="SOURCE=TABLE", help="a source table's name in the database")
    parser.add_argument("--target", help="folder of the tables a publishing job writes")
    parser.add_argument("--output", help="write the job's result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"martsmith-{args.job}").getOrCreate()
    job = getattr(jobs, args.job)
    kwargs = {"target": args.target} if args.target and "target" in inspect.signature(job).parameters else {}
    result = job(spark, _source(args.extracts, args.property, args.table), **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
