"""Full-refresh loads of the shop and warehouse-management extracts into the raw layer.

Each table is read with its declared schema (from Parquet extracts or a
partitioned JDBC read) and written as a new version of its raw table; the
version becomes visible only once written completely, so a failed load
keeps the previous table readable.  Row counts are observed while writing,
so no table is scanned twice to report them.  After all tables are loaded,
source and raw counts are reconciled in one job and any mismatch fails the
load once, naming every mismatched table.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith import schemas
from martsmith.schemas import TableSpec
from martsmith.session import new_run_id, run_concurrently
from martsmith.sources.store import TableStore
from martsmith.sources.tables import Source


class ReconciliationFailed(ValueError):
    """Raised once after a load, listing every table whose counts differ."""


def full_refresh(spark: SparkSession, source: Source, spec: TableSpec, store: TableStore, run_id: str | None = None) -> int:
    """Replace the raw table of ``spec`` with every source row; return the rows written."""
    return store.write(spec.target, source.read(spark, spec), schema=spec.schema, run_id=run_id, sort_key=spec.key)


def reconcile_counts(
    spark: SparkSession, source: Source, store: TableStore, specs: tuple[TableSpec, ...]
) -> DataFrame:
    """``(table_name, source_rows, target_rows, passed)`` for each table, in one job.

    A missing raw table has NULL ``target_rows`` and fails.
    """
    sides = []
    for spec in specs:
        sides.append(
            source.read(spark, spec).select(
                F.lit(spec.target).alias("table_name"), F.lit(1).alias("_s"), F.lit(0).alias("_t")
            )
        )
        if store.exists(spec.target):
            sides.append(
                store.read(spec.target).select(
                    F.lit(spec.target).alias("table_name"), F.lit(0).alias("_s"), F.lit(1).alias("_t")
                )
            )
    present = {spec.target for spec in specs if store.exists(spec.target)}
    counts = reduce(DataFrame.unionByName, sides).groupBy("table_name").agg(
        F.sum("_s").cast("bigint").alias("source_rows"), F.sum("_t").cast("bigint").alias("target_rows")
    )
    names = spark.createDataFrame([(s.target, s.target in present) for s in specs], "table_name string, _present boolean")
    report = names.join(counts, "table_name", "left").select(
        "table_name",
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.when(F.col("_present"), F.coalesce("target_rows", F.lit(0))).cast("bigint").alias("target_rows"),
    )
    return report.withColumn("passed", F.coalesce(F.col("source_rows") == F.col("target_rows"), F.lit(False)))


def require_reconciled(report: DataFrame) -> DataFrame:
    """Fail once, listing every mismatched table with both counts; else return the report."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        listing = "; ".join(
            f"{r['table_name']}: source {r['source_rows']}, raw {r['target_rows']}" for r in failed
        )
        raise ReconciliationFailed(f"{len(failed)} table(s) do not reconcile: {listing}")
    return report.sparkSession.createDataFrame(rows, schemas.RECONCILE_REPORT)


def load_tables(
    spark: SparkSession,
    source: Source,
    store: TableStore,
    specs: tuple[TableSpec, ...],
    run_id: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Load every table of ``specs``, then reconcile; returns ``(table_name, rows)``.

    With ``resume`` and the ``run_id`` of an interrupted run, tables that run
    already committed are kept and only the others are reloaded; a table
    half written when the run stopped was never committed and is replaced.
    """
    run_id = run_id or new_run_id()

    def load(spec: TableSpec) -> tuple[str, int]:
        done = store.latest(spec.target, run_id=run_id) if resume else None
        rows = int(done["rows"]) if done is not None else full_refresh(spark, source, spec, store, run_id)
        return spec.target, rows

    # Tables are independent, so their jobs run side by side; each is still
    # published on its own, and any failure propagates once all have finished.
    written = run_concurrently(load, specs)
    require_reconciled(reconcile_counts(spark, source, store, specs))
    return spark.createDataFrame(written, schemas.LOAD_REPORT)


def load_shop(spark: SparkSession, source: Source, store: TableStore, run_id: str | None = None, resume: bool = False) -> DataFrame:
    """The six shop tables into raw.countries ... raw.order_items."""
    return load_tables(spark, source, store, schemas.SHOP_TABLES, run_id, resume)


def load_wms(spark: SparkSession, source: Source, store: TableStore, run_id: str | None = None, resume: bool = False) -> DataFrame:
    """The five warehouse-management tables into raw.wms_*."""
    return load_tables(spark, source, store, schemas.WMS_TABLES, run_id, resume)


def upsert(store: TableStore, name: str, updates: DataFrame, key: str = "id", run_id: str | None = None) -> int:
    """Merge ``updates`` into ``name`` by ``key``: every current row whose key appears
    in ``updates`` is replaced by the update rows of that key; other rows stay.

    The merged table is published as one new version, so readers see either
    the old or the merged table.  Returns the merged row count.
    """
    current = store.read(name)
    incoming = updates.select(current.columns)
    keys = incoming.select(F.col(key).alias("_key")).distinct()
    kept = current.join(keys, current[key].eqNullSafe(keys["_key"]), "left_anti")
    return store.write(name, kept.unionByName(incoming), run_id=run_id, sort_key=key)


def _as_of(frames: dict[str, DataFrame], cut: _dt.datetime | None) -> dict[str, DataFrame]:
    """The shop tables as they stood at ``cut``, with every key that matched a row still matching one."""
    kept = dict(frames)
    # A row without a time can't be placed after the cut, so it stays.
    until = lambda column: F.col(column).isNull() | (F.col(column) <= F.lit(cut).cast("timestamp_ntz"))
    keys = lambda df, column: df.select(F.col(column).alias("_key")).filter("_key is not null").distinct()
    orders = frames["orders"]
    kept["orders"] = orders.filter(until("created_at"))
    # An order can have rows on both sides of the cut.  Lines of orders that never existed stay: that
    # is a fault of the source, not of timing.
    later = keys(orders.filter(~until("created_at")), "id").join(keys(kept["orders"], "id"), "_key", "left_anti")
    kept["order_items"] = frames["order_items"].join(later, F.col("order_id") == F.col("_key"), "left_anti")
    for name, column, needed in (
        ("users", "registered_at", keys(kept["orders"], "user_id")), ("products", "created_at", keys(kept["order_items"], "product_id"))
    ):
        # Dates disagree in places: an account can be younger than its first order.
        rows = frames[name].join(needed, F.col("id") == F.col("_key"), "left")
        kept[name] = rows.filter(until(column) | F.col("_key").isNotNull()).select(frames[name].columns)
    return kept


def snapshot_load(
    spark: SparkSession,
    source: Source,
    store: TableStore,
    as_of: str | _dt.datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load the six shop tables as of one point in time, so keys between them agree.

    Orders created after ``as_of`` (default: the latest order time in the source) are left out
    with their lines, and so are later users and products, unless a row that stays refers to them.
    Rows without a time and places load whole.  Every table is written under one run id and the set is
    recorded together, so :meth:`TableStore.read_run` returns one consistent
    snapshot.  Returns ``(table_name, rows, as_of)``.
    """
    run_id = run_id or new_run_id()
    frames = {spec.target: source.read(spark, spec) for spec in schemas.SHOP_TABLES}
    # Worked out once: every table is cut at the same value, even if the source grows meanwhile.
    latest = F.lit(None if as_of is None else str(as_of)).cast("timestamp_ntz")
    cut = frames["orders"].agg(F.coalesce(latest, F.max("created_at"))).first()[0]
    kept = frames if cut is None else _as_of(frames, cut)
    written = []
    for spec in schemas.SHOP_TABLES:
        rows = store.write(spec.target, kept[spec.target], schema=spec.schema, run_id=run_id, sort_key=spec.key)
        written.append((spec.target, rows, cut))
    store.record_run(run_id, [spec.target for spec in schemas.SHOP_TABLES])
    return spark.createDataFrame(written, "table_name string, rows bigint, as_of timestamp_ntz")
