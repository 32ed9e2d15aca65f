"""Session-level helpers: the shared working folder and run identifiers.

Jobs never create machine-local scratch space.  Everything they persist
(raw and mart tables of a run, checkpoints, streaming state) goes under the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``.

    Also points the SparkContext's checkpoint directory there so that
    ``DataFrame.checkpoint()`` writes to shared storage.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    try:
        context = spark.sparkContext
    except Exception:  # a Spark Connect session has no SparkContext to configure
        context = None
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique identifier: UTC time to the microsecond plus random bits."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared directory for one run of one job."""
    return f"{shared_dir(spark)}/martsmith/{purpose}/{new_run_id()}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a Parquet table of this run in the shared folder, for frames that are read repeatedly.

    Unlike a persisted frame it is never taken for a later read of the same paths, holds no
    executor memory, and survives the loss of an executor.
    """
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def run_concurrently(task: Callable, items: Iterable, max_parallel: int = 8) -> list:
    """``[task(item) for item in items]``, with up to ``max_parallel`` Spark jobs in flight.

    Spark schedules jobs submitted from several driver threads side by side.
    Every task runs to its end before the first failure, if any, is raised.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(items)))) as pool:
        futures = [pool.submit(task, item) for item in items]
        results, errors = [], []
        for future in futures:
            try:
                results.append(future.result())
            except Exception as exc:  # collected so every table finishes first
                errors.append(exc)
    if errors:
        raise errors[0]
    return results


# Settings for large clusters.  Adaptive execution re-plans joins from real
# shuffle sizes, coalesces small partitions and splits skewed ones (a key
# holding a large share of the rows); the partition sizes keep each task's
# working set well inside executor memory.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def with_cluster_settings(builder: SparkSession.Builder, overrides: dict | None = None) -> SparkSession.Builder:
    """Apply :data:`CLUSTER_SETTINGS` (and ``overrides``) to a session builder."""
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder
