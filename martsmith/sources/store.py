"""A folder of Parquet tables that are replaced whole or not at all.

``mode("overwrite")`` deletes the old files before the new ones are complete,
so a failed refresh would leave a table empty or half written.  Instead each
write goes to a new version folder and becomes visible only when a one-line
commit record is appended afterwards:

    <root>/<table>/data/<version>/part-*.parquet
    <root>/<table>/_commits/part-*.json     one record per committed version

Readers take the newest committed version, so a failed write leaves the
previous table readable and a finished one replaces it in one step.  A store
remembers the versions it wrote or read, so one job's repeated lookups cost
nothing; a store is meant to have one writer at a time.  The
commit record also keeps the run that wrote it (used to resume an
interrupted load) and the row count observed while writing.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.session import new_run_id

_COMMIT = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("schema_json", T.StringType()),
    ]
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class TableStore:
    spark: SparkSession
    root: str
    # Commit records this process wrote or read, so repeated lookups need no job.
    _known: dict = field(default_factory=dict, compare=False, repr=False)

    def _table_dir(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _commits(self, name: str) -> DataFrame | None:
        try:
            # A missing folder raises here, when the relation is resolved.
            return self.spark.read.schema(_COMMIT).json(f"{self._table_dir(name)}/_commits")
        except AnalysisException:
            return None

    def write(
        self,
        name: str,
        df: DataFrame,
        schema: T.StructType | None = None,
        run_id: str | None = None,
        sort_key: str | None = None,
    ) -> int:
        """Write ``df`` as a new version of ``name`` and publish it; return its row count."""
        if schema is not None:
            df = conform(df, schema)
        if sort_key is not None:
            df = df.sortWithinPartitions(sort_key)
        version = new_run_id()
        observed = Observation(f"rows_{name}_{version[-8:]}")
        df.observe(observed, F.count(F.lit(1)).alias("rows")).write.parquet(
            f"{self._table_dir(name)}/data/{version}"
        )
        rows = int(observed.get["rows"])
        values = (version, run_id, rows, df.schema.json())
        record = self.spark.createDataFrame([values], _COMMIT)
        record.coalesce(1).write.mode("append").json(f"{self._table_dir(name)}/_commits")
        self._known[name] = Row(**dict(zip(_COMMIT.fieldNames(), values)))
        return rows

    def latest(self, name: str, run_id: str | None = None):
        """The newest commit record of ``name`` (optionally of one run), or None."""
        if run_id is None and name in self._known:
            return self._known[name]
        commits = self._commits(name)
        if commits is None:
            return None
        if run_id is not None:
            commits = commits.filter(F.col("run_id") == run_id)
        record = commits.orderBy(F.col("version").desc()).first()
        if run_id is None and record is not None:
            self._known[name] = record
        return record

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def _read_version(self, name: str, record) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(record["schema_json"]))
        return self.spark.read.schema(schema).parquet(
            f"{self._table_dir(name)}/data/{record['version']}"
        )

    def read(self, name: str) -> DataFrame:
        record = self.latest(name)
        if record is None:
            raise LookupError(f"table {name!r} has no committed version under {self.root}")
        return self._read_version(name, record)

    def record_run(self, run_id: str, names: list[str]) -> None:
        """Record that ``names``, as written by ``run_id``, form one consistent set."""
        rows = []
        for name in names:
            record = self.latest(name, run_id=run_id)
            if record is None:
                raise LookupError(f"run {run_id} wrote no version of {name!r}")
            rows.append((run_id, name, record["version"]))
        self.spark.createDataFrame(rows, "run_id string, name string, version string").coalesce(1).write.mode(
            "append"
        ).json(f"{self.root.rstrip('/')}/_runs")

    def read_run(self, run_id: str) -> dict[str, DataFrame]:
        """The tables of a recorded run, each at the version that run wrote."""
        runs = self.spark.read.schema("run_id string, name string, version string").json(
            f"{self.root.rstrip('/')}/_runs"
        )
        members = runs.filter(F.col("run_id") == run_id).collect()
        if not members:
            raise LookupError(f"no recorded run {run_id}")
        tables = {}
        for member in members:
            commits = self._commits(member["name"])
            record = commits.filter(F.col("version") == member["version"]).first()
            tables[member["name"]] = self._read_version(member["name"], record)
        return tables
