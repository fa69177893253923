"""Published tables as numbered snapshots with a commit log.

Layout under the store root::

    snapshots/<snapshot_id>/<table>/   Parquet files of one table
    _commits/                          one small JSON file per committed snapshot

A snapshot becomes visible only when its commit record is written, after all
of its tables. Readers resolve the newest committed snapshot of a kind, so they
always see a complete set of tables; a run that stops midway or is rejected by
validation writes no commit record and the previous snapshot stays current.
Snapshot ids sort by creation time, so "newest" is the greatest id. Nothing is
deleted: older snapshots stay readable until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("committed_at", T.StringType()),
    ]
)

#: Ending of the names of columns that only partition a table's files.
PARTITION_SUFFIX = "__part"


def new_snapshot_id() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def default_store_root(spark: SparkSession, name: str = "scarcity") -> str:
    """A fresh store folder under the session's warehouse directory."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{name}/{new_snapshot_id()}"


class SnapshotStore:
    """Snapshots of named tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, snapshot_id: str, table: str) -> str:
        return f"{self.root}/snapshots/{snapshot_id}/{table}"

    def write(
        self, snapshot_id: str, table: str, df: DataFrame, mode: str = "errorifexists", partition_by: str | None = None
    ) -> str:
        path = self.table_path(snapshot_id, table)
        df.write.mode(mode).parquet(path, partitionBy=partition_by)
        return path

    def commit(self, snapshot_id: str, kind: str, tables: list[str]) -> None:
        self.commit_together(snapshot_id, {kind: tables})

    def commit_together(self, snapshot_id: str, kinds: Mapping[str, list[str]]) -> None:
        """Make the tables of several kinds current at once: their records share one file."""
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        records = [(snapshot_id, kind, list(tables), now) for kind, tables in kinds.items()]
        self.spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(
            f"{self.root}/_commits"
        )

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            # No commit yet: the folder does not exist.
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def committed_ids(self, kind: str) -> list[str]:
        """Committed snapshot ids of ``kind``, oldest first (a small list)."""
        rows = self.commits().where(F.col("kind") == kind).select("snapshot_id").distinct().collect()
        return sorted(r["snapshot_id"] for r in rows)

    def current_id(self, kind: str) -> str | None:
        ids = self.committed_ids(kind)
        return ids[-1] if ids else None

    def tables(self, kind: str) -> list[str]:
        """Names in the newest committed snapshot of ``kind``; none if there is no snapshot."""
        newest = self.commits().where(F.col("kind") == kind).agg(F.max_by("tables", "snapshot_id")).first()[0]
        return newest or []

    def read(self, kind: str, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The table from the newest committed snapshot of ``kind``: the columns of ``schema``, or
        all but those that only partition its files."""
        sid = self.current_id(kind)
        if sid is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        found = reader.parquet(self.table_path(sid, table))
        names = schema.names if schema else [c for c in found.columns if not c.endswith(PARTITION_SUFFIX)]
        return found.select(*names)

    def read_all(self, kind: str, table: str, schema: T.StructType | str | None = None) -> DataFrame | None:
        """Union of ``table`` over every committed snapshot of ``kind``, for
        append-style tables written one batch per snapshot."""
        ids = self.committed_ids(kind)
        if not ids:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[self.table_path(i, table) for i in ids])

    def publish(self, kind: str, tables: Mapping[str, DataFrame], snapshot_id: str | None = None) -> str:
        """Write every table, then commit them together."""
        sid = snapshot_id or new_snapshot_id()
        for name, df in tables.items():
            self.write(sid, name, df)
        self.commit(sid, kind, list(tables))
        return sid


def create_tables(store: SnapshotStore, schemas: Mapping[str, T.StructType], kind: str) -> str:
    """Publish empty, typed tables as the current snapshot of ``kind`` (the
    starting state before a first load)."""
    spark = store.spark
    return store.publish(kind, {name: spark.createDataFrame([], schema) for name, schema in schemas.items()})


def append_table(df: DataFrame, table: str, batch_size: int | None = None, jdbc_url: str | None = None,
                 jdbc_properties: dict | None = None) -> int:
    """Append ``df`` to a catalog table by column name (or to a database table
    over JDBC, in batches of ``batch_size`` rows) and return the rows appended."""
    spark, written = df.sparkSession, Observation()
    if not jdbc_url and spark.catalog.tableExists(table):
        df.select(*spark.table(table).columns).observe(written, F.count("*").alias("rows")).write.insertInto(table)
        return written.get["rows"]
    df = df.observe(written, F.count("*").alias("rows"))
    if jdbc_url:
        props = dict(jdbc_properties or {})
        if batch_size:
            props["batchsize"] = str(batch_size)
        df.write.mode("append").jdbc(jdbc_url, table, properties=props)
    else:
        df.write.mode("append").saveAsTable(table)
    return written.get["rows"]
