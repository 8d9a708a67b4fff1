"""Snapshot tables, published views and the shared warehouse folder.

Every table a job writes is a sequence of immutable Parquet snapshots plus an
append-only commit log. A write goes to a fresh snapshot folder first; only
after Spark has committed every file is a commit row appended to the log, so

* readers always see the latest *complete* snapshot (a stop mid-write leaves
  the previous one readable),
* "replacing" a table never deletes anything a reader may still be scanning,
* a job can look up whether a stage already committed (by tag) and skip it
  when it is restarted.

Nothing here removes files. Old snapshots stay until the operator of the
warehouse expires them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("committed_ns", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("tag", T.StringType()),
    ]
)


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder under which jobs keep their tables, checkpoints and models.

    An explicit ``root`` wins. Otherwise the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``, or the folder given to ``setCheckpointDir``) is
    used, so that every executor and any restarted driver see the same files;
    without one, the catalog's warehouse folder (``spark.sql.warehouse.dir``).
    """
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            configured = current.rstrip("/").rsplit("/", 1)[0]
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir", None)
    if not configured:
        raise ValueError(
            "no warehouse folder: pass root=... or set spark.checkpoint.dir to a shared folder"
        )
    return configured.rstrip("/") + "/ebbflow"


class SnapshotTable:
    """A named table stored as committed Parquet snapshots under ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.path = f"{self.root}/{name}"
        self.log_path = f"{self.path}/_commits"

    # -------------------------------------------------------------- commits
    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(self.log_path)
        except Exception as exc:  # an absent log means an empty table history
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _latest(self, condition=None) -> tuple[int, str, str | None] | None:
        """The latest commit (optionally among those matching ``condition``),
        found on the cluster: only one commit row reaches the driver."""
        log = self._log()
        if log is None:
            return None
        if condition is not None:
            log = log.where(condition)
        rows = log.orderBy(F.desc("committed_ns")).limit(1).collect()
        return (rows[0].committed_ns, rows[0].snapshot, rows[0].tag) if rows else None

    def commits(self, condition=None) -> list[tuple[int, str, str | None]]:
        """Commits, oldest first, as (committed_ns, snapshot path, tag);
        ``condition`` filters them on the cluster before they are collected."""
        log = self._log()
        if log is None:
            return []
        if condition is not None:
            log = log.where(condition)
        return sorted((r.committed_ns, r.snapshot, r.tag) for r in log.collect())

    def latest_commit(self) -> tuple[int, str, str | None] | None:
        """The current snapshot's commit as (committed_ns, path, tag)."""
        return self._latest()

    def current_path(self) -> str | None:
        latest = self._latest()
        return latest[1] if latest else None

    def has_tag(self, tag: str) -> bool:
        return self._latest(F.col("tag") == F.lit(tag)) is not None

    def committed_tags(self) -> set[str]:
        return {tag for _, _, tag in self.commits() if tag is not None}

    def path_for_tag(self, tag: str) -> str | None:
        latest = self._latest(F.col("tag") == F.lit(tag))
        return latest[1] if latest else None

    # ---------------------------------------------------------------- write
    def write(
        self,
        df: DataFrame,
        partition_by: list[str] | None = None,
        tag: str | None = None,
    ) -> str:
        """Write ``df`` as a new snapshot, then commit it. Returns its path."""
        snapshot = f"{self.path}/snap-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(snapshot)
        self._commit(snapshot, tag)
        return snapshot

    def write_parts(self, parts: dict[str, DataFrame], tag: str | None = None) -> str:
        """Write several DataFrames as sub-folders of ONE snapshot and commit
        them together (used for objects made of several tables, like models)."""
        snapshot = f"{self.path}/snap-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        for part, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{snapshot}/{part}")
        self._commit(snapshot, tag)
        return snapshot

    def commit_path(self, path: str, tag: str | None = None) -> None:
        """Make an already written folder the table's current snapshot."""
        self._commit(path, tag)

    def _commit(self, snapshot: str, tag: str | None) -> None:
        row = [(time.time_ns(), snapshot, tag)]
        (
            self.spark.createDataFrame(row, _COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .parquet(self.log_path)
        )

    # ----------------------------------------------------------------- read
    def read(self, schema: T.StructType | None = None) -> DataFrame:
        path = self.current_path()
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"table {self.name} has no committed snapshot")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

def store_step(spark: SparkSession, root: str | None = None) -> Callable[[DataFrame], DataFrame]:
    """A function that writes an intermediate table to the warehouse folder and reads it back.

    Iterative jobs use it between rounds: lineage stays short, and a lost
    executor repeats one round instead of all.
    """
    folder = f"{warehouse_root(spark, root)}/steps"

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return store


def publish_view(
    spark: SparkSession, df: DataFrame, name: str, root: str | None = None
) -> DataFrame:
    """Persist ``df`` as the latest snapshot of table ``name`` and (re)point the
    catalog view of the same name at it. Dashboards read the view from their own
    sessions, and after this one ends if the catalog is a lasting one; a rerun
    replaces it only after the new snapshot is complete."""
    table = SnapshotTable(spark, warehouse_root(spark, root), f"views/{name}")
    path = table.write(df)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path.replace('`', '``')}`")
    return spark.table(name)


__all__ = ["SnapshotTable", "publish_view", "store_step", "warehouse_root"]
