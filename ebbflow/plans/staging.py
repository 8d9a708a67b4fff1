"""Publishing flat events and their quarantine from one scan of the export.

The staged snapshot holds every raw row once, partitioned by ``rejected``
and then by ``event_date_parsed``. Its ``rejected=false`` folder is the flat
events table (partitioned by date) and its ``rejected=true`` folder is the
quarantine; each is committed to its own table log, so readers of either
never touch the other's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow import schemas
from ebbflow.operators.flatten import flatten_with_rejects
from ebbflow.sources.tables import SnapshotTable

FLAT_TABLE = "flat_events"
QUARANTINE_TABLE = "quarantine/raw_events"


def publish_flat_events(spark: SparkSession, raw: DataFrame, root: str, tag: str | None = None) -> str:
    """Flatten ``raw`` into the flat table and its quarantine; returns the
    committed flat-table path."""
    staged = SnapshotTable(spark, root, "staging/flatten").write(
        flatten_with_rejects(raw), partition_by=["rejected", "event_date_parsed"]
    )
    flat_path = f"{staged}/rejected=false"
    bad_path = f"{staged}/rejected=true"
    SnapshotTable(spark, root, QUARANTINE_TABLE).commit_path(bad_path, tag)
    SnapshotTable(spark, root, FLAT_TABLE).commit_path(flat_path, tag)
    return flat_path


def read_flat_events(spark: SparkSession, path: str) -> DataFrame:
    """The flat events of a published flat-table path (read with the declared
    schema, so an empty table reads as empty rather than failing)."""
    df = read_or_empty(spark, path, schemas.FLAT_EVENTS)
    if df is None:
        return spark.createDataFrame([], schemas.FLAT_EVENTS)
    return df.select(*schemas.FLAT_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected raw rows with all raw columns and the reason, whether the
    snapshot was staged by flattening or written by the validation job."""
    df = read_or_empty(spark, path)
    if df is None:
        return spark.createDataFrame([], schemas.RAW_EVENTS).withColumn("reason", F.lit(None).cast("string"))
    if "raw" in df.columns:
        return df.select("raw.*", "reason")
    return df.select(*schemas.RAW_COLUMNS, "reason")


def read_or_empty(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet folder, or None when the write produced no such folder
    (no row fell into that partition)."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
