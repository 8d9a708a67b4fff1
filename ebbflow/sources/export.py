"""Reading the analytics export.

The export is a folder of Parquet tables (``raw_events``, ``feature_store``,
``model_weights``). ``raw_events`` may be one file or a folder partitioned by
``event_date``; with a declared schema both read the same way, and a shard
range on ``event_date`` becomes a partition filter (whole shards skipped) or a
Parquet row-group filter (pushed to the scan), never a post-scan filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbflow import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of an export table inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read one export table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_raw_events(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Raw export rows whose shard suffix ``event_date`` lies in ``[start, end]``.

    The comparison is on the shard string, as the export names its daily
    shards, so malformed shard names simply fall outside or inside the range by
    string order. ``None`` leaves that side open.
    """
    df = read_table(spark, data_dir, "raw_events", schemas.RAW_EVENTS)
    if start is not None:
        df = df.where(F.col("event_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("event_date") <= F.lit(end))
    return df
