"""Shared inputs of the jobs: the export tables and the flat-event variants.

* *flat events* -- readable rows of the default shard range, flattened;
* *all-shard flat events* -- the same over every shard;
* *distinct flat events* -- all shards, repeated deliveries counted once.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow import schemas
from ebbflow.functions import alias_event_name, is_valid_shard_date
from ebbflow.operators import features
from ebbflow.operators.deposits import DEPOSIT
from ebbflow.operators.flatten import any_slot_amount, distinct_flat_events, flatten_events
from ebbflow.sources.export import read_raw_events, read_table, table_path

DEFAULT_START = "20210101"
DEFAULT_END = "20210107"
#: Raw columns that flattening reads.
FLATTENED = ["event_date", "event_timestamp", "event_name", "user_pseudo_id", "user_id", "event_params", "traffic_source", "geo"]


def shard_of(micros: int) -> str:
    """Name of the daily shard of an instant."""
    return datetime.fromtimestamp(micros // 1_000_000, timezone.utc).strftime("%Y%m%d")


def table_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """A number that changes when any file of an export table is added, removed or replaced."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{data_dir}/{name}.parquet")
    row = files.select(F.xxhash64("path", "length", "modificationTime").alias("file")).agg(F.count("*"), F.bit_xor("file")).first()
    return f"{row[0]}:{row[1]}"


def raw_events(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Raw export rows of a shard range (all shards when unbounded)."""
    return read_raw_events(spark, data_dir, start, end)


def split_by_day(spark: SparkSession, data_dir: str, start: str, end: str, folder: str) -> str:
    """An export folder below ``folder`` with the shards of a range in a folder each, as far as flattening needs them.

    A job that takes in one shard after the other then reads every row once, also
    where the export keeps all days in the same files.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    rows = read_raw_events(spark, data_dir, start, end).where(is_valid_shard_date("event_date")).select(*FLATTENED)
    rows.write.partitionBy("event_date").parquet(table_path(path, "raw_events"))
    return path


def flat_events(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Flat events of a shard range, by default 1-7 January 2021."""
    return flatten_events(read_raw_events(spark, data_dir, start, end))


def flat_events_and_bounds(
    spark: SparkSession,
    data_dir: str,
    as_of: int | None = None,
    label_window: int = features.LABEL_WINDOW_MICROS,
    lookback: int = features.LOOKBACK_MICROS,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> tuple[DataFrame, features.Bounds]:
    """Flat events of a shard range visible at ``as_of`` and their bounds,
    found without a full pass over the parameter lists."""
    raw = features.hide_after(read_raw_events(spark, data_dir, start, end), as_of)
    return flatten_events(raw), features.bounds_from_raw(raw, label_window, lookback)


def all_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat events of every shard."""
    return flatten_events(read_raw_events(spark, data_dir))


def distinct_flat(spark: SparkSession, data_dir: str, with_any_slot: bool = False) -> DataFrame:
    """Flat events of every shard with repeated deliveries counted once."""
    extra = {"deposit_amount_any_slot": any_slot_amount()} if with_any_slot else None
    return distinct_flat_events(read_raw_events(spark, data_dir), extra=extra)


def distinct_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deposits among ``distinct_flat``, with the amount from either slot; only they are searched for repeats."""
    raw = read_raw_events(spark, data_dir).where(alias_event_name("event_name") == DEPOSIT)
    return distinct_flat_events(raw, extra={"deposit_amount_any_slot": any_slot_amount()})


def feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported feature-store snapshot."""
    return read_table(spark, data_dir, "feature_store", schemas.FEATURE_STORE)


def model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported coefficient table."""
    return read_table(spark, data_dir, "model_weights", schemas.COEFFICIENTS)
