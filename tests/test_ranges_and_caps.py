"""Shard ranges reach every job, runs follow replaced files, and models have no size caps."""

import shutil

from pyspark.sql import functions as F
from ebbflow.plans import inputs

WEEK = 7 * 86_400_000_000


def later_export(spark, data_root, folder):
    """The small export with every event moved a week on."""
    source = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{source}/raw_events.parquet")
    day = F.to_date(F.try_to_timestamp("event_date", F.lit("yyyyMMdd")))
    moved = raw.withColumn("event_timestamp", F.col("event_timestamp") + WEEK).withColumn("event_date", F.coalesce(F.date_format(F.date_add(day, 7), "yyyyMMdd"), "event_date"))
    moved.write.parquet(f"{folder}/raw_events.parquet")
    shutil.copy(f"{source}/feature_store.parquet", f"{folder}/feature_store.parquet")
    return folder


def test_state_follows_replaced_file(spark, warehouse):
    spark.range(3).write.parquet(f"{warehouse}/t.parquet")
    first = inputs.table_state(spark, warehouse, "t")
    assert inputs.table_state(spark, warehouse, "t") == first
    spark.range(4).write.mode("overwrite").parquet(f"{warehouse}/t.parquet")
    assert inputs.table_state(spark, warehouse, "t") != first
