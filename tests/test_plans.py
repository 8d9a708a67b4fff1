"""Physical-plan properties the jobs rely on at scale."""

import pytest

from ebbflow.operators import features, training
from ebbflow.plans import catalog, inputs


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_shard_range_and_cutoff_reach_the_scan(spark, data_dir):
    flat = inputs.flat_events(spark, data_dir)
    snap = features.user_features(flat, features.collect_bounds(flat))
    plan = _plan(snap)
    assert "PushedFilters: [IsNotNull(event_date), IsNotNull(event_timestamp), GreaterThanOrEqual(event_date,20210101)" in plan
    assert "LessThanOrEqual(event_timestamp," in plan
    # Only the columns the features need are read.
    assert "device" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_features_are_one_device_aggregation(spark, data_dir):
    flat = inputs.flat_events(spark, data_dir)
    plan = _plan(features.user_features(flat, features.collect_bounds(flat)))
    # Expand + two aggregation levels, no joins.
    assert "Join" not in plan
    assert plan.count("Exchange") == 2


def test_features_keep_no_sets_of_values_in_a_task(spark, data_dir):
    flat = inputs.flat_events(spark, data_dir)
    plan = _plan(features.user_features(flat, features.collect_bounds(flat)))
    assert "ObjectHashAggregate" not in plan and "HashAggregate" in plan


def test_no_python_in_flatten_and_features(spark, data_dir):
    flat = inputs.flat_events(spark, data_dir)
    for df in (flat, features.user_features(flat, features.collect_bounds(flat))):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_split_hash_is_the_only_python_step(spark, data_dir):
    plan = _plan(training.training_matrix(inputs.feature_store(spark, data_dir)))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_top_k_is_distributed(spark, data_dir):
    plan = _plan(catalog.JOBS["top_devices_by_events"](spark, data_dir))
    assert "TakeOrderedAndProject" in plan


def test_partitioned_export_prunes_shards(spark, data_dir):
    import tempfile

    from ebbflow import schemas
    from ebbflow.operators.flatten import flatten_events

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.schema(schemas.RAW_EVENTS).parquet(f"{data_dir}/raw_events.parquet")
    raw.write.partitionBy("event_date").parquet(f"{out}/raw_events.parquet")
    part = inputs.raw_events(spark, out, "20210101", "20210107")
    import re

    plan = re.sub(r"#\d+L?", "", _plan(flatten_events(part)))
    assert "PartitionFilters: [isnotnull(event_date), (event_date >= 20210101), (event_date <= 20210107)]" in plan
    a = sorted(map(tuple, flatten_events(part).collect()), key=repr)
    b = sorted(map(tuple, inputs.flat_events(spark, data_dir).collect()), key=repr)
    assert a == b
