"""Snapshot tables, model storage and the restartable end-to-end pipeline."""

import tempfile

import pytest

from ebbflow import schemas
from ebbflow.operators.flatten import validate_raw_events
from ebbflow.plans import inputs, jobs
from ebbflow.plans.staging import read_quarantine
from ebbflow.sources.tables import SnapshotTable, publish_view


def test_snapshot_table_commits_and_replaces(spark, warehouse):
    t = SnapshotTable(spark, warehouse, "things")
    assert t.current_path() is None
    assert t.read(schemas.COEFFICIENTS).count() == 0
    first = t.write(spark.createDataFrame([("a", None, 1.0, None, None)], schemas.COEFFICIENTS), tag="one")
    second = t.write(spark.createDataFrame([("b", None, 2.0, None, None)], schemas.COEFFICIENTS), tag="two")
    assert t.current_path() == second and t.path_for_tag("one") == first
    assert [r.processed_input for r in t.read().collect()] == ["b"]
    assert t.committed_tags() == {"one", "two"}
    # The replaced snapshot stays readable for readers that still hold it.
    assert spark.read.parquet(first).count() == 1


def test_publish_view_replaces(spark, warehouse):
    df = spark.createDataFrame([(1,)], "x int")
    publish_view(spark, df, "v_test", root=warehouse)
    publish_view(spark, spark.createDataFrame([(2,), (3,)], "x int"), "v_test", root=warehouse)
    assert sorted(r.x for r in spark.table("v_test").collect()) == [2, 3]


def test_flatten_job_writes_partitioned_table_and_quarantine(spark, data_root, warehouse):
    data_dir = f"{data_root}/sf0.01"
    flat = jobs.flatten_events(spark, data_dir, root=warehouse)
    table = SnapshotTable(spark, warehouse, "flat_events")
    files = spark.read.parquet(table.current_path()).inputFiles()
    assert any("event_date_parsed=2021-01-01" in f for f in files)
    assert flat.count() == inputs.flat_events(spark, data_dir).count()
    quarantine = read_quarantine(spark, SnapshotTable(spark, warehouse, "quarantine/raw_events").current_path())
    assert quarantine.columns == schemas.RAW_COLUMNS + ["reason"]
    expected = validate_raw_events(inputs.raw_events(spark, data_dir, "20210101", "20210107"))
    assert quarantine.exceptAll(expected).count() == 0 and expected.exceptAll(quarantine).count() == 0


def test_sessions_from_the_stored_flat_table(spark, data_root, warehouse):
    data_dir = f"{data_root}/sf0.01"
    jobs.flatten_events(spark, data_dir, root=warehouse)
    stored = jobs.sessionize_events(spark, data_dir, root=warehouse, use_stored_flat=True)
    fresh = jobs.sessionize_events(spark, data_dir, root=warehouse)
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, fresh.collect()), key=repr)
