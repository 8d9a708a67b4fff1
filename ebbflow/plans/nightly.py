"""The nightly job: newest shards in, refreshed store out, and whose churn risk moved.

Every run publishes one snapshot with two parts, the whole store and the risk
changes, tagged with its run date. The next run, also one in a later session,
starts from the last published store. A run date that is already published is
not run again, so a job that was stopped goes on where it left off.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow import schemas
from ebbflow.operators.features import FEATURE_EVENT_COLUMNS, collect_bounds, user_features
from ebbflow.operators.scoring import score_users
from ebbflow.operators.store import upsert
from ebbflow.plans import inputs
from ebbflow.plans.pipelines import run_key
from ebbflow.sources.tables import SnapshotTable, publish_view, store_step, warehouse_root

RUN_DATES = tuple(dt.date(2021, 1, day) for day in range(1, 8))
SHARDS = 7
RISK_VIEW = "v_current_churn_risk"
KEY = "user_pseudo_id"
CHANGES = "run_date date, user_pseudo_id string, previous_probability double, churn_probability double"


def nightly_store(spark: SparkSession, data_dir: str, root: str | None = None) -> SnapshotTable:
    """The stores published for an export folder; a new ``feature_store`` in it starts a new line of them."""
    key = run_key("nightly", data_dir, inputs.table_state(spark, data_dir, "feature_store"))
    return SnapshotTable(spark, warehouse_root(spark, root), f"nightly/{key}")


def _shards(day: dt.date) -> tuple[str, str]:
    """First and last shard that the run of a date reads."""
    return (day - dt.timedelta(days=SHARDS - 1)).strftime("%Y%m%d"), day.strftime("%Y%m%d")


def _run(spark: SparkSession, data_dir: str, events: DataFrame, day: dt.date, before: DataFrame, root: str | None) -> dict[str, DataFrame]:
    """The store after one run, and the risk of every recomputed device before and after it."""
    flat = events.where(F.col("event_date").between(*_shards(day)))
    delta = store_step(spark, root)(user_features(flat, collect_bounds(flat), incremental=True, restrict_first=True))
    weights = inputs.model_weights(spark, data_dir)
    risk = lambda rows, name: score_users(rows, weights).select(KEY, F.col("churn_probability").alias(name))
    earlier = before.join(delta.select(KEY), KEY, "left_semi")
    changes = risk(delta, "churn_probability").join(risk(earlier, "previous_probability"), KEY, "left")
    return {"store": upsert(before, delta), "changes": changes.select(F.lit(day).alias("run_date"), KEY, "previous_probability", "churn_probability")}


def nightly_risk_update(spark: SparkSession, data_dir: str, run_dates: tuple[dt.date, ...] = RUN_DATES, root: str | None = None) -> DataFrame:
    """Run the refresh for each of ``run_dates`` that is not published yet; returns the risk changes of all of them.

    A run reads the seven shards up to its date. As the shards of several runs
    overlap, they are flattened and stored once for all of them. The first run
    starts from the export's ``feature_store``. Current scores of all stored
    devices are published as the view ``v_current_churn_risk``. Dates must rise,
    and a date before the last published one can't be added, as it would put
    older features over newer ones.
    """
    published = nightly_store(spark, data_dir, root)
    done = {tag: path for _, path, tag in published.commits()}
    missing = [day for day in run_dates if day.isoformat() not in done]
    paths, events = [], None
    for day in run_dates:
        tag = day.isoformat()
        if tag not in done:
            if done and tag < max(done):
                raise ValueError(f"run date {tag} lies before the last published one, {max(done)}")
            if events is None:
                flat = inputs.flat_events(spark, data_dir, _shards(min(missing))[0], _shards(max(missing))[1])
                events = store_step(spark, root)(flat.select("event_date", *FEATURE_EVENT_COLUMNS))
            before = spark.read.schema(schemas.FEATURE_STORE).parquet(f"{done[max(done)]}/store") if done else inputs.feature_store(spark, data_dir)
            done[tag] = published.write_parts(_run(spark, data_dir, events, day, before, root), tag=tag)
        paths.append(done[tag])
    if done:
        current = spark.read.schema(schemas.FEATURE_STORE).parquet(f"{done[max(done)]}/store")
        publish_view(spark, score_users(current, inputs.model_weights(spark, data_dir)), RISK_VIEW, root=root)
    changes = [spark.read.schema(CHANGES).parquet(f"{path}/changes") for path in paths]
    return reduce(DataFrame.unionByName, changes, spark.createDataFrame([], CHANGES))
