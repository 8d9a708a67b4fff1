"""Nightly alerts: which devices went dormant, and which came back."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.operators.device_history import DeviceHistory
from ebbflow.plans import inputs
from ebbflow.plans.nightly import RUN_DATES
from ebbflow.plans.pipelines import run_key
from ebbflow.sources.tables import SnapshotTable, warehouse_root

DAY = dt.timedelta(days=1)


def state_changes(history: DeviceHistory, day: dt.date) -> DataFrame:
    """Devices whose churn label differs from the day before, with their features; a new device counts as active before."""
    before = F.coalesce("churned_before", F.lit(0))
    rows = history.features(day.isoformat(), "churned_before").where(F.col("churned") != before)
    change = F.when(F.col("churned") == 1, "dormant").otherwise("returned")
    features = [c for c in rows.columns if c not in ("user_pseudo_id", "churned", "churned_before")]
    return rows.select(F.lit(day).alias("run_date"), "user_pseudo_id", change.alias("change"), *features)


def nightly_dormancy_alerts(spark: SparkSession, data_dir: str, run_dates: tuple[dt.date, ...] = RUN_DATES, root: str | None = None) -> DataFrame:
    """Alerts of each of ``run_dates``, from the shards that no earlier run took in.

    The first run reads all shards up to its date; later ones, also in later
    sessions, add the newest shards to the stored device histories. Dates that are
    done are not run again, so a stopped job goes on at the first open one. Days
    left out between two run dates are taken in together. A date before the last
    one taken in can't be added. Where several runs are open, the shards after the
    first one's are split by day beforehand.
    """
    home = f"{warehouse_root(spark, root)}/dormancy/{run_key('dormancy', data_dir)}"
    history, alerts = DeviceHistory(spark, home, "devices"), SnapshotTable(spark, home, "alerts")
    taken, written = sorted(history.done()), {tag: path for _, path, tag in alerts.commits()}
    found = []
    steps = [step for day in run_dates if day.isoformat() not in written for step in (day - DAY, day) if step.isoformat() not in taken]
    source = data_dir
    for day in run_dates:
        tag = day.isoformat()
        if tag not in written:
            if tag in taken and (day - DAY).isoformat() not in taken:
                raise ValueError(f"{tag} was taken in without the day before, so its changes are unknown")
            for step in (day - DAY, day):
                if step.isoformat() not in taken:
                    start = (dt.date.fromisoformat(taken[-1]) + DAY).strftime("%Y%m%d") if taken else "00000000"
                    history.take_in(inputs.flat_events(spark, source, start, step.strftime("%Y%m%d")), step.isoformat())
                    taken.append(step.isoformat())
                    if source == data_dir and max(steps) > step:
                        source = inputs.split_by_day(spark, data_dir, (step + DAY).strftime("%Y%m%d"), max(steps).strftime("%Y%m%d"), f"{home}/shards")
            written[tag] = alerts.write(state_changes(history, day), tag=tag)
        found.append(spark.read.parquet(written[tag]))
    if not found:
        raise ValueError("no run dates")
    return reduce(DataFrame.unionByName, found)
