"""Device features kept up to date from new events alone.

Counting sessions and pages needs to know which ones a device had before, and
the feature cutoff moves with the data, so events after it wait for a later
step. The stored state of a step therefore has three parts:

* ``devices`` -- one row of sums, first and last times per device,
* ``marks`` -- the sessions, pages and countries that the step saw first, and
* ``recent`` -- the step's events and those that waited for it.

All parts add up: a step reads its own events, the waiting ones (two days of
them) and the marks of earlier steps, never the events behind those.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.operators.features import TS, USER, collect_bounds, finish_features
from ebbflow.sources.tables import SnapshotTable

RECENT = f"{USER} string, {TS} long, event_name string, ga_session_id long, engagement_time_msec long, page_location string, country string"
MARKS = f"{USER} string, kind string, value string, n long"
DEVICES = (
    f"{USER} string, first_seen long, last_seen long, total_sessions long, total_events long, total_engagement_ms long, "
    "purchase_sessions long, cart_sessions long, unique_pages_viewed long, primary_country string, latest_ts long, "
    "cutoff long, churned int, churned_before int"
)
MARK = [USER, "kind", "value"]
#: Count columns and the kind of mark that each counts.
COUNTED = {"total_sessions": "session", "purchase_sessions": "purchase", "cart_sessions": "cart", "unique_pages_viewed": "page"}


def marks_of(events: DataFrame) -> DataFrame:
    """What the distinct counts and the primary country rest on, with the number of events of each."""
    session = F.col("ga_session_id").cast("string")
    values = {
        "session": session,
        "purchase": F.when(F.col("event_name") == "purchase", session),
        "cart": F.when(F.col("event_name") == "add_to_cart", session),
        "page": F.col("page_location"),
        "country": F.col("country"),
    }
    found = [F.when(value.isNotNull(), F.struct(F.lit(kind).alias("kind"), value.alias("value"))) for kind, value in values.items()]
    return events.select(USER, F.inline(F.array_compact(F.array(*found)))).groupBy(*MARK).agg(F.count("*").alias("n"))


def main_countries(fresh: DataFrame, seen: DataFrame) -> DataFrame:
    """Primary country of the devices with a country in ``fresh``, counted over all steps; ties go to the smallest name."""
    new = fresh.where("kind = 'country'")
    earlier = seen.where("kind = 'country'").join(new.select(USER).distinct(), USER, "left_semi")
    totals = new.select(*MARK, "n").unionByName(earlier.select(*MARK, "n")).groupBy(USER, "value").agg(F.sum("n").alias("n"))
    return totals.groupBy(USER).agg(F.min(F.struct(-F.col("n"), "value"))["value"].alias("new_country"))


def add_up(devices: DataFrame, recent: DataFrame, fresh: DataFrame, seen: DataFrame, cutoff: int) -> DataFrame:
    """Device rows after a step: the earlier ones, its events, its new marks and countries, summed in one aggregation."""
    settled = lambda column: F.when(F.col(TS) <= cutoff, F.col(column))
    events = recent.where(F.col(USER).isNotNull()).groupBy(USER).agg(
        F.min(settled(TS)).alias("first_seen"),
        F.max(settled(TS)).alias("last_seen"),
        F.count(settled(TS)).alias("total_events"),
        F.sum(settled("engagement_time_msec")).alias("total_engagement_ms"),
        F.max(TS).alias("latest_ts"),
    )
    counts = fresh.groupBy(USER).agg(*(F.count_if(F.col("kind") == kind).alias(name) for name, kind in COUNTED.items()))
    parts = [devices.drop("cutoff", "churned_before"), events, counts, main_countries(fresh, seen)]
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(USER).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        total("total_sessions"),
        total("total_events"),
        F.sum("total_engagement_ms").alias("total_engagement_ms"),
        *(total(name) for name in COUNTED if name != "total_sessions"),
        F.coalesce(F.max("new_country"), F.max("primary_country")).alias("primary_country"),
        F.max("latest_ts").alias("latest_ts"),
        F.lit(cutoff).cast("long").alias("cutoff"),
        F.max("churned").alias("churned_before"),
    )
    return merged.withColumn("churned", F.when(F.col("first_seen").isNotNull(), (F.col("latest_ts") <= F.col("cutoff")).cast("int")))


class DeviceHistory:
    """The stored state under ``root/name``. Steps are named so that later ones sort higher."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.steps = SnapshotTable(spark, root, name)

    def done(self) -> dict[str, str]:
        """Folder of each finished step."""
        return {step: path for _, path, step in self.steps.commits()}

    def _read(self, schema: str, *paths: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def take_in(self, events: DataFrame, step: str) -> None:
        """Add flat ``events`` as ``step``. A finished step is not repeated; a stopped one leaves no trace in the state."""
        done = self.done()
        if step in done:
            return
        if done and step < max(done):
            raise ValueError(f"step {step} lies before the last finished one, {max(done)}")
        last = [done[max(done)]] if done else []
        folder = f"{self.steps.path}/{step}-{uuid.uuid4().hex}"

        before = self._read(RECENT, *(f"{path}/recent" for path in last))
        waiting = before.where(F.col(TS) > F.lit(collect_bounds(before).cutoff))
        new = events.where(F.col(TS).isNotNull()).select(*waiting.columns)
        new.unionByName(waiting).write.parquet(f"{folder}/recent")
        recent = self._read(RECENT, f"{folder}/recent")
        cutoff = collect_bounds(recent).cutoff or 0

        seen = self._read(MARKS, *(f"{path}/marks" for path in done.values()))
        settled = recent.where(F.col(USER).isNotNull() & (F.col(TS) <= cutoff))
        known = seen.where("kind != 'country'").select(*MARK)
        marks_of(settled).join(known, MARK, "left_anti").write.parquet(f"{folder}/marks")
        fresh = self._read(MARKS, f"{folder}/marks")

        devices = self._read(DEVICES, *(f"{path}/devices" for path in last))
        add_up(devices, recent, fresh, seen, cutoff).write.parquet(f"{folder}/devices")
        self.steps.commit_path(folder, step)

    def features(self, step: str | None = None, *more: str) -> DataFrame:
        """Features and churn label of all devices as of a step, by default the last one.

        They equal ``user_features`` over all events taken in until then. ``more``
        names further columns of the stored device rows.
        """
        done = self.done()
        devices = self._read(DEVICES, *([f"{done[step or max(done)]}/devices"] if done else []))
        return finish_features(devices.where("first_seen is not null"), F.col("cutoff"), *more)
