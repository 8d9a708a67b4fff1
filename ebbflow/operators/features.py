"""Point-in-time device features and the churn label.

The time frame comes from the data, not the clock: ``E`` is the latest event
time, the feature cutoff is ``C = E - label_window`` and the incremental
lookback boundary ``L = E - lookback``. Features use only events at or before
``C``; a device is labelled retained (``churned = 0``) when it has any event in
``(C, E]``.

The bounds are one global MAX; they are brought to the driver as three longs
and enter the plan as literals, so the time predicates reach the Parquet scan
and constant-fold. All device measures -- history aggregates, the primary
country and the label -- come out of one pass over the events, instead of
separate ones joined back together. Sessions, pages and countries are summed up
one by one first and then per device, which keeps a device with a huge history
spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbflow import schemas
from ebbflow.functions import DAY_MICROS, elapsed_days

HOUR = 3_600_000_000
LABEL_WINDOW_MICROS = 48 * HOUR
LOOKBACK_MICROS = 24 * HOUR

USER = "user_pseudo_id"
TS = "event_timestamp"
#: Columns of flat events that device features rest on.
FEATURE_EVENT_COLUMNS = [USER, TS, "event_name", "ga_session_id", "engagement_time_msec", "page_location", "country"]


@dataclass(frozen=True)
class Bounds:
    """End of data ``E``, feature cutoff ``C`` and lookback boundary ``L``."""

    end: int | None
    cutoff: int | None
    lookback: int | None

    @property
    def empty(self) -> bool:
        return self.end is None


BOUNDS_SCHEMA = T.StructType(
    [
        T.StructField("dataset_end_micros", T.LongType()),
        T.StructField("feature_cutoff_micros", T.LongType()),
        T.StructField("incremental_lookback_micros", T.LongType()),
    ]
)


def time_bounds(
    flat: DataFrame,
    label_window: int = LABEL_WINDOW_MICROS,
    lookback: int = LOOKBACK_MICROS,
) -> DataFrame:
    """One row (even on empty input) with E, C, L as micros and as instants."""
    e = F.max(TS)
    agg = flat.agg(
        e.alias("dataset_end_micros"),
        (e - F.lit(label_window)).alias("feature_cutoff_micros"),
        (e - F.lit(lookback)).alias("incremental_lookback_micros"),
    )
    return agg.select(
        "*",
        F.timestamp_micros("dataset_end_micros").alias("dataset_end_at"),
        F.timestamp_micros("feature_cutoff_micros").alias("feature_cutoff_at"),
        F.timestamp_micros("incremental_lookback_micros").alias("incremental_lookback_at"),
    )


def collect_bounds(
    flat: DataFrame,
    label_window: int = LABEL_WINDOW_MICROS,
    lookback: int = LOOKBACK_MICROS,
) -> Bounds:
    """E, C and L as Python integers (one scalar aggregate, all NULL users included)."""
    end = flat.agg(F.max(TS).alias("e")).first()["e"]
    if end is None:
        return Bounds(None, None, None)
    return Bounds(end, end - label_window, end - lookback)


def bounds_from_raw(
    raw: DataFrame,
    label_window: int = LABEL_WINDOW_MICROS,
    lookback: int = LOOKBACK_MICROS,
) -> Bounds:
    """The same bounds as ``collect_bounds(flatten_events(raw))``, without
    scanning the parameter lists of every row.

    The latest timestamp among rows with a valid shard date needs only two
    narrow columns. If an accepted row carries exactly that timestamp it is
    E; the equality predicate reaches the Parquet scan, so only row groups
    that can hold it are read to check. Only when every such row is rejected
    does it fall back to the full computation.
    """
    from ebbflow.functions import is_valid_shard_date
    from ebbflow.operators.flatten import flatten_events

    top = raw.where(is_valid_shard_date("event_date")).agg(F.max(TS).alias("m")).first()["m"]
    if top is None:
        return Bounds(None, None, None)
    if flatten_events(raw.where(F.col(TS) == F.lit(top))).limit(1).count() == 0:
        return collect_bounds(flatten_events(raw), label_window, lookback)
    return Bounds(top, top - label_window, top - lookback)


def changed_users(flat: DataFrame, bounds: Bounds) -> DataFrame:
    """Devices with an event after L, with their latest event instant."""
    if bounds.empty:
        return flat.sparkSession.createDataFrame([], f"{USER} string, last_event_at timestamp")
    return (
        flat.where(F.col(USER).isNotNull() & (F.col(TS) > F.lit(bounds.lookback)))
        .groupBy(USER)
        .agg(F.timestamp_micros(F.max(TS)).alias("last_event_at"))
    )


def primary_country(flat: DataFrame, cutoff: int | None) -> DataFrame:
    """Most frequent non-NULL country per device up to the cutoff.

    Ties go to the smallest string in code-point order. Counting happens on
    the (device, country) grain first, so the per-device pick sees one row per
    country rather than one per event.
    """
    if cutoff is None:
        return flat.sparkSession.createDataFrame(
            [], f"{USER} string, primary_country string, country_events bigint"
        )
    counts = (
        flat.where(F.col(USER).isNotNull() & F.col("country").isNotNull() & (F.col(TS) <= cutoff))
        .groupBy(USER, "country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy(USER).agg(F.min(F.struct((-F.col("n")).alias("neg"), "country")).alias("b"))
    return best.select(
        USER,
        F.col("b.country").alias("primary_country"),
        (-F.col("b.neg")).alias("country_events"),
    )


def _device_totals(events: DataFrame, cutoff: int) -> DataFrame:
    """History measures and the latest event of every device.

    Each event gives one row for itself and one for its session, page and country.
    Distinct ones are counted in two plain sums, first per session, page or
    country, then per device, so that no task holds the sets of a device.
    """
    hist = F.col(TS) <= F.lit(cutoff)
    number, text = F.lit(None).cast("long"), F.lit(None).cast("string")

    def fact(kind: str, number: Column = number, text: Column = text) -> Column:
        return F.struct(F.lit(kind).alias("kind"), number.alias("number"), text.alias("text"))

    def known(column: str, found: Column) -> Column:
        return F.when(hist & F.col(column).isNotNull(), found)

    facts = F.array(
        fact("event"),
        known("ga_session_id", fact("session", number=F.col("ga_session_id"))),
        known("page_location", fact("page", text=F.col("page_location"))),
        known("country", fact("country", text=F.col("country"))),
    )
    past = F.when(hist, F.col(TS))
    rows = events.select(
        USER,
        F.col(TS).alias("ts"),
        past.alias("past"),
        F.when(hist, F.col("engagement_time_msec")).alias("engagement"),
        (F.col("event_name") == "purchase").alias("purchase"),
        (F.col("event_name") == "add_to_cart").alias("cart"),
        F.inline(F.array_compact(facts)),
    )
    counts = rows.groupBy(USER, "kind", "number", "text").agg(
        F.min("past").alias("first"),
        F.max("past").alias("last"),
        F.max("ts").alias("latest"),
        F.count("past").alias("n"),
        F.sum("engagement").alias("engagement"),
        F.max("purchase").alias("purchase"),
        F.max("cart").alias("cart"),
    )

    def of(kind: str, value: Column) -> Column:
        return F.when(F.col("kind") == kind, value)

    # The smallest (-count, country) is the most frequent country, ties going to the smallest name.
    top = F.min(of("country", F.struct((-F.col("n")).alias("n"), F.col("text").alias("country"))))
    return counts.groupBy(USER).agg(
        F.min(of("event", F.col("first"))).alias("first_seen"),
        F.max(of("event", F.col("last"))).alias("last_seen"),
        F.count_if(F.col("kind") == "session").alias("total_sessions"),
        F.sum(of("event", F.col("n"))).alias("total_events"),
        F.sum(of("event", F.col("engagement"))).alias("total_engagement_ms"),
        F.count_if((F.col("kind") == "session") & F.col("purchase")).alias("purchase_sessions"),
        F.count_if((F.col("kind") == "session") & F.col("cart")).alias("cart_sessions"),
        F.count_if(F.col("kind") == "page").alias("unique_pages_viewed"),
        top["country"].alias("primary_country"),
        F.max(of("event", F.col("latest"))).alias("latest_ts"),
    )


def finish_features(agg: DataFrame, cutoff: int | Column, *more: str) -> DataFrame:
    """Turn per-device aggregates into the published feature columns, followed by the columns ``more``."""
    c = F.lit(cutoff)
    sessions = F.col("total_sessions")
    per_session = F.when(sessions > 0, sessions)
    return agg.select(
        USER,
        "first_seen",
        "last_seen",
        F.col("total_sessions").cast("long"),
        F.col("total_events").cast("long"),
        F.col("total_engagement_ms").cast("long"),
        F.col("purchase_sessions").cast("long"),
        F.col("cart_sessions").cast("long"),
        F.col("unique_pages_viewed").cast("long"),
        "primary_country",
        elapsed_days(c, F.col("last_seen")).alias("days_since_last_visit"),
        (elapsed_days(c, F.col("first_seen")) + 1).alias("days_since_first_visit"),
        (F.col("total_engagement_ms") / per_session / 1000).alias("avg_session_duration_seconds"),
        (F.col("purchase_sessions") / per_session).alias("purchase_rate"),
        (F.col("cart_sessions") / per_session).alias("cart_rate"),
        (sessions / (elapsed_days(F.col("last_seen"), F.col("first_seen")) + 1)).alias(
            "sessions_per_day"
        ),
        F.when(F.col("latest_ts") > c, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("churned"),
        *more,
    )


def user_features(
    flat: DataFrame,
    bounds: Bounds,
    incremental: bool = False,
    restrict_first: bool = False,
) -> DataFrame:
    """Feature rows with the churn label.

    Full refresh (default): every non-NULL device with an event at or before
    C. ``incremental=True`` keeps only devices that also have an event after L
    -- the delta a scheduled refresh recomputes. Because such a device's latest
    event lies after C, the label of an incremental row is always 0.

    By default the delta falls out of the one device aggregate (latest event
    after L), which needs a single pass. ``restrict_first=True`` instead
    semi-joins the events to the devices active after L before aggregating;
    that is cheaper when few devices changed and their keys are small enough
    for adaptive execution to broadcast them, since only their events then
    reach the aggregation.
    """
    spark = flat.sparkSession
    if bounds.empty:
        return spark.createDataFrame([], schemas.FEATURE_STORE)
    events = flat.where(F.col(USER).isNotNull() & (F.col(TS) <= F.lit(bounds.end)))
    if incremental and restrict_first:
        changed = events.where(F.col(TS) > F.lit(bounds.lookback)).select(USER).distinct()
        events = events.join(changed, USER, "left_semi")
    agg = _device_totals(events, bounds.cutoff)
    agg = agg.where(F.col("first_seen").isNotNull())
    if incremental:
        # Changed devices fall out of the same aggregate: latest event after L.
        agg = agg.where(F.col("latest_ts") > F.lit(bounds.lookback))
    return finish_features(agg, bounds.cutoff)


def hide_after(flat: DataFrame, as_of: int | None) -> DataFrame:
    """Events visible at instant ``as_of`` (all of them when ``as_of`` is None)."""
    return flat if as_of is None else flat.where(F.col(TS) <= F.lit(as_of))


def features_as_of(
    flat: DataFrame,
    as_of: int | None = None,
    label_window: int = LABEL_WINDOW_MICROS,
    lookback: int = LOOKBACK_MICROS,
    incremental: bool = False,
    restrict_first: bool = False,
    bounds: Bounds | None = None,
) -> DataFrame:
    """Feature snapshot computed as it would have been at ``as_of``.

    ``bounds`` may be given when already known (see ``bounds_from_raw``);
    they must then be the bounds of the events visible at ``as_of``.
    """
    visible = hide_after(flat, as_of)
    if bounds is None:
        bounds = collect_bounds(visible, label_window, lookback)
    return user_features(visible, bounds, incremental=incremental, restrict_first=restrict_first)


__all__ = [
    "DAY_MICROS",
    "Bounds",
    "changed_users",
    "collect_bounds",
    "features_as_of",
    "finish_features",
    "hide_after",
    "primary_country",
    "time_bounds",
    "user_features",
]
