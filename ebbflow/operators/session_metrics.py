"""Session-level reporting: daily metrics, sources, landing pages, durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _bounce_rate():
    bounced = F.count(F.when(F.col("is_bounce"), 1))
    known = F.count("is_bounce")
    return bounced, F.when(known > 0, bounced / known)


def daily_session_metrics(sessions: DataFrame) -> DataFrame:
    """Per UTC day of session start (``session_start`` is an instant)."""
    bounced, rate = _bounce_rate()
    day = F.date_from_unix_date(
        F.floor(F.unix_micros("session_start") / F.lit(86_400_000_000)).cast("int")
    )
    return sessions.groupBy(day.alias("session_day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        rate.alias("bounce_rate"),
        F.count(F.when(F.col("had_deposit"), 1)).alias("deposit_sessions"),
        F.avg("session_duration_seconds").alias("avg_duration_seconds"),
    )


def session_metrics_by_source(sessions: DataFrame) -> DataFrame:
    """Bounce, deposit and duration metrics per first-touch source and medium."""
    bounced, rate = _bounce_rate()
    return sessions.groupBy("first_touch_source", "first_touch_medium").agg(
        F.count(F.lit(1)).alias("sessions"),
        bounced.alias("bounce_sessions"),
        rate.alias("bounce_rate"),
        F.count(F.when(F.col("had_deposit"), 1)).alias("deposit_sessions"),
        F.avg("session_duration_seconds").alias("avg_duration_seconds"),
    )


def landing_page_bounce_rates(sessions: DataFrame) -> DataFrame:
    """Sessions and bounce rate per exact landing-page URL (NULL a page of its own)."""
    bounced, rate = _bounce_rate()
    return sessions.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        bounced.alias("bounce_sessions"),
        rate.alias("bounce_rate"),
    )


def approx_session_duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Session count and approximate 50th/90th/99th percentile durations."""
    q = F.percentile_approx("session_duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return sessions.agg(F.count(F.lit(1)).alias("sessions"), q.alias("q")).select(
        "sessions",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_top_landing_pages(sessions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Landing pages that start at least ``min_share`` of all sessions.

    Counts are exact per page (a map-side-combined aggregate, which is already
    cheaper than any sketch at this grain); the threshold is a one-row total
    broadcast back to the page counts.
    """
    total = sessions.agg(F.count(F.lit(1)).alias("n"))
    pages = sessions.where(F.col("landing_page").isNotNull()).groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("approx_sessions")
    )
    return (
        pages.crossJoin(F.broadcast(total))
        .where(F.col("approx_sessions") >= F.col("n") * F.lit(min_share))
        .select("landing_page", "approx_sessions")
    )


def dormancy_gaps(sessions: DataFrame, bucket_micros: int = 3_600_000_000) -> DataFrame:
    """Mean, longest and latest gap (hours) between a device's consecutive
    session starts.

    A device's sessions are ordered within (device, time bucket) groups --
    an hour by default -- so even a device with millions of sessions is split
    across many small window groups; the gaps that cross a bucket boundary
    come from a second, per-device window over one row per active bucket. The
    mean needs no ordering at all: (last start - first start) / (sessions - 1).
    """
    hour = 3_600_000_000.0
    s = sessions.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()).select(
        "user_pseudo_id", F.unix_micros("session_start").alias("t")
    )
    s = s.withColumn("day", F.floor(F.col("t") / F.lit(bucket_micros)))
    in_day = s.withColumn(
        "gap", F.col("t") - F.lag("t").over(_window("user_pseudo_id", "day", order="t"))
    )
    per_day = in_day.groupBy("user_pseudo_id", "day").agg(
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.count(F.lit(1)).alias("n"),
        F.max("gap").alias("max_gap"),
        F.max_by("gap", F.struct("t", (-F.col("gap")).alias("neg"))).alias("latest_gap"),
    )
    per_day = per_day.withColumn(
        "cross_gap",
        F.col("first_t") - F.lag("last_t").over(_window("user_pseudo_id", order="day")),
    )
    per_user = per_day.groupBy("user_pseudo_id").agg(
        F.sum("n").alias("sessions"),
        F.min("first_t").alias("first_t"),
        F.max("last_t").alias("last_t"),
        F.max(F.greatest("max_gap", "cross_gap")).alias("max_gap"),
        F.max_by(F.coalesce("latest_gap", "cross_gap"), "day").alias("last_gap"),
    )
    many = F.col("sessions") >= 2
    return per_user.select(
        "user_pseudo_id",
        F.col("sessions").cast("long"),
        F.when(many, (F.col("last_t") - F.col("first_t")) / F.lit(hour) / (F.col("sessions") - 1)).alias(
            "mean_gap_hours"
        ),
        F.when(many, F.col("max_gap") / F.lit(hour)).alias("max_gap_hours"),
        F.when(many, F.col("last_gap") / F.lit(hour)).alias("last_gap_hours"),
    )


def _window(*keys: str, order: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def session_depth_trend(sessions: DataFrame) -> DataFrame:
    """Per device, events per session in its first and its latest active week
    (Monday-based UTC weeks of session start), and the relative change -- a
    disengagement signal. ``depth_change`` is NULL when both are the same
    week. Sessions without a device or a session id are left out.
    """
    s = sessions.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    days = F.floor(F.unix_micros("session_start") / F.lit(86_400_000_000))
    week = F.date_from_unix_date((days - F.pmod(days + F.lit(3), F.lit(7))).cast("int"))
    # Two aggregations, no join: per (device, week) totals first, then the
    # first and latest week's depth per device -- skew-safe for hot devices.
    weekly = s.groupBy("user_pseudo_id", week.alias("week")).agg(
        (F.sum("total_events") / F.count(F.lit(1))).alias("depth")
    )
    per = weekly.groupBy("user_pseudo_id").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.min_by("depth", "week").alias("first_week_depth"),
        F.max_by("depth", "week").alias("last_week_depth"),
    )
    return per.withColumn(
        "depth_change",
        F.when(
            F.col("first_week") < F.col("last_week"),
            F.col("last_week_depth") / F.col("first_week_depth") - 1,
        ),
    )
