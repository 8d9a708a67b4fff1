"""Churn rates of the stored snapshot by country, recency and feature bucket.

Lift compares a group's churn rate with the whole store's (NULL when nobody
in the store churned); the store-wide rate is a one-row aggregate broadcast
to the grouped counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_EDGES = (0.0, 0.25, 0.5, 1.0, 2.0, 4.0, math.inf)


def _rates(grouped: DataFrame) -> DataFrame:
    return grouped.withColumn("churn_rate", F.col("churned_users") / F.col("users"))


def _counts():
    return [
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("churned") == 1, 1)).alias("churned_users"),
    ]


def _with_lift(store: DataFrame, grouped: DataFrame) -> DataFrame:
    overall = store.agg(
        F.try_divide(F.count(F.when(F.col("churned") == 1, 1)), F.count(F.lit(1))).alias("__overall")
    )
    return (
        _rates(grouped)
        .crossJoin(F.broadcast(overall))
        .withColumn("lift", F.try_divide(F.col("churn_rate"), F.col("__overall")))
        .drop("__overall")
    )


def churn_by_country(store: DataFrame) -> DataFrame:
    """Churn rate per primary country, NULL shown as 'Unknown'."""
    country = F.coalesce(F.col("primary_country"), F.lit("Unknown")).alias("primary_country")
    return _rates(store.groupBy(country).agg(*_counts()))


def churn_by_recency(store: DataFrame) -> DataFrame:
    """Churn rate and lift per number of days since the last visit."""
    return _with_lift(store, store.groupBy("days_since_last_visit").agg(*_counts()))


def churn_by_bucket(
    store: DataFrame, feature: str = "sessions_per_day", edges: tuple[float, ...] = DEFAULT_EDGES
) -> DataFrame:
    """Churn per half-open value range [edge_i, edge_i+1) of one stored column.

    Values below the first edge, at or above the last, or NULL share one
    bucket with NULL bounds.
    """
    edges = tuple(float(e) for e in edges)
    if list(edges) != sorted(edges) or len(edges) < 2:
        raise ValueError("edges must be at least two ascending values")
    x = F.col(feature).cast("double")
    lo = None
    hi = None
    for a, b in zip(edges[:-1], edges[1:]):
        cond = (x >= F.lit(a)) & (x < F.lit(b))
        lo = F.when(cond, F.lit(a)) if lo is None else lo.when(cond, F.lit(a))
        hi = F.when(cond, F.lit(b)) if hi is None else hi.when(cond, F.lit(b))
    grouped = store.groupBy(lo.alias("bucket_low"), hi.alias("bucket_high")).agg(*_counts())
    return _with_lift(store, grouped).select(
        F.lit(feature).alias("feature"),
        "bucket_low",
        "bucket_high",
        "users",
        "churned_users",
        "churn_rate",
        "lift",
    )
