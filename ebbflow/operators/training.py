"""Training rows for the churn model: split, covariates, weights and levels.

Devices are split by a fingerprint of their id (bucket = |fp mod 10|, buckets
0-7 train), so the split is the same in every run and every partitioning and
needs no shuffle. Class counts and country levels are tiny aggregates; they
are the only things collected to the driver while building a fit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbflow.functions.fingerprint import fingerprint64

KEY = "user_pseudo_id"
LABEL = "is_churned"
CATEGORICAL = "primary_country"
UNKNOWN_COUNTRY = "Unknown"
NUMERIC_COVARIATES = [
    "timeline_tenure_days",
    "total_events",
    "unique_pages_viewed",
    "avg_session_duration_seconds",
    "purchase_rate",
    "cart_rate",
    "sessions_per_day",
]


def split_bucket(
    key: str | Column = KEY, buckets: int = 10, hasher: Callable[[Column], Column] | None = None
) -> Column:
    """|hash(key) mod buckets|, the remainder keeping the dividend's sign.

    The default hash is FarmHash Fingerprint64; any column function returning
    a signed long (for example ``F.xxhash64``, which stays in the JVM) can be
    given instead, at the price of a different split.
    """
    key = F.col(key) if isinstance(key, str) else key
    h = (hasher or fingerprint64)(key)
    return F.abs(h % F.lit(buckets)).cast("int")


def split_assignment(
    store: DataFrame, train_buckets: int = 8, buckets: int = 10, hasher: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Every stored device with its bucket and split ('train' or 'holdout')."""
    b = split_bucket(KEY, buckets, hasher)
    return store.select(KEY, b.alias("bucket")).withColumn(
        "split", F.when(F.col("bucket") < train_buckets, "train").otherwise("holdout")
    )


def covariates() -> list[Column]:
    """Label and the model's covariates as the store's columns define them.

    Tenure is floored at one day (the day-zero guard); rates and per-day
    frequencies with no sessions count as 0; an unknown country is 'Unknown'.
    """
    return [
        F.col("churned").cast("long").alias(LABEL),
        F.greatest(F.col("days_since_first_visit"), F.lit(1)).cast("double").alias("timeline_tenure_days"),
        F.col("total_events").cast("double").alias("total_events"),
        F.col("unique_pages_viewed").cast("double").alias("unique_pages_viewed"),
        F.coalesce(F.col("avg_session_duration_seconds"), F.lit(0.0)).alias("avg_session_duration_seconds"),
        F.coalesce(F.col("purchase_rate"), F.lit(0.0)).alias("purchase_rate"),
        F.coalesce(F.col("cart_rate"), F.lit(0.0)).alias("cart_rate"),
        F.coalesce(F.col("sessions_per_day"), F.lit(0.0)).alias("sessions_per_day"),
        F.coalesce(F.col(CATEGORICAL), F.lit(UNKNOWN_COUNTRY)).alias(CATEGORICAL),
    ]


def model_rows(store: DataFrame) -> DataFrame:
    """Covariates for every stored device, both splits."""
    return store.select(KEY, *covariates())


def training_matrix(
    store: DataFrame, train_buckets: int = 8, buckets: int = 10, hasher: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Model rows of the devices in the training split."""
    return model_rows(store).where(split_bucket(KEY, buckets, hasher) < train_buckets)


def holdout_rows(
    store: DataFrame, train_buckets: int = 8, buckets: int = 10, hasher: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Model rows of the held-out devices."""
    return model_rows(store).where(split_bucket(KEY, buckets, hasher) >= train_buckets)


def class_counts(matrix: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Rows per label value (at most two rows reach the driver)."""
    return {r[label]: r["n"] for r in matrix.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def balancing_weights(counts: dict[int, int]) -> dict[int, float]:
    """n / (2 * n_class) per class; raises unless both classes are present."""
    present = {k: v for k, v in counts.items() if v}
    if len(present) < 2:
        raise ValueError(f"class balancing needs both classes, found {sorted(present)}")
    n = sum(present.values())
    return {k: n / (2.0 * v) for k, v in present.items()}


def class_weights(matrix: DataFrame, label: str = LABEL) -> DataFrame:
    """Per-class row counts and balancing weights (the job fails on one class)."""
    counts = class_counts(matrix, label)
    weights = balancing_weights(counts)
    rows = [(int(k), int(counts[k]), float(weights[k])) for k in sorted(weights)]
    return matrix.sparkSession.createDataFrame(rows, f"{label} bigint, n_rows bigint, weight double")


def country_levels(matrix: DataFrame, col: str = CATEGORICAL) -> DataFrame:
    """Levels with their row counts; the baseline is the most frequent level,
    ties to the smallest string. Computed without a global sort: the baseline
    is one global min over (-count, level), broadcast back as a single row."""
    counts = matrix.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    best = counts.agg(F.min(F.struct((-F.col("n_rows")).alias("neg"), F.col(col).alias("lvl"))).alias("b"))
    return counts.crossJoin(F.broadcast(best)).select(
        col, "n_rows", (F.col(col) == F.col("b.lvl")).alias("is_baseline")
    )


def choose_baseline(levels: dict[str, int]) -> str:
    """Most frequent level, ties to the smallest string."""
    return min(levels.items(), key=lambda kv: (-kv[1], kv[0]))[0]
