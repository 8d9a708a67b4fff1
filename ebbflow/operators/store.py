"""The feature store: upserts, audits, invariants and profiles.

The store holds one row per device. A refresh replaces whole rows of the
devices it recomputed and leaves every other row as it was; nothing is ever
deleted. On plain Parquet this is an anti join plus a union written as a new
snapshot (see ``ebbflow.sources.tables``); adaptive execution broadcasts the
delta's keys when they are small and shuffles both sides otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbflow import schemas

KEY = "user_pseudo_id"


def upsert(target: DataFrame, source: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``source`` as they are, plus rows of ``target`` whose key is not
    in ``source``. ``source`` keys must be unique (feature deltas are)."""
    cols = target.columns
    kept = target.join(source.select(key), key, "left_anti")
    return kept.unionByName(source.select(*cols))


def store_change_summary(before: DataFrame, after: DataFrame, key: str = KEY) -> DataFrame:
    """Counts of devices inserted, updated and unchanged by a refresh.

    Rows are compared column by column with NULL equal to NULL and floats
    compared exactly.
    """
    cols = [c for c in before.columns if c != key]
    b = before.select(key, F.struct(*cols).alias("b"))
    a = after.select(key, F.struct(*cols).alias("a"))
    joined = a.join(b, key, "left")
    same = reduce(
        lambda acc, c: acc & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), cols, F.lit(True)
    )
    present = F.col("b").isNotNull()
    return joined.agg(
        F.count(F.when(~present, 1)).alias("inserted"),
        F.count(F.when(present & ~same, 1)).alias("updated"),
        F.count(F.when(present & same, 1)).alias("unchanged"),
        F.count(F.lit(1)).alias("total_after"),
    )


def _rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("seen_order", c("first_seen") > c("last_seen")),
        (
            "session_counts",
            (c("purchase_sessions") > c("total_sessions")) | (c("cart_sessions") > c("total_sessions")),
        ),
        ("tenure_floor", c("days_since_first_visit") < 1),
        ("tenure_recency", c("days_since_first_visit") <= c("days_since_last_visit")),
        (
            "rate_nulls",
            ((c("purchase_rate").isNull() | c("cart_rate").isNull()) & (c("total_sessions") > 0))
            | ((c("purchase_rate").isNotNull() | c("cart_rate").isNotNull()) & (c("total_sessions") == 0)),
        ),
        ("label_domain", ~c("churned").isin(0, 1)),
        ("page_count", c("unique_pages_viewed") > c("total_events")),
    ]


def validate_feature_store(store: DataFrame) -> DataFrame:
    """One row per stored row and invariant it breaks. A rule whose operands
    are NULL is not broken. Row-local: no shuffle."""
    failed = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in _rules()])
    )
    return store.select(KEY, F.explode(failed).alias("rule"))


NUMERIC_STORE_COLUMNS = [
    f.name for f in schemas.FEATURE_STORE.fields if f.dataType.typeName() in ("long", "double")
]


def feature_store_profile(store: DataFrame) -> DataFrame:
    """Rows, NULLs, min, max and mean of every numeric store column.

    One pass: a single global aggregate with partial results per task, then the
    one-row result is unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in NUMERIC_STORE_COLUMNS:
        x = F.col(c).cast("double")
        aggs += [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.avg(x).alias(f"{c}__mean"),
        ]
    one = store.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__nulls").alias("nulls"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
                F.col(f"{c}__mean").alias("mean_value"),
            )
            for c in NUMERIC_STORE_COLUMNS
        ]
    )
    return one.select("rows", F.inline(entries)).select(
        "column_name", "rows", "nulls", "min_value", "max_value", "mean_value"
    )
