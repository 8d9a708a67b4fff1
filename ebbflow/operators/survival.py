"""Discrete-time survival of device activity (periods of one day).

A stored device is at risk from its first visit. A churned device has its
event in the period of its last visit, ``T = days(last_seen - first_seen) + 1``;
a retained device is censored at the store's cutoff, ``T = max(tenure, 1)``.

The life table never materialises the person-period rows: at-risk counts are
suffix sums of the number of devices per duration and event counts are the
churned devices per duration, so the work is one aggregation over the store
followed by windows over a table with one row per day of history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ebbflow.functions import DAY_MICROS, int_div

KEY = "user_pseudo_id"


def duration() -> Column:
    """Periods a device is observed, ending in its event or its censoring."""
    churned_t = int_div(F.col("last_seen") - F.col("first_seen"), DAY_MICROS) + 1
    censored_t = F.greatest(F.col("days_since_first_visit"), F.lit(1))
    return F.when(F.col("churned") == 1, churned_t).otherwise(censored_t).cast("int")


def person_periods(store: DataFrame) -> DataFrame:
    """One row per device and period at risk; ``event`` marks the churn period."""
    t = store.select(KEY, "churned", duration().alias("T"))
    return t.select(
        KEY, F.explode(F.sequence(F.lit(1), F.col("T"))).alias("period"), "churned", "T"
    ).select(
        KEY,
        F.col("period").cast("int"),
        F.when((F.col("churned") == 1) & (F.col("period") == F.col("T")), 1).otherwise(0).alias("event"),
    )


def _life_table(store: DataFrame, by: list[str]) -> DataFrame:
    durations = store.select(*by, duration().alias("T"), F.col("churned"))
    per_t = durations.groupBy(*by, "T").agg(
        F.count(F.lit(1)).alias("n_t"),
        F.count(F.when(F.col("churned") == 1, 1)).alias("d_t"),
    )
    grid = per_t.groupBy(*by).agg(F.max("T").alias("max_t")).select(
        *by, F.explode(F.sequence(F.lit(1), F.col("max_t"))).alias("period")
    )
    table = grid.join(
        per_t.withColumnRenamed("T", "period"), by + ["period"], "left"
    ).fillna(0, subset=["n_t", "d_t"])
    down = Window.partitionBy(*by).orderBy(F.desc("period")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    up = Window.partitionBy(*by).orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = table.withColumn("at_risk", F.sum("n_t").over(down)).withColumn(
        "hazard", F.col("d_t") / F.col("at_risk")
    )
    return table.select(
        *by,
        F.col("period").cast("int"),
        F.col("at_risk").cast("long"),
        F.col("d_t").cast("long").alias("events"),
        "hazard",
        F.product(1 - F.col("hazard")).over(up).alias("survival"),
    )


def hazard_curve(store: DataFrame) -> DataFrame:
    """Devices at risk, churn events, hazard and survival per day since first visit."""
    return _life_table(store, [])


def hazard_curve_by_country(store: DataFrame) -> DataFrame:
    """The life table per primary country (NULL shown as 'Unknown')."""
    labelled = store.withColumn(
        "primary_country", F.coalesce(F.col("primary_country"), F.lit("Unknown"))
    )
    return _life_table(labelled, ["primary_country"])
