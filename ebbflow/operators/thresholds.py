"""How far a behaviour must drop before deposits decline.

For every signal, devices are compared by how it changed from one week to the
next, and by whether their deposits fell in the week after. The threshold is the
change that separates the two groups best: the largest gap between their
cumulative shares.

Cumulative counts need an order over all changes. They are dealt out by range,
summed up within each range, and shifted by the totals of the ranges before, so
no task sorts them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbflow.functions import WEEK_MICROS
from ebbflow.operators.customers import Store

KEY = "user_pseudo_id"
TS = "event_timestamp"
SIGNALS = ("logins", "sessions", "engagement_ms")


def signal_changes(flat: DataFrame, end: int | None, week: int = WEEK_MICROS) -> DataFrame:
    """``signal``, its ``change`` and whether deposits then ``declined``, for every device that deposited in the week before the last.

    ``change`` compares the week before the last with the one before that;
    ``declined`` compares the deposits of the last week with those of the week
    before. A device without the signal in the earliest week has no change.
    """
    age = F.lit(end).cast("long") - F.col(TS)
    weeks_ago = lambda k: (age >= k * week) & (age < (k + 1) * week)
    amount = F.when(F.col("event_name") == "purchase", F.coalesce("deposit_amount_usd", F.lit(0)))
    total = lambda value, k: F.coalesce(F.sum(F.when(weeks_ago(k), value)), F.lit(0))
    # One row for each session first: sessions then need no distinct count.
    events = flat.where(F.col(KEY).isNotNull() & (age < 3 * week))
    sessions = events.groupBy(KEY, "ga_session_id").agg(
        total(amount, 0).alias("recent_amount"),
        total(amount, 1).alias("prior_amount"),
        *(F.count_if(weeks_ago(k) & (F.col("event_name") == "login")).alias(f"logins_{k}") for k in (1, 2)),
        *(F.max(weeks_ago(k)).cast("int").alias(f"seen_{k}") for k in (1, 2)),
        *(total(F.col("engagement_time_msec"), k).alias(f"engagement_{k}") for k in (1, 2)),
    )
    in_session = F.col("ga_session_id").isNotNull()
    devices = sessions.groupBy(KEY).agg(
        F.sum("recent_amount").alias("recent_amount"),
        F.sum("prior_amount").alias("prior_amount"),
        *(F.sum(f"logins_{k}").alias(f"logins_{k}") for k in (1, 2)),
        *(F.coalesce(F.sum(F.when(in_session, F.col(f"seen_{k}"))), F.lit(0)).alias(f"sessions_{k}") for k in (1, 2)),
        *(F.sum(f"engagement_{k}").alias(f"engagement_ms_{k}") for k in (1, 2)),
    )
    pairs = F.array(*(F.struct(F.lit(s).alias("signal"), F.col(f"{s}_1").alias("prior"), F.col(f"{s}_2").alias("earlier")) for s in SIGNALS))
    rows = devices.where("prior_amount > 0").select((F.col("recent_amount") < F.col("prior_amount")).alias("declined"), F.inline(pairs))
    return rows.where("earlier > 0").select("signal", (F.col("prior") / F.col("earlier") - 1).alias("change"), "declined")


def _exact(count: Column) -> Column:
    return count.cast("decimal(19,0)")


def drop_thresholds(changes: DataFrame, store: Store) -> DataFrame:
    """The best separating drop of each signal, with the devices at or below it.

    Of equal separations the smallest change wins; they are compared as whole
    numbers. Without a drop that occurs more among declining devices than among
    others, or without one of the two groups, there is no threshold.
    """
    counts = changes.groupBy("signal", "change").agg(F.count_if("declined").alias("declining"), F.count_if(~F.col("declined")).alias("others"))
    ranges = store(counts.repartitionByRange("signal", "change").withColumn("range", F.spark_partition_id()))
    before = Window.partitionBy("signal").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("signal", "range").agg(F.sum("declining").alias("declining_sum"), F.sum("others").alias("others_sum"))
    shifts = sums.select("signal", "range", *(F.coalesce(F.sum(f"{c}_sum").over(before), F.lit(0)).alias(f"{c}_before") for c in ("declining", "others")))
    within = Window.partitionBy("signal", "range").orderBy("change").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = ranges.join(shifts, ["signal", "range"]).select("signal", "change", *((F.col(f"{c}_before") + F.sum(c).over(within)).alias(f"{c}_below") for c in ("declining", "others")))

    totals = ranges.groupBy("signal").agg(F.sum("declining").alias("all_declining"), F.sum("others").alias("all_others"))
    gap = _exact(F.col("declining_below")) * _exact(F.col("all_others")) - _exact(F.col("others_below")) * _exact(F.col("all_declining"))
    drops = so_far.where("change < 0").join(F.broadcast(totals), "signal").withColumn("gap", gap).where("gap > 0")
    best = drops.groupBy("signal").agg(F.max(F.struct("gap", (-F.col("change")).alias("drop"), "declining_below", "others_below")).alias("best"))

    signals = changes.sparkSession.createDataFrame([(s,) for s in SIGNALS], "signal string")
    joined = signals.join(totals, "signal", "left").join(best, "signal", "left")
    below = lambda name: F.col(f"best.{name}_below")
    return joined.select(
        "signal",
        F.coalesce(F.col("all_declining") + F.col("all_others"), F.lit(0)).alias("users"),
        F.coalesce("all_declining", F.lit(0)).alias("declining_users"),
        (-F.col("best.drop")).alias("drop_threshold"),
        (below("declining") / F.col("all_declining") - below("others") / F.col("all_others")).alias("separation"),
        (below("declining") + below("others")).alias("users_below"),
        below("declining").alias("declining_below"),
    )
