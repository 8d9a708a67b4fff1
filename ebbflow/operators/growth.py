"""Weekly growth accounting: deposit volume that is new, won back, expanded, reduced or lost.

Volume is compared customer by customer, so that money that moves from a
customer's phone to the laptop is neither lost nor new. Deposits are first added
up to one row per customer and week; everything after that works on those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbflow.functions import utc_day
from ebbflow.operators.customers import ACCOUNT, DEVICE
from ebbflow.operators.deposits import _amount, deposit_events


def _deposits_of_customers(flat: DataFrame, members: DataFrame) -> DataFrame:
    """``customer``, ``day``, ``deposits`` and ``amount``. A deposit belongs to its device's customer, without a device to its account's."""
    node = F.when(F.col(DEVICE).isNotNull(), F.struct(F.lit(0).alias("kind"), F.col(DEVICE).alias("id"))).otherwise(F.struct(F.lit(1).alias("kind"), F.col(ACCOUNT).alias("id")))
    daily = deposit_events(flat).groupBy(node.alias("node"), utc_day("event_timestamp").alias("day")).agg(F.count("*").alias("deposits"), F.sum(_amount()).alias("amount"))
    return daily.where("node.id is not null").join(members.select("node", "customer"), "node").drop("node")


def growth_accounting(flat: DataFrame, members: DataFrame) -> DataFrame:
    """One row per week of seven days up to the last event's, from the first deposit on.

    ``flat`` holds distinct flat events, ``members`` the result of
    ``customers.customer_members`` on them. ``quick_ratio`` is what was gained over
    what was lost, null if nothing was lost.
    """
    last_day = F.broadcast(flat.agg(utc_day(F.max("event_timestamp")).alias("last_day")))
    # Weeks count back from 0, the last one.
    week = (-F.floor(F.datediff("last_day", "day") / 7)).cast("int").alias("week")
    weekly = _deposits_of_customers(flat, members).crossJoin(last_day).groupBy("customer", week).agg(F.sum("deposits").alias("deposits"), F.sum("amount").alias("a"))

    # Every amount also stands in the week after, as the one before.
    none = F.lit(0).cast("long")
    after = weekly.where("week < 0 and a != 0").select("customer", (F.col("week") + 1).alias("week"), none.alias("deposits"), none.alias("a"), F.col("a").alias("b"))
    pairs = weekly.withColumn("b", none).unionByName(after).groupBy("customer", "week").agg(F.sum("deposits").alias("deposits"), F.sum("a").alias("a"), F.sum("b").alias("b"))
    first = F.min(F.when(F.col("a") != 0, F.col("week"))).over(Window.partitionBy("customer"))
    a, b, new, gone = F.col("a"), F.col("b"), F.col("b") == 0, F.col("a") == 0
    amount = lambda condition, value: F.coalesce(F.sum(F.when(condition, value)), none).cast("long")
    sums = (
        pairs.withColumn("first", first)
        .groupBy("week")
        .agg(
            F.count_if(F.col("deposits") > 0).alias("depositors"),
            F.sum("a").cast("long").alias("deposit_amount"),
            amount(new & (F.col("first") == F.col("week")), a).alias("new_amount"),
            amount(new & (F.col("first") < F.col("week")), a).alias("resurrected_amount"),
            amount(~new & ~gone & (a > b), a - b).alias("expansion_amount"),
            amount(~new & ~gone & (a < b), b - a).alias("contraction_amount"),
            amount(~new & gone, b).alias("lost_amount"),
        )
    )
    weeks = weekly.agg(F.min("week").alias("begin")).where("begin is not null").select(F.explode(F.sequence("begin", F.lit(0))).alias("week"))
    filled = weeks.join(sums, "week", "left").fillna(0).crossJoin(last_day)
    gained = F.col("new_amount") + F.col("resurrected_amount") + F.col("expansion_amount")
    lost = F.col("contraction_amount") + F.col("lost_amount")
    return filled.select(F.date_add("last_day", F.col("week") * 7 - 6).alias("week_start"), *sums.columns[1:], F.when(lost != 0, gained / lost).alias("quick_ratio"))
