"""Deposit analytics: velocity, deceleration, totals, funnels and drop-off.

A deposit is an event whose aliased name is ``deposit_money`` (raw name
exactly ``purchase``); its amount is the integer slot of the ``value``
parameter, NULL counting as 0. Inputs are distinct flat events: repeated
deliveries of one raw row count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ebbflow.functions import DAY_MICROS, WEEK_MICROS, utc_day

KEY = "user_pseudo_id"
TS = "event_timestamp"
DEPOSIT = "deposit_money"
ONBOARDING_STAGES = ["view_yield_rates", "initiate_crypto_buy", "start_kyc_verification", "deposit_money"]


def deposit_events(flat: DataFrame) -> DataFrame:
    """Events whose product name is a deposit (raw name exactly 'purchase')."""
    return flat.where(F.col("fintech_event_name") == DEPOSIT)


def _amount() -> Column:
    return F.coalesce(F.col("deposit_amount_usd"), F.lit(0))


def user_deposit_totals(flat: DataFrame) -> DataFrame:
    """Lifetime deposits per device. ``flat`` must carry
    ``deposit_amount_any_slot`` (see ``flatten.any_slot_amount``)."""
    return (
        deposit_events(flat)
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("deposits"),
            F.sum(_amount()).cast("long").alias("deposit_amount"),
            F.sum("deposit_amount_any_slot").alias("deposit_amount_any_slot"),
            F.timestamp_micros(F.min(TS)).alias("first_deposit_at"),
            F.timestamp_micros(F.max(TS)).alias("last_deposit_at"),
        )
    )


def deposit_velocity(flat: DataFrame) -> DataFrame:
    """Daily deposits per device from its first deposit day to the input's last
    event day, zero-filled, with the change from the day before.

    The last day is a one-row global aggregate broadcast to every task; gaps
    are filled by exploding a per-device day range (one row per device-day, the
    size of the output) and joining the daily totals on (device, day).
    """
    last_day = flat.agg(F.max(utc_day(TS)).alias("last_day"))
    daily = (
        deposit_events(flat)
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY, utc_day(TS).alias("event_day"))
        .agg(F.count(F.lit(1)).alias("deposits"), F.sum(_amount()).cast("long").alias("amount"))
    )
    first = daily.groupBy(KEY).agg(F.min("event_day").alias("first_day"))
    grid = first.crossJoin(F.broadcast(last_day)).select(
        KEY, F.explode(F.sequence("first_day", "last_day")).alias("event_day")
    )
    filled = grid.join(daily, [KEY, "event_day"], "left").fillna(0, subset=["deposits", "amount"])
    w = Window.partitionBy(KEY).orderBy("event_day")
    return filled.select(
        KEY,
        "event_day",
        F.col("deposits").cast("long"),
        F.col("amount").cast("long"),
        (F.col("deposits") - F.lag("deposits").over(w)).cast("long").alias("deposits_change"),
        (F.col("amount") - F.lag("amount").over(w)).cast("long").alias("amount_change"),
    )


def deposit_trend_by_user(flat: DataFrame, window_micros: int = WEEK_MICROS) -> DataFrame:
    """Last seven days of deposits against the seven before, per device."""
    end = flat.agg(F.max(TS).alias("e"))
    dep = deposit_events(flat).where(F.col(KEY).isNotNull()).crossJoin(F.broadcast(end))
    ts, e = F.col(TS), F.col("e")
    recent = (ts > e - window_micros) & (ts <= e)
    prior = (ts > e - 2 * window_micros) & (ts <= e - window_micros)
    agg = (
        dep.where(recent | prior)
        .groupBy(KEY)
        .agg(
            F.count(F.when(recent, 1)).alias("recent_deposits"),
            F.coalesce(F.sum(F.when(recent, _amount())), F.lit(0)).cast("long").alias("recent_amount"),
            F.count(F.when(prior, 1)).alias("prior_deposits"),
            F.coalesce(F.sum(F.when(prior, _amount())), F.lit(0)).cast("long").alias("prior_amount"),
        )
    )
    return agg.withColumn(
        "amount_ratio",
        F.when(F.col("prior_amount") != 0, F.col("recent_amount") / F.col("prior_amount")),
    )


def net_deposits_by_country_day(flat: DataFrame) -> DataFrame:
    """Deposit count, amount and depositors per UTC day and country."""
    return (
        deposit_events(flat)
        .groupBy(utc_day(TS).alias("event_day"), "country")
        .agg(
            F.count(F.lit(1)).alias("deposits"),
            F.sum(_amount()).cast("long").alias("amount"),
            F.count_distinct(KEY).alias("depositors"),
        )
    )


def deposits_by_first_touch(sessions: DataFrame) -> DataFrame:
    """Deposit rate of sessions per first-touch source and medium."""
    return sessions.groupBy("first_touch_source", "first_touch_medium").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("had_deposit"), 1)).alias("deposit_sessions"),
    ).withColumn("deposit_rate", F.col("deposit_sessions") / F.col("sessions"))


def deposit_funnel(flat: DataFrame, stages: list[str] | None = None) -> DataFrame:
    """Reach of each onboarding stage and the share of its devices that deposit
    at or after their first event of that stage.

    One aggregation per device yields the first time of every stage and the
    last deposit time; the per-stage counts are then a tiny global aggregate.
    """
    stages = stages or ONBOARDING_STAGES
    name = F.col("fintech_event_name")
    per_user = (
        flat.where(F.col(KEY).isNotNull() & name.isin(*stages, DEPOSIT))
        .groupBy(KEY)
        .agg(
            F.max(F.when(name == DEPOSIT, F.col(TS))).alias("last_deposit"),
            *[F.min(F.when(name == s, F.col(TS))).alias(f"s{i}") for i, s in enumerate(stages)],
        )
    )
    long = per_user.select(
        "last_deposit",
        F.inline(
            F.array(*[F.struct(F.lit(s).alias("stage"), F.col(f"s{i}").alias("first_at")) for i, s in enumerate(stages)])
        ),
    ).where(F.col("first_at").isNotNull())
    counts = long.groupBy("stage").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("last_deposit") >= F.col("first_at"), 1)).alias("converted_users"),
    )
    all_stages = flat.sparkSession.createDataFrame([(s,) for s in stages], "stage string")
    return (
        all_stages.join(F.broadcast(counts), "stage", "left")
        .fillna(0, subset=["users", "converted_users"])
        .withColumn(
            "conversion_rate",
            F.when(F.col("users") > 0, F.col("converted_users") / F.col("users")),
        )
    )


def kyc_dropoff_users(flat: DataFrame) -> DataFrame:
    """Devices that started verification and never deposited at or after it."""
    name = F.col("fintech_event_name")
    per_user = (
        flat.where(F.col(KEY).isNotNull() & name.isin("start_kyc_verification", DEPOSIT))
        .groupBy(KEY)
        .agg(
            F.min(F.when(name == "start_kyc_verification", F.col(TS))).alias("first_kyc"),
            F.count(F.when(name == "start_kyc_verification", 1)).alias("kyc_events"),
            F.max(F.when(name == DEPOSIT, F.col(TS))).alias("last_deposit"),
        )
    )
    return per_user.where(
        F.col("first_kyc").isNotNull()
        & (F.col("last_deposit").isNull() | (F.col("last_deposit") < F.col("first_kyc")))
    ).select(KEY, F.timestamp_micros("first_kyc").alias("first_kyc_at"), "kyc_events")


def approx_deposit_quantiles(flat: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th/90th/99th percentile deposit amount per UTC day.

    ``percentile_approx`` keeps a bounded summary per group and merges them
    map-side; its rank error is at most n / accuracy.
    """
    dep = deposit_events(flat).where(F.col("deposit_amount_usd").isNotNull())
    q = F.percentile_approx("deposit_amount_usd", [0.5, 0.9, 0.99], accuracy)
    return dep.groupBy(utc_day(TS).alias("event_day")).agg(
        F.count(F.lit(1)).alias("n_deposits"), q.alias("q")
    ).select(
        "event_day",
        "n_deposits",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def daily_deposits(flat: DataFrame) -> DataFrame:
    """Deposit count and amount per UTC day (the batch form of the daily
    deposit stream)."""
    return deposit_events(flat).groupBy(utc_day(TS).alias("event_day")).agg(
        F.count(F.lit(1)).alias("deposits"), F.sum(_amount()).cast("long").alias("amount")
    )


def deposit_velocity_by_cohort(flat: DataFrame) -> DataFrame:
    """How fast each daily acquisition cohort funds its accounts.

    Cohort = UTC date of a device's first event. One row per cohort and day
    offset from 0 to the last event day: depositing devices, deposits and
    amount that day, the cohort's cumulative amount and that amount per cohort
    device. Device-day deposit totals are aggregated before the join to the
    per-device cohort, and the cumulative sum runs over one row per day of a
    cohort.
    """
    devices = flat.where(F.col(KEY).isNotNull())
    cohort = devices.groupBy(KEY).agg(F.min(utc_day(TS)).alias("cohort_date"))
    sizes = cohort.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_users"))
    daily = (
        deposit_events(devices)
        .groupBy(KEY, utc_day(TS).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(_amount()).alias("amt"))
    )
    per_offset = (
        daily.join(cohort, KEY)
        .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("day_offset"))
        .agg(
            F.count(F.lit(1)).alias("depositors"),
            F.sum("n").alias("deposits"),
            F.sum("amt").alias("amount"),
        )
    )
    last = devices.agg(F.max(utc_day(TS)).alias("last_day"))
    grid = sizes.crossJoin(F.broadcast(last)).select(
        "cohort_date",
        "cohort_users",
        F.explode(F.sequence(F.lit(0), F.datediff("last_day", "cohort_date"))).alias("day_offset"),
    )
    w = Window.partitionBy("cohort_date").orderBy("day_offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = grid.join(per_offset, ["cohort_date", "day_offset"], "left").fillna(
        0, subset=["depositors", "deposits", "amount"]
    )
    return filled.select(
        "cohort_date",
        F.col("day_offset").cast("int"),
        F.col("cohort_users").cast("long"),
        F.col("depositors").cast("long"),
        F.col("deposits").cast("long"),
        F.col("amount").cast("long"),
        F.sum("amount").over(w).cast("long").alias("cumulative_amount"),
        (F.sum("amount").over(w) / F.col("cohort_users")).alias("cumulative_amount_per_user"),
    )


def deposit_retention_by_tier(scores: DataFrame, flat: DataFrame, cutoff: int, end: int | None) -> DataFrame:
    """Weekly deposits of the devices in each tenth of predicted churn probability.

    Week 0 is the seven days up to ``cutoff``, against which ``retained_share``
    compares each later week. The last week ends no later than the midnight after
    ``end``, the latest event. Every tier with devices has a row for every week.
    """
    midnight = ((cutoff if end is None else end) // DAY_MICROS + 1) * DAY_MICROS
    last = max(0, (midnight - cutoff) // WEEK_MICROS)
    tiers = scores.select(KEY, F.least(F.floor(F.col("churn_probability") * 10), F.lit(9)).cast("int").alias("tier"))
    weeks = tiers.groupBy("tier").agg(F.count("*").alias("users")).withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(last).cast("int"))))
    in_weeks = F.col(KEY).isNotNull() & (F.col(TS) > F.lit(cutoff - WEEK_MICROS)) & (F.col(TS) <= F.lit(cutoff + last * WEEK_MICROS))
    # Summed by device first, so that a busy device is one row a week in the join.
    weekly = (
        deposit_events(flat)
        .where(in_weeks)
        .groupBy(KEY, F.ceil((F.col(TS) - F.lit(cutoff)) / F.lit(WEEK_MICROS)).cast("int").alias("week"))
        .agg(F.count("*").alias("deposits"), F.sum(_amount()).cast("long").alias("deposit_amount"))
    )
    kept = weekly.join(tiers, KEY).groupBy("tier", "week").agg(F.count("*").alias("depositors"), F.sum("deposits").alias("deposits"), F.sum("deposit_amount").alias("deposit_amount"))
    rows = weeks.join(kept, ["tier", "week"], "left").fillna(0, ["depositors", "deposits", "deposit_amount"])
    at_cutoff = F.max(F.when(F.col("week") == 0, F.col("deposit_amount"))).over(Window.partitionBy("tier"))
    return rows.select("tier", "week", "users", "depositors", "deposits", "deposit_amount", F.try_divide("deposit_amount", at_cutoff).alias("retained_share"))
