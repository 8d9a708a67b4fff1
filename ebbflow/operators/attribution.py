"""Deposits credited to acquisition channels over all sessions that led up to them.

A device's journey is its sessions up to the first one with a deposit. Journeys
are read as a Markov chain over channels. A channel's credit is its removal
effect: the share of deposits that would be missing if every step into the
channel ended the journey.

Spark counts the steps between channels. Only those counts reach the driver,
where the chain is solved as one linear system; its size is checked.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbflow.operators.customers import Store

KEY = "user_pseudo_id"
#: The chain's matrix has a row and a column for each channel, 200 MB at this number.
MAX_CHANNELS = 5000
RESULT = "first_touch_source string, first_touch_medium string, sessions bigint, journeys bigint, removal_effect double, attributed_depositors double, attributed_amount double"


def journeys(sessions: DataFrame) -> DataFrame:
    """Sessions of every device up to its first with a deposit: ``channel``, the next session's channel in ``then`` (null at the end), ``begins`` and ``converts``."""
    at = F.struct("session_start", "ga_session_id")
    named = sessions.where(F.col(KEY).isNotNull() & F.col("ga_session_id").isNotNull())
    named = named.select(KEY, at.alias("at"), F.struct(F.col("first_touch_source").alias("source"), F.col("first_touch_medium").alias("medium")).alias("channel"), "had_deposit")
    by_device = Window.partitionBy(KEY).orderBy("at")
    # A session belongs to the journey if none before it had a deposit.
    before = F.max("had_deposit").over(by_device.rowsBetween(Window.unboundedPreceding, -1))
    steps = named.select("*", F.coalesce(before, F.lit(False)).alias("after_deposit"), F.lead("channel").over(by_device).alias("next"), F.row_number().over(by_device).alias("place"))
    then = F.when(~F.col("had_deposit"), F.col("next"))
    return steps.where(~F.col("after_deposit")).select(KEY, "channel", then.alias("then"), (F.col("place") == 1).alias("begins"), F.col("had_deposit").alias("converts"))


def removal_effects(starts: np.ndarray, steps: np.ndarray, deposits: np.ndarray, visits: np.ndarray) -> np.ndarray:
    """Share of all deposits that pass through each channel.

    ``starts`` and ``deposits`` count the journeys that begin and convert in each
    channel, ``steps[i, j]`` those from one to the next, ``visits`` all sessions.
    """
    # Expected visits from one channel to another; from the start, they are the observed ones.
    expected = np.linalg.inv(np.eye(len(visits)) - steps / visits[:, None])
    reached = visits / starts.sum() / np.diag(expected)
    return reached * (expected @ (deposits / visits)) / (deposits.sum() / starts.sum())


def deposit_attribution(sessions: DataFrame, deposit_totals: DataFrame, store: Store) -> DataFrame:
    """Depositing devices and their deposits, shared out among channels by removal effect.

    ``sessions`` are those of distinct flat events. Raises ``ValueError`` beyond
    ``MAX_CHANNELS`` channels: group them first, for example by cutting campaign
    names off the source.
    """
    spark = sessions.sparkSession
    steps = store(journeys(sessions))
    channels = steps.groupBy("channel").agg(F.count("*").alias("sessions"), F.count_distinct(KEY).alias("journeys"), F.count_if("begins").alias("starts"), F.count_if("converts").alias("deposits"))
    rows = channels.limit(MAX_CHANNELS + 1).collect()
    if len(rows) > MAX_CHANNELS:
        raise ValueError(f"more than {MAX_CHANNELS} channels")
    if not rows:
        return spark.createDataFrame([], RESULT)
    total = steps.where("converts").select(KEY).join(deposit_totals, KEY).agg(F.sum("deposit_amount")).first()[0] or 0
    column = lambda name: np.array([r[name] for r in rows], dtype=float)
    converting = column("deposits").sum()
    effects, shares = [None] * len(rows), np.zeros(len(rows))
    if converting:
        place = {r.channel: k for k, r in enumerate(rows)}
        counts = np.zeros((len(rows), len(rows)))
        for r in steps.where("then is not null").groupBy("channel", "then").count().toLocalIterator():
            counts[place[r.channel], place[r.then]] = r["count"]
        found = removal_effects(column("starts"), counts, column("deposits"), column("sessions"))
        effects, shares = found.tolist(), found / found.sum()
    credited = [(*r.channel, r.sessions, r.journeys, effect, float(share * converting), float(share * total)) for r, effect, share in zip(rows, effects, shares)]
    return spark.createDataFrame(credited, RESULT)
