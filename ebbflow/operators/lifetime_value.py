"""Whether a depositing device still deposits, and what it will bring in next.

The BG/NBD model: a device deposits at random at a rate of its own, and after
each deposit day it may stop for good with a chance of its own. Rates follow a
gamma distribution (``r``, ``alpha``), chances a beta distribution (``a``, ``b``).

A device counts through three whole numbers: its repeat deposit days, the days to
the last one and the days observed. Devices are first counted by these, so a step
of the fit is one pass over far fewer rows than there are devices.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.functions import utc_day
from ebbflow.operators.customers import Store
from ebbflow.operators.deposits import KEY, _amount, deposit_events

log = logging.getLogger(__name__)

TOLERANCE = 1e-7
MAX_STEPS = 60
#: Logarithms of the parameters stay within this distance of 0; a fit that ends there has no finite maximum.
FARTHEST = math.log(1e5)
SUMS = ["value", "by_r", "by_alpha", "by_a", "by_b"]


@dataclass
class DepositRhythm:
    """The fitted parameters, and how they were found."""

    r: float = 1.0
    alpha: float = 1.0
    a: float = 1.0
    b: float = 1.0
    converged: bool = False
    steps: int = 0
    devices: int = 0

    def report(self) -> dict:
        return asdict(self)


def deposit_days(flat: DataFrame) -> DataFrame:
    """Per device with a deposit ``x`` repeat deposit days, ``t`` days to the last one, ``observed`` days since the first, and ``deposit_amount``."""
    last_day = F.broadcast(flat.agg(utc_day(F.max("event_timestamp")).alias("last_day")))
    daily = deposit_events(flat).where(F.col(KEY).isNotNull()).groupBy(KEY, utc_day("event_timestamp").alias("day")).agg(F.sum(_amount()).alias("amount"))
    devices = daily.groupBy(KEY).agg((F.count("*") - 1).alias("x"), F.min("day").alias("first"), F.max("day").alias("last"), F.sum("amount").cast("long").alias("deposit_amount"))
    days = lambda end: F.datediff(end, "first").cast("long")
    return devices.crossJoin(last_day).select(KEY, "x", days("last").alias("t"), days("last_day").alias("observed"), "deposit_amount")


def _likelihood(parameters: np.ndarray, x: np.ndarray, t: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Log-likelihood of each row, and its slopes by the logarithms of ``r, alpha, a, b``."""
    r, alpha, a, b = np.exp(parameters)
    i = np.arange(x.max() if len(x) else 0)
    upto = lambda terms: np.append(0.0, np.cumsum(terms))[x]  # sums over 0 .. x - 1
    again = np.maximum(b + x - 1, 1e-300)
    stays, stops = -(r + x) * np.log(alpha + observed), np.where(x > 0, np.log(a / again) - (r + x) * np.log(alpha + t), -np.inf)
    mixed = np.logaddexp(stays, stops)
    p, q = np.exp(stays - mixed), np.exp(stops - mixed)
    return np.column_stack([
        upto(np.log(r + i)) + r * np.log(alpha) + upto(np.log(b + i) - np.log(a + b + i)) + mixed,
        r * (upto(1 / (r + i)) + np.log(alpha) - p * np.log(alpha + observed) - q * np.log(alpha + t)),
        r - alpha * (r + x) * (p / (alpha + observed) + q / (alpha + t)),
        q - a * upto(1 / (a + b + i)),
        b * (upto(1 / (b + i) - 1 / (a + b + i)) - np.where(x > 0, q / again, 0)),
    ])


def _sums(counted: DataFrame, points: np.ndarray) -> np.ndarray:
    """Log-likelihood and slopes over all devices, for each of ``points``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x, t, observed, n = (rows[c].to_numpy() for c in ("x", "t", "observed", "n"))
            for k, point in enumerate(points):
                yield pd.DataFrame([[k, *(n @ _likelihood(point, x, t, observed))]], columns=["point", *SUMS])

    found = counted.mapInPandas(run, "point long, " + ", ".join(f"{c} double" for c in SUMS)).groupBy("point").agg(*(F.sum(c).alias(c) for c in SUMS)).collect()
    return np.array([r[1:] for r in sorted(found)])


def fit_deposit_rhythm(devices: DataFrame, store: Store) -> DepositRhythm:
    """Maximum-likelihood parameters from the rows of ``deposit_days``, by Newton steps on their logarithms."""
    counted = store(devices.groupBy("x", "t", "observed").agg(F.count("*").alias("n")))
    total = counted.agg(F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("observed")) / F.sum("n")).alias("observed")).first()
    if not total.n:
        return DepositRhythm()
    at, width, slack, converged, step = np.array([0.0, math.log(1 + total.observed), 0.0, 0.0]), 1e-4, 0.0, False, 0
    near = np.vstack([np.zeros((1, 4)), width * np.eye(4), -width * np.eye(4)])
    here = _sums(counted, at + near) / total.n
    for step in range(1, MAX_STEPS + 1):
        bend = (here[1:5, 1:] - here[5:, 1:]) / (2 * width)
        size, axes = np.linalg.eigh((bend + bend.T) / 2)
        # Uphill along every axis, also where the likelihood isn't curved down.
        move = axes @ ((axes.T @ here[0, 1:]) / np.maximum(np.abs(size), 1e-9))
        move *= min(1.0, 2.0 / np.abs(move).max()) if move.any() else 1.0
        if np.abs(move).max() < TOLERANCE:
            converged = True
            break
        shares = 0.5 ** np.arange(12)
        tried = np.clip(at + shares[:, None] * move, -FARTHEST, FARTHEST)
        values = _sums(counted, tried)[:, 0] / total.n
        best = int(np.argmax(values))
        if values[best] <= here[0, 0] - 1e-13 or np.array_equal(tried[best], at):
            break
        slack, at = values[best] - here[0, 0], tried[best]
        here = _sums(counted, at + near) / total.n
        if slack < 1e-15 and np.abs(here[0, 1:]).max() < TOLERANCE:
            converged = True
            break
    converged = converged and np.abs(at).max() < FARTHEST - 1
    if not converged:
        log.warning("the deposit model has no finite maximum or did not reach it in %d steps", step)
    return DepositRhythm(*np.exp(at).tolist(), bool(converged), step, int(total.n))


def _hypergeometric(a: np.ndarray, b: np.ndarray, c: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Gauss's series 2F1 for 0 <= z < 1."""
    term = total = np.ones_like(z)
    for n in range(1_000_000):
        term = term * (a + n) * (b + n) / ((c + n) * (n + 1)) * z
        total = total + term
        if not (np.abs(term) > 1e-16 * np.abs(total)).any():
            break
    return total


def outlook(model: DepositRhythm, x: np.ndarray, t: np.ndarray, observed: np.ndarray, days: int) -> tuple[np.ndarray, np.ndarray]:
    """Chance that a device still deposits, and the deposit days to expect in the next ``days``."""
    r, alpha, a, b = model.r, model.alpha, model.a, model.b
    with np.errstate(all="ignore"):
        active = np.where(x > 0, 1 / (1 + a / (b + x - 1) * ((alpha + observed) / (alpha + t)) ** (r + x)), 1.0)
        z = days / (alpha + observed + days)
        a = a if abs(a - 1) > 1e-7 else 1 + 1e-7  # the formula divides by a - 1 and is smooth there
        c = a + b + x - 1
        series = _hypergeometric(np.full_like(z, a - 1), np.full_like(z, a + b - 1 - r), c, z)
        return active, c / (a - 1) * (1 - (1 - z) ** (a - 1) * series) * active


def deposit_lifetime_value(devices: DataFrame, model: DepositRhythm, days: int = 30) -> DataFrame:
    """Every depositing device with its chance to be active and the value to expect in the next ``days``.

    A deposit day is worth the device's mean so far. Where the model has no finite
    maximum, expectations that can't be worked out are null.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            distinct, back = np.unique(rows[["x", "t", "observed"]].to_numpy(), axis=0, return_inverse=True)
            active, expected = outlook(model, *distinct.T, days)
            yield rows[[KEY, "x", "deposit_amount"]].assign(active=active[back.ravel()], expected=expected[back.ravel()])

    scored = devices.mapInPandas(run, f"{KEY} string, x long, deposit_amount long, active double, expected double")
    expected = F.when(~F.isnan("expected"), F.col("expected"))
    return scored.select(
        KEY,
        F.col("x").alias("repeat_deposit_days"),
        F.col("active").alias("active_probability"),
        expected.alias("expected_deposit_days"),
        (expected * F.col("deposit_amount") / (F.col("x") + 1)).alias("expected_value"),
    )
