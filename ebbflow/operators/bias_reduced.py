"""Logistic churn model that stays finite when a country's devices all churned or none did.

Plain maximum likelihood gives such a country an endless weight and a useless
p-value. Here the log-likelihood is penalised by half the log-determinant of the
information (Firth's correction), which has a finite maximum for every design.
P-values come from likelihood-ratio tests: every coefficient is held at zero
once and the other ones are fitted again.

All these fits run side by side. Each step is one pass over the rows, which sums
for every fit what its normal equations need. A row adds to the numeric terms and
to its own country only, so the work for a row does not grow with the number of
countries. The driver sees sums, never rows.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.operators.model import LogisticFit, _independent
from ebbflow.operators.training import CATEGORICAL, LABEL, NUMERIC_COVARIATES, balancing_weights, choose_baseline, class_counts

log = logging.getLogger(__name__)

#: Sums of one fit have a row for each country, so this bounds what the driver receives.
MAX_LEVELS = 1000
TOLERANCE = 1e-9
MAX_STEPS = 100


@dataclass
class _Rows:
    """The cached training rows and the terms that are fitted."""

    frame: DataFrame  # y, a (the row's weight), x (numeric terms, scaled), level (0: baseline)
    numeric: int  # with the intercept
    levels: int  # with the baseline
    used: np.ndarray | None = None

    @property
    def terms(self) -> int:
        return self.numeric + self.levels - 1

    def sums(self, fits: int, per_row: Callable) -> list[np.ndarray]:
        """For every fit the array that ``per_row(y, a, x, level, fit)`` gives for a batch, added up over all rows."""

        def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = None
            for rows in frames:
                if len(rows):
                    y, a, level = (rows[c].to_numpy() for c in ("y", "a", "level"))
                    x = np.column_stack([np.ones(len(rows)), np.stack(rows["x"].to_numpy())]) if len(rows["x"].iloc[0]) else np.ones((len(rows), 1))
                    part = np.stack([per_row(y, a, x, level, k) for k in range(fits)])
                    total = part if total is None else total + part
            if total is not None:
                yield pd.DataFrame({"fit": range(fits), "sums": [row.astype("<f8").tobytes() for row in total]})

        def add(rows: pd.DataFrame) -> pd.DataFrame:
            total = np.sum([np.frombuffer(s, dtype="<f8") for s in rows["sums"]], axis=0)
            return pd.DataFrame({"fit": [rows["fit"].iloc[0]], "sums": [total.tobytes()]})

        schema = "fit int, sums binary"
        found = self.frame.mapInPandas(batches, schema).groupBy("fit").applyInPandas(add, schema).collect()
        return [np.frombuffer(r.sums, dtype="<f8") for r in sorted(found, key=lambda r: r.fit)]

    def matrix(self, sums: np.ndarray) -> np.ndarray:
        """The terms' cross products from ``_products``."""
        q, inner = self.numeric, self.numeric**2
        out = np.zeros((self.terms, self.terms))
        by_level = sums[inner:].reshape(q, self.levels)[:, 1:]
        out[:q, :q] = sums[:inner].reshape(q, q)
        out[:q, q:], out[q:, :q] = by_level, by_level.T
        out[np.arange(q, self.terms), np.arange(q, self.terms)] = by_level[0]
        return out


def _by_level(values: np.ndarray, level: np.ndarray, levels: int) -> np.ndarray:
    return np.bincount(level, weights=values, minlength=levels)


def _products(w: np.ndarray, x: np.ndarray, level: np.ndarray, levels: int) -> np.ndarray:
    """Weighted cross products of the numeric terms, and of each with every level."""
    return np.concatenate([(x.T @ (w[:, None] * x)).ravel(), *(_by_level(w * column, level, levels) for column in x.T)])


def _log_odds(beta: np.ndarray, x: np.ndarray, level: np.ndarray) -> np.ndarray:
    return x @ beta[: x.shape[1]] + np.append(0.0, beta[x.shape[1] :])[level]


def _likelihoods(rows: _Rows, betas: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Penalised log-likelihood and information at each of ``betas``."""
    levels = rows.levels

    def per_row(y, a, x, level, k):
        eta = _log_odds(betas[k], x, level)
        p = 1 / (1 + np.exp(-eta))
        loss = np.logaddexp(0, np.where(y == 1, -eta, eta))
        return np.append(_products(a * p * (1 - p), x, level, levels), -(a * loss).sum())

    values, information = [], []
    for sums in rows.sums(len(betas), per_row):
        info = rows.matrix(sums[:-1])[np.ix_(rows.used, rows.used)]
        sign, logdet = np.linalg.slogdet(info)
        values.append(sums[-1] + logdet / 2 if sign > 0 else -math.inf)
        information.append(info)
    return np.array(values), information


def _steps(rows: _Rows, betas: np.ndarray, information: list[np.ndarray], held: list[int | None]) -> np.ndarray:
    """Newton steps of the penalised fits; the term named in ``held`` stays where it is."""
    levels, used, q = rows.levels, rows.used, rows.numeric
    inverse = np.zeros((len(betas), rows.terms, rows.terms))
    for k, info in enumerate(information):
        inverse[k][np.ix_(used, used)] = np.linalg.inv(info)

    def per_row(y, a, x, level, k):
        p = 1 / (1 + np.exp(-_log_odds(betas[k], x, level)))
        v = inverse[k]
        with_level = np.column_stack([np.zeros(q), v[:q, q:]])
        own = np.append(0.0, np.diag(v)[q:])
        leverage = a * p * (1 - p) * (((x @ v[:q, :q]) * x).sum(1) + 2 * (x * with_level.T[level]).sum(1) + own[level])
        pull = a * (y - p) + leverage * (0.5 - p)
        return np.concatenate([_products((a + leverage) * p * (1 - p), x, level, levels), x.T @ pull, _by_level(pull, level, levels)[1:]])

    found = np.zeros_like(betas)
    for k, sums in enumerate(rows.sums(len(betas), per_row)):
        free = np.array([i for i in used if i != held[k]], dtype=int)
        if len(free):
            found[k][free] = np.linalg.solve(rows.matrix(sums[: -rows.terms])[np.ix_(free, free)], sums[-rows.terms :][free])
    return found


def _maximise(rows: _Rows, held: list[int | None]) -> tuple[np.ndarray, np.ndarray, int, bool]:
    """Coefficients and penalised log-likelihoods of one fit for each entry of ``held``, with the steps taken and whether all converged."""
    betas = np.zeros((len(held), rows.terms))
    values, information = _likelihoods(rows, betas)
    active = np.arange(len(held))
    for step in range(1, MAX_STEPS + 1):
        moves = _steps(rows, betas[active], [information[k] for k in active], [held[k] for k in active])
        waiting, share = np.arange(len(active)), 1.0
        while len(waiting) and share > 1e-6:
            tried = betas[active[waiting]] + share * moves[waiting]
            value, info = _likelihoods(rows, tried)
            better = value >= values[active[waiting]] - 1e-10 * np.abs(values[active[waiting]])
            for i in np.flatnonzero(better):
                k = active[waiting[i]]
                betas[k], values[k], information[k] = tried[i], value[i], info[i]
            waiting, share = waiting[~better], share / 2
        active = active[np.abs(moves).max(axis=1) > TOLERANCE * (1 + np.abs(betas[active]).max(axis=1))]
        if not len(active):
            return betas, values, step, True
    return betas, values, MAX_STEPS, False


def _prepared(df: DataFrame, label: str, numeric: list[str], scales: list[float], weights: dict, levels: list[str], categorical: str) -> DataFrame:
    place = F.array_position(F.array(*(F.lit(v) for v in levels)), F.col(categorical)) - 1
    return df.select(
        F.col(label).cast("double").alias("y"),
        F.when(F.col(label) == 1, weights[1]).otherwise(weights[0]).alias("a"),
        F.array(*(F.col(c).cast("double") / s for c, s in zip(numeric, scales))).cast("array<double>").alias("x"),
        place.cast("int").alias("level"),
    )


def _independent_terms(rows: _Rows) -> np.ndarray:
    """The intercept and every term that is no linear combination of those before it."""
    levels = rows.levels
    first = rows.sums(1, lambda y, a, x, level, k: np.append(x.sum(0), _by_level(np.ones(len(y)), level, levels)))[0]
    n, means = first[0], first[1 : rows.numeric] / first[0]

    def centred(y, a, x, level, k):
        return _products(np.ones(len(y)), np.column_stack([x[:, 0], x[:, 1:] - means]), level, levels)

    products = rows.matrix(rows.sums(1, centred)[0])[1:, 1:]
    q = rows.numeric - 1
    shares = first[rows.numeric + 1 :] / n
    products[q:, q:] -= n * np.outer(shares, shares)
    spread = np.sqrt(np.maximum(np.diag(products), 0))
    with np.errstate(divide="ignore", invalid="ignore"):
        kept = _independent(products / np.outer(spread, spread))
    return np.array([0, *(k + 1 for k in kept)])


def fit_bias_reduced(df: DataFrame, label: str = LABEL, numeric: list[str] | None = None, categorical: str = CATEGORICAL) -> LogisticFit:
    """Fit ``label ~ 1 + numeric + dummies(categorical)`` with balanced classes.

    The result is that of ``model.fit_logistic`` without standard errors. Constant
    terms and linear combinations of the terms before them are dropped and listed
    in ``dropped``. Raises ``ValueError`` for one class only, for no more rows than
    terms and for over ``MAX_LEVELS`` levels.
    """
    numeric = list(NUMERIC_COVARIATES if numeric is None else numeric)
    df = df.select(label, *numeric, categorical)
    counts = class_counts(df, label)
    weights, n_rows = balancing_weights(counts), sum(counts.values())
    level_rows = df.groupBy(categorical).agg(F.count(F.lit(1)).alias("n")).limit(MAX_LEVELS + 1).collect()
    if len(level_rows) > MAX_LEVELS:
        raise ValueError(f"{categorical} has more than {MAX_LEVELS} levels")
    level_counts = {r[categorical]: r.n for r in level_rows}
    baseline = choose_baseline(level_counts)
    levels = [baseline, *sorted(set(level_counts) - {baseline}, key=lambda v: (-level_counts[v], v))]
    # In units of their own size, so that no covariate's unit matters.
    sizes = df.agg(*(F.max(F.abs(c)).cast("double").alias(c) for c in numeric)).first() if numeric else {}
    scales = [sizes[c] or 1.0 for c in numeric]

    frame = _prepared(df, label, numeric, scales, weights, levels, categorical).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = _Rows(frame, 1 + len(numeric), len(levels))
        rows.used = _independent_terms(rows)
        if n_rows <= len(rows.used):
            raise ValueError(f"{n_rows} rows cannot fit {len(rows.used)} terms")
        betas, values, steps, converged = _maximise(rows, [None, *rows.used.tolist()])
    finally:
        frame.unpersist()

    names = [(None, None), *((c, None) for c in numeric), *((categorical, v) for v in levels[1:])]
    units = [1.0, *scales, *(1.0 for _ in levels[1:])]
    found = []
    for at, k in enumerate(rows.used, start=1):
        ratio = max(0.0, 2 * (values[0] - values[at]))
        found.append((*names[k], float(betas[0][k] / units[k]), None, math.erfc(math.sqrt(ratio / 2))))
    if len(levels) > 1:
        found.append((categorical, baseline, 0.0, None, None))
    dropped = [name if v is None else f"{name}={v}" for k, (name, v) in enumerate(names) if k not in set(rows.used.tolist())]
    if len(levels) == 1:
        dropped.append(categorical)
    if dropped:
        log.warning("constant or collinear terms dropped from the fit: %s", ", ".join(dropped))
    if not converged:
        log.warning("bias-reduced fit stopped after %d steps without converging", steps)
    return LogisticFit(
        rows=found,
        numeric=[c for c in numeric if c not in dropped],
        categorical=categorical if len(levels) > 1 else None,
        levels=levels if len(levels) > 1 else [],
        baseline=baseline if len(levels) > 1 else None,
        level_counts=level_counts if len(levels) > 1 else {},
        dropped=dropped,
        iterations=steps,
        converged=converged,
        n_rows=n_rows,
    )
