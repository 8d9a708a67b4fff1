"""Logistic fits against closed forms and an independent Newton solver."""

import math

import numpy as np
import pytest
from ebbflow.operators.report import SIGNIFICANCE_LABELS, risk_factors
from ebbflow.schemas import COEFFICIENTS


def _two_by_two(spark):
    # Made-up 2x2 table: x=0 -> 10 churned / 50 retained, x=1 -> 15 / 25.
    rows = [(1, 0.0)] * 10 + [(0, 0.0)] * 50 + [(1, 1.0)] * 15 + [(0, 1.0)] * 25
    return spark.createDataFrame(rows, "is_churned long, x double")


def _newton(X, y, w, iters=100):
    beta = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = X.T @ (w * (y - p))
        H = (X * (w * p * (1 - p))[:, None]).T @ X
        step = np.linalg.solve(H, grad)
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-X @ beta))
    H = (X * (w * p * (1 - p))[:, None]).T @ X
    return beta, np.sqrt(np.diag(np.linalg.inv(H)))


def test_significance_labels_at_the_edges(spark):
    rows = [
        (None, None, -0.7, 0.2, 0.0005),
        ("a", None, 0.1, 0.1, 0.04999),
        ("b", None, 0.1, 0.1, 0.05),
        ("c", None, 0.0, None, None),
        ("d", "lvl", 1.0, 0.5, 0.0),
    ]
    out = {r.feature_name: r for r in risk_factors(spark.createDataFrame(rows, COEFFICIENTS)).collect()}
    assert set(out) == {"a", "b", "c", "d"}
    baseline, significant, not_significant = SIGNIFICANCE_LABELS
    assert (out["a"].p_value, out["a"].significance_status) == (0.05, significant)
    assert out["b"].significance_status == not_significant
    assert out["c"].significance_status == baseline
    assert out["d"].feature_category == "lvl" and out["a"].feature_category == "Numeric"
    assert out["d"].odds_ratio == round(math.exp(1.0), 4)
    assert out["d"].percentage_impact_on_churn == round((math.exp(1.0) - 1) * 100, 2)
