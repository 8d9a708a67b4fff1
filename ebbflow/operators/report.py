"""Risk-factor report: coefficients as odds ratios with significance labels.

``exp(weight)`` of this one-row-per-device model is an odds ratio; the
percentage column is the change in churn *odds* per unit of the covariate.
Rounding is half away from zero. Significance is tested on the unrounded
p-value, so 0.04999 is significant although it is shown as 0.05.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Display labels of the dashboard: baseline/intercept rows (no p-value),
# significant rows and the rest, in that order.
SIGNIFICANCE_LABELS = (
    "Reference Category / Intercept Baseline 📌",
    "Statistically Significant ✅",
    "Not Significant ❌",
)


def risk_factors(
    coefficients: DataFrame,
    alpha: float = 0.05,
    labels: tuple[str, str, str] = SIGNIFICANCE_LABELS,
) -> DataFrame:
    """One row per non-intercept coefficient."""
    baseline, significant, not_significant = labels
    w = F.col("weight")
    p = F.col("p_value")
    return coefficients.where(F.col("processed_input").isNotNull()).select(
        F.col("processed_input").alias("feature_name"),
        F.coalesce(F.col("category"), F.lit("Numeric")).alias("feature_category"),
        w.alias("raw_log_odds"),
        F.round(F.exp(w), 4).alias("odds_ratio"),
        F.round((F.exp(w) - 1) * 100, 2).alias("percentage_impact_on_churn"),
        F.round(p, 4).alias("p_value"),
        F.when(p.isNull(), F.lit(baseline))
        .when(p < alpha, F.lit(significant))
        .otherwise(F.lit(not_significant))
        .alias("significance_status"),
    )


def coefficient_drift(stored: DataFrame, refit: DataFrame) -> DataFrame:
    """Change of every coefficient between two coefficient tables, with a
    two-sided z-test on the difference: z = (refit - stored) /
    sqrt(se_stored^2 + se_refit^2). Coefficients are matched on
    (processed_input, category), NULL equal to NULL; a coefficient present in
    only one table, or without standard errors, gets NULL z and p.

    """
    keys = ["processed_input", "category"]
    old = stored.select(*keys, F.col("weight").alias("stored_weight"), F.col("standard_error").alias("stored_error")).distinct().alias("a")
    new = refit.select(*keys, F.col("weight").alias("refit_weight"), F.col("standard_error").alias("refit_error")).alias("b")
    same = F.col("a.processed_input").eqNullSafe(F.col("b.processed_input")) & F.col("a.category").eqNullSafe(F.col("b.category"))
    spread = F.sqrt(F.pow("stored_error", F.lit(2)) + F.pow("refit_error", F.lit(2)))
    difference = F.col("refit_weight") - F.col("stored_weight")

    @F.pandas_udf("double")
    def two_sided(z: pd.Series) -> pd.Series:
        return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2.0)), na_action="ignore")

    return (
        old.join(new, same, "full")
        .select(*(F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in keys), "stored_weight", "refit_weight", difference.alias("difference"), F.when(spread > 0, difference / spread).alias("z_score"))
        .withColumn("p_value", two_sided("z_score"))
    )
