"""Walking forward through past days to judge the churn model as it would have done then."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow import schemas
from ebbflow.functions import DAY_MICROS
from ebbflow.operators.features import LABEL_WINDOW_MICROS, Bounds, user_features
from ebbflow.operators.model import train_churn_model
from ebbflow.operators.scoring import rank_auc, score_rows
from ebbflow.operators.training import holdout_rows, training_matrix
from ebbflow.plans import inputs
from ebbflow.sources.models import load_model, save_model
from ebbflow.sources.tables import store_step

CUTOFFS = tuple(dt.date(2021, 1, day) for day in range(1, 6))
RESULT = "cutoff timestamp, train_users bigint, test_users bigint, churned_users bigint, retrained_auc double, stored_auc double"


def _midnight(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * DAY_MICROS


def model_name(day: dt.date) -> str:
    """Name under which the coefficients fitted for a cutoff are kept."""
    return f"backtest/{day:%Y%m%d}"


def backtest_retraining(spark: SparkSession, data_dir: str, cutoffs: tuple[dt.date, ...] = CUTOFFS, root: str | None = None) -> DataFrame:
    """Would a churn model retrained each day have ranked devices better than the stored coefficients?

    For every cutoff (a midnight, UTC) a model is fitted on a snapshot taken one
    label window earlier, whose labels are all known by then. It is saved, and
    scores the holdout devices of the cutoff's own snapshot next to the stored
    coefficients. Events after a cutoff only decide that snapshot's labels. If
    the training rows can't be fitted, the retrained AUC is null and no model is
    saved.
    """
    store = store_step(spark, root)
    flat = store(inputs.all_flat_events(spark, data_dir).drop("event_date", "fintech_event_name", "traffic_source", "traffic_medium"))
    stored_weights = inputs.model_weights(spark, data_dir)
    snapshots: dict[int, DataFrame] = {}  # one cutoff's test devices are a later one's training rows

    def snapshot(cutoff: int) -> DataFrame:
        if cutoff not in snapshots:
            end = cutoff + LABEL_WINDOW_MICROS
            snapshots[cutoff] = store(user_features(flat, Bounds(end, cutoff, end)).select(*(f.name for f in schemas.FEATURE_STORE.fields)))
        return snapshots[cutoff]

    rows = []
    for day in cutoffs:
        cutoff = _midnight(day)
        train = training_matrix(snapshot(cutoff - LABEL_WINDOW_MICROS))
        test = store(holdout_rows(snapshot(cutoff)))
        try:
            fit = train_churn_model(train)
            save_model(spark, model_name(day), fit.coefficients(spark), fit.levels_frame(spark), fit.report(), root=root)
            retrained = rank_auc(score_rows(test, load_model(spark, model_name(day), root=root)[0]), "log_odds")
        except ValueError:  # one class only, or too few rows
            retrained = None
        counts = test.agg(F.count("*").alias("n"), F.count_if(F.col("is_churned") == 1).alias("churned")).first()
        rows.append((cutoff, train.count(), counts.n, counts.churned, retrained, rank_auc(score_rows(test, stored_weights), "log_odds")))
    found = spark.createDataFrame(rows, RESULT.replace("cutoff timestamp", "cutoff bigint"))
    return found.withColumn("cutoff", F.timestamp_micros("cutoff"))
