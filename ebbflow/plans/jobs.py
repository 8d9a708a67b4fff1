"""One runnable job per report or table, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the export tables (``raw_events``,
``feature_store``, ``model_weights``). Jobs that publish a table write it as
a new snapshot under the warehouse folder (``spark.checkpoint.dir`` by
default, see ``ebbflow.sources.tables``) and return the stored result; the
others return a lazy DataFrame for the caller to show, write or collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbflow import schemas
from ebbflow.operators import (
    activity,
    churn_analysis,
    customers,
    deposits,
    features,
    forecast,
    report,
    risk_periods,
    scoring,
    session_metrics,
    store as store_ops,
    survival,
    thresholds,
    training,
)
from ebbflow.operators.bias_reduced import fit_bias_reduced
from ebbflow.operators.flatten import (
    dedupe_raw_events as dedupe_op,
    validate_raw_events as validate_op,
)
from ebbflow.operators.model import train_churn_model as fit_churn
from ebbflow.operators.sessions import sessionize
from ebbflow.plans import inputs, staging
from ebbflow.sources.models import load_model, save_model
from ebbflow.sources.tables import SnapshotTable, publish_view, store_step, warehouse_root

RISK_VIEW = "v_retention_risk_factors"
BIAS_REDUCED_VIEW = "v_bias_reduced_risk_factors"
SIX_HOURS = 6 * 3_600_000_000
#: 28 December 2020, midnight UTC.
FORECAST_CHECKED_AT = 1_609_113_600_000_000


def _table(spark: SparkSession, name: str, root: str | None = None) -> SnapshotTable:
    return SnapshotTable(spark, warehouse_root(spark, root), name)


def _write_and_read(spark: SparkSession, df: DataFrame, name: str, partition_by=None, root=None) -> DataFrame:
    path = _table(spark, name, root).write(df, partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(path)


# ------------------------------------------------------------------ flattening
def flatten_events(
    spark: SparkSession,
    data_dir: str,
    start: str = inputs.DEFAULT_START,
    end: str = inputs.DEFAULT_END,
    root: str | None = None,
) -> DataFrame:
    """Flatten a shard range, quarantine unreadable rows, publish the flat table
    partitioned by ``event_date_parsed`` -- all from one scan of the export."""
    raw = inputs.raw_events(spark, data_dir, start, end)
    path = staging.publish_flat_events(spark, raw, warehouse_root(spark, root))
    return staging.read_flat_events(spark, path)


def validate_raw_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every unreadable raw row of every shard, written to quarantine with all columns."""
    rejected = validate_op(inputs.raw_events(spark, data_dir))
    stored = _write_and_read(spark, rejected, "quarantine/all_raw_events", root=root)
    return stored.select("event_date", "event_timestamp", "event_name", "user_pseudo_id", "reason")


def dedupe_raw_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Distinct raw rows with their delivery counts, written as a table."""
    return _write_and_read(spark, dedupe_op(inputs.raw_events(spark, data_dir)), "raw_events_deduped", root=root)


def shard_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, date validity, late rows and device-less rows per daily shard string."""
    return activity.shard_profile(inputs.raw_events(spark, data_dir))


def param_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which parameter keys occur and in which value slot, to catch values slot-exact reads lose."""
    return activity.param_slot_profile(inputs.raw_events(spark, data_dir))


# -------------------------------------------------------------------- sessions
def sessionize_events(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    use_stored_flat: bool = False,
    start: str = inputs.DEFAULT_START,
    end: str = inputs.DEFAULT_END,
) -> DataFrame:
    """Sessions of a shard range, published as the session table.

    With ``use_stored_flat`` the sessions are built from the flat-events table
    last published by ``flatten_events`` (when there is one) instead of
    flattening the export again.
    """
    stored = _table(spark, staging.FLAT_TABLE, root).current_path() if use_stored_flat else None
    flat = staging.read_flat_events(spark, stored) if stored else inputs.flat_events(spark, data_dir, start, end)
    return _write_and_read(spark, sessionize(flat), "sessions", root=root)


def _all_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessionize(inputs.all_flat_events(spark, data_dir))


def daily_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, bounce rate, deposit sessions and mean duration per UTC day of session start."""
    return session_metrics.daily_session_metrics(_all_sessions(spark, data_dir))


def session_metrics_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounce, deposit and duration metrics of sessions per first-touch source and medium."""
    return session_metrics.session_metrics_by_source(_all_sessions(spark, data_dir))


def landing_page_bounce_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and bounce rate per exact landing-page URL."""
    return session_metrics.landing_page_bounce_rates(_all_sessions(spark, data_dir))


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile session duration."""
    return session_metrics.approx_session_duration_quantiles(_all_sessions(spark, data_dir))


def approx_top_landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing pages that start at least one percent of all sessions."""
    return session_metrics.approx_top_landing_pages(_all_sessions(spark, data_dir))


def dormancy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, longest and latest gap in hours between a device's consecutive session starts."""
    return session_metrics.dormancy_gaps(_all_sessions(spark, data_dir))


def session_depth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per session in each device's first and latest active week."""
    return session_metrics.session_depth_trend(_all_sessions(spark, data_dir))


def deposits_by_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit rate of sessions (repeats counted once) per first-touch source and medium."""
    return deposits.deposits_by_first_touch(sessionize(inputs.distinct_flat(spark, data_dir)))


# -------------------------------------------------------------------- features
def time_bounds(
    spark: SparkSession, data_dir: str, start: str = inputs.DEFAULT_START, end: str = inputs.DEFAULT_END
) -> DataFrame:
    """End of data, feature cutoff and incremental lookback of a feature run."""
    return features.time_bounds(inputs.flat_events(spark, data_dir, start, end))


def changed_users(
    spark: SparkSession, data_dir: str, start: str = inputs.DEFAULT_START, end: str = inputs.DEFAULT_END
) -> DataFrame:
    """Devices active after the lookback boundary, whose stored features a refresh recomputes."""
    flat, bounds = inputs.flat_events_and_bounds(spark, data_dir, start=start, end=end)
    return features.changed_users(flat, bounds)


def primary_country(
    spark: SparkSession, data_dir: str, start: str = inputs.DEFAULT_START, end: str = inputs.DEFAULT_END
) -> DataFrame:
    """Each device's most frequent country up to the feature cutoff (ties to the smallest name)."""
    flat, bounds = inputs.flat_events_and_bounds(spark, data_dir, start=start, end=end)
    return features.primary_country(flat, bounds.cutoff)


def full_feature_snapshot(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    start: str = inputs.DEFAULT_START,
    end: str = inputs.DEFAULT_END,
) -> DataFrame:
    """Features and labels of every device with history; written as a new
    feature-store snapshot."""
    flat, bounds = inputs.flat_events_and_bounds(spark, data_dir, start=start, end=end)
    snapshot = features.user_features(flat, bounds)
    return _write_and_read(spark, snapshot, "feature_store", root=root)


def full_feature_snapshot_6h(
    spark: SparkSession, data_dir: str, start: str = inputs.DEFAULT_START, end: str = inputs.DEFAULT_END
) -> DataFrame:
    """The full snapshot with a six-hour label window, for data whose devices rarely fall silent for two days."""
    flat, bounds = inputs.flat_events_and_bounds(spark, data_dir, label_window=SIX_HOURS, start=start, end=end)
    return features.user_features(flat, bounds)


def user_features_incremental(
    spark: SparkSession, data_dir: str, start: str = inputs.DEFAULT_START, end: str = inputs.DEFAULT_END
) -> DataFrame:
    """Features recomputed only for devices active in the last 24 hours of the data."""
    flat, bounds = inputs.flat_events_and_bounds(spark, data_dir, start=start, end=end)
    return features.user_features(flat, bounds, incremental=True)


def features_as_of(spark: SparkSession, data_dir: str, as_of: int = 1_609_804_800_000_000) -> DataFrame:
    """The full snapshot as it would have been computed at ``as_of`` (later events hidden).

    Reads the default week, and every later shard up to the day of ``as_of``."""
    end = max(inputs.DEFAULT_END, inputs.shard_of(as_of))
    flat, bounds = inputs.flat_events_and_bounds(spark, data_dir, as_of=as_of, end=end)
    return features.user_features(flat, bounds)


# ----------------------------------------------------------------------- store
def _refreshed(spark: SparkSession, data_dir: str, before: DataFrame, start: str, end: str, root: str | None = None) -> DataFrame:
    """``before`` with the recomputed devices replaced. These are written first, as the upsert reads them twice."""
    flat, bounds = inputs.flat_events_and_bounds(spark, data_dir, start=start, end=end)
    delta = _write_and_read(spark, features.user_features(flat, bounds, incremental=True), "feature_store_delta", root=root)
    return store_ops.upsert(before, delta)


def refresh_feature_store(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    start: str = inputs.DEFAULT_START,
    end: str = inputs.DEFAULT_END,
    from_published: bool = False,
) -> DataFrame:
    """Upsert the incremental delta into the stored snapshot; the merged store
    is written as a new snapshot and becomes current only once complete.

    The stored snapshot is the export's. With ``from_published`` it is the last
    one that a job published (if there is one), so that daily runs build on each
    other.
    """
    published = _table(spark, "feature_store", root).current_path() if from_published else None
    before = spark.read.schema(schemas.FEATURE_STORE).parquet(published) if published else inputs.feature_store(spark, data_dir)
    return _write_and_read(spark, _refreshed(spark, data_dir, before, start, end, root), "feature_store", root=root)


def store_change_summary(
    spark: SparkSession, data_dir: str, start: str = inputs.DEFAULT_START, end: str = inputs.DEFAULT_END
) -> DataFrame:
    """How many devices a refresh inserts, changes or leaves as they were."""
    before = inputs.feature_store(spark, data_dir)
    return store_ops.store_change_summary(before, _refreshed(spark, data_dir, before, start, end))


def validate_feature_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stored rows breaking the store's invariants, written to a quarantine table."""
    failing = store_ops.validate_feature_store(inputs.feature_store(spark, data_dir))
    return _write_and_read(spark, failing, "quarantine/feature_store", root=root)


def feature_store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, range and mean of every numeric store column."""
    return store_ops.feature_store_profile(inputs.feature_store(spark, data_dir))


# -------------------------------------------------------------------- training
def split_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored device's fingerprint bucket and its training or holdout split."""
    return training.split_assignment(inputs.feature_store(spark, data_dir))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed training rows (label and covariates) of the training split."""
    return training.training_matrix(inputs.feature_store(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class row counts and balancing weights of the training rows (fails on one class)."""
    return training.class_weights(training.training_matrix(inputs.feature_store(spark, data_dir)))


def country_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country levels of the training rows with counts and the dummy-coding baseline."""
    return training.country_levels(training.training_matrix(inputs.feature_store(spark, data_dir)))


def _train_and_save(
    spark: SparkSession, store: DataFrame, name: str, balance: bool, root: str | None
) -> DataFrame:
    fit = fit_churn(training.training_matrix(store), balance=balance)
    save_model(spark, name, fit.coefficients(spark), fit.levels_frame(spark), fit.report(), root=root)
    coefficients, _, _ = load_model(spark, name, root=root)
    return coefficients


def train_churn_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Class-balanced logistic churn model on the training split, saved as
    ``churn_model``; returns its coefficient table."""
    return _train_and_save(spark, inputs.feature_store(spark, data_dir), "churn_model", True, root)


def train_unweighted_churn_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The churn model without class balancing, saved as ``churn_model_unweighted``."""
    return _train_and_save(spark, inputs.feature_store(spark, data_dir), "churn_model_unweighted", False, root)


def bias_reduced_churn_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The balanced churn model with finite weights for countries whose devices all churned or all stayed.

    Saved as ``bias_reduced_churn_model``; its risk factors are published as a view of their own."""
    fit = fit_bias_reduced(training.training_matrix(inputs.feature_store(spark, data_dir)))
    save_model(spark, "bias_reduced_churn_model", fit.coefficients(spark), fit.levels_frame(spark), fit.report(), root=root)
    coefficients, _, _ = load_model(spark, "bias_reduced_churn_model", root=root)
    publish_view(spark, report.risk_factors(coefficients), BIAS_REDUCED_VIEW, root=root)
    return coefficients.select("processed_input", "category", "weight", "p_value")


def model_roundtrip(spark: SparkSession, data_dir: str, name: str = "churn_model_roundtrip", root: str | None = None) -> DataFrame:
    """Save the stored coefficient table as a named model and load it back."""
    save_model(spark, name, inputs.model_weights(spark, data_dir), root=root)
    coefficients, _, _ = load_model(spark, name, root=root)
    return coefficients


def coefficient_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the balanced churn model on the stored snapshot and test each
    coefficient against the stored coefficient table."""
    fit = fit_churn(training.training_matrix(inputs.feature_store(spark, data_dir)))
    return report.coefficient_drift(inputs.model_weights(spark, data_dir), fit.coefficients(spark))


# ---------------------------------------------------------------------- report
def risk_factors_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Odds ratios, percentage effects and significance labels, published as a view."""
    factors = report.risk_factors(inputs.model_weights(spark, data_dir))
    return publish_view(spark, factors, RISK_VIEW, root=root)


# --------------------------------------------------------------------- scoring
def score_users(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Churn probability of every stored device under the stored coefficients, written as a table."""
    scores = scoring.score_users(inputs.feature_store(spark, data_dir), inputs.model_weights(spark, data_dir))
    return _write_and_read(spark, scores, "scores", root=root)


def _holdout_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = training.holdout_rows(inputs.feature_store(spark, data_dir))
    return scoring.score_rows(rows, inputs.model_weights(spark, data_dir))


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, log loss and AUC of the stored coefficients on the holdout devices."""
    return scoring.evaluate_scores(_holdout_scored(spark, data_dir))


def holdout_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed churn per probability band on the holdout devices."""
    return scoring.calibration_bands(_holdout_scored(spark, data_dir))


def top_at_risk_depositors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 devices with the most deposit value at risk (probability x deposits)."""
    scores = scoring.score_users(inputs.feature_store(spark, data_dir), inputs.model_weights(spark, data_dir))
    totals = deposits.user_deposit_totals(inputs.distinct_flat(spark, data_dir, with_any_slot=True))
    return scoring.top_at_risk(scores, totals)


def deposit_retention_by_tier(
    spark: SparkSession, data_dir: str, cutoff: int = 1_608_854_400_000_000, root: str | None = None
) -> DataFrame:
    """Deposits that each tier of churn risk, predicted at ``cutoff``, keeps in the weeks after.

    Devices are scored on their events up to ``cutoff`` (25 December 2020 by
    default) and written as a table, then followed week by week."""
    raw = inputs.raw_events(spark, data_dir)
    end = features.bounds_from_raw(raw).end
    bounds = features.Bounds(end, None if end is None else cutoff, None if end is None else cutoff)
    store = features.user_features(inputs.all_flat_events(spark, data_dir), bounds)
    scores = scoring.score_users(store, inputs.model_weights(spark, data_dir))
    scores = _write_and_read(spark, scores, "scores_at_cutoff", root=root)
    return deposits.deposit_retention_by_tier(scores, inputs.distinct_flat(spark, data_dir), cutoff, end)


def churn_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices, observed churn and deposit value at risk per predicted-risk tier."""
    store = inputs.feature_store(spark, data_dir)
    scores = scoring.score_users(store, inputs.model_weights(spark, data_dir))
    totals = deposits.user_deposit_totals(inputs.distinct_flat(spark, data_dir, with_any_slot=True))
    return scoring.churn_risk_tiers(scores, store, totals)


# -------------------------------------------------------------- churn analysis
def churn_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per primary country of the stored snapshot."""
    return churn_analysis.churn_by_country(inputs.feature_store(spark, data_dir))


def churn_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and lift per number of days since the last visit."""
    return churn_analysis.churn_by_recency(inputs.feature_store(spark, data_dir))


def churn_by_bucket(spark: SparkSession, data_dir: str, feature: str = "sessions_per_day") -> DataFrame:
    """Churn rate and lift per value range of one stored feature."""
    return churn_analysis.churn_by_bucket(inputs.feature_store(spark, data_dir), feature)


# -------------------------------------------------------------------- survival
def person_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored device and day at risk, marking the day it churned."""
    return survival.person_periods(inputs.feature_store(spark, data_dir))


def hazard_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Life table of dormancy: at risk, events, hazard and survival per day since first visit."""
    return survival.hazard_curve(inputs.feature_store(spark, data_dir))


def hazard_curve_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dormancy life table per primary country."""
    return survival.hazard_curve_by_country(inputs.feature_store(spark, data_dir))


def person_period_covariates(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Per device and day at risk, its behaviour before that day and whether it then went dormant."""
    flat, bounds = inputs.flat_events_and_bounds(spark, data_dir, start=start, end=end)
    return risk_periods.risk_periods(flat, bounds)


def fit_hazard_model(
    spark: SparkSession, data_dir: str, root: str | None = None, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Discrete-time hazard model on behaviour before each day, saved as ``hazard_model``; returns coefficients."""
    fit = risk_periods.fit_hazard_model(person_period_covariates(spark, data_dir, start, end))
    save_model(spark, "hazard_model", fit.coefficients(spark), info=fit.report(), root=root)
    coefficients, _, _ = load_model(spark, "hazard_model", root=root)
    return coefficients


def dormancy_forecast(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each active device's risk of going dormant in the coming week and the deposits to expect until then.

    Fits and saves the hazard model on all shards, then writes the forecast as a table."""
    coefficients = fit_hazard_model(spark, data_dir, root)
    flat, bounds = inputs.flat_events_and_bounds(spark, data_dir, start=None, end=None)
    totals = deposits.user_deposit_totals(inputs.distinct_flat(spark, data_dir, with_any_slot=True))
    found = forecast.dormancy_forecast(forecast.active_devices(flat, bounds), coefficients, totals)
    return _write_and_read(spark, found, "dormancy_forecast", root=root)


def dormancy_forecast_check(spark: SparkSession, data_dir: str, as_of: int = FORECAST_CHECKED_AT, root: str | None = None) -> DataFrame:
    """The dormancy forecast as made at the instant ``as_of``, held against what happened since.

    The model is fitted on the events up to then. The forecast is kept as the
    snapshot tagged with ``as_of``. Flat events and deposits are stored first, as
    every step reads them."""
    store = store_step(spark, root)
    everything = store(inputs.all_flat_events(spark, data_dir).select(*features.FEATURE_EVENT_COLUMNS))
    flat = features.hide_after(everything, as_of)
    bounds = features.collect_bounds(flat)
    coefficients = risk_periods.fit_hazard_model(risk_periods.risk_periods(flat, bounds)).coefficients(spark)
    paid = store(inputs.distinct_deposits(spark, data_dir))
    totals = deposits.user_deposit_totals(features.hide_after(paid, as_of))
    made = forecast.survival_forecast(forecast.active_devices(flat, bounds), coefficients, totals)
    kept = _table(spark, "dormancy_forecast_as_of", root).write(made, tag=str(as_of))
    return forecast.check_forecast(spark.read.schema(made.schema).parquet(kept), everything, paid, store)


# -------------------------------------------------------------------- deposits
def deposit_decline_thresholds(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """How far logins, sessions or engagement must drop before a device's deposits decline in the week after."""
    end = features.bounds_from_raw(inputs.raw_events(spark, data_dir)).end
    return thresholds.drop_thresholds(thresholds.signal_changes(inputs.distinct_flat(spark, data_dir), end), store_step(spark, root))


def deposit_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily deposits per device with gaps filled and the change from the day before."""
    return deposits.deposit_velocity(inputs.distinct_flat(spark, data_dir))


def deposit_trend_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposits of the last seven days against the seven before, per device."""
    return deposits.deposit_trend_by_user(inputs.distinct_flat(spark, data_dir))


def user_deposit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime deposits per device, from the integer slot and from either numeric slot."""
    return deposits.user_deposit_totals(inputs.distinct_flat(spark, data_dir, with_any_slot=True))


def net_deposits_by_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit count, amount and depositors per UTC day and country."""
    return deposits.net_deposits_by_country_day(inputs.distinct_flat(spark, data_dir))


def deposit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach of each onboarding stage and the share of its devices that later deposit."""
    return deposits.deposit_funnel(inputs.distinct_flat(spark, data_dir))


def kyc_dropoff_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that started verification and never deposited afterwards."""
    return deposits.kyc_dropoff_users(inputs.distinct_flat(spark, data_dir))


def approx_deposit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile deposit amount per day."""
    return deposits.approx_deposit_quantiles(inputs.distinct_flat(spark, data_dir))


def deposit_velocity_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding speed of each daily acquisition cohort, day by day."""
    return deposits.deposit_velocity_by_cohort(inputs.distinct_flat(spark, data_dir))


def daily_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit count and amount per UTC day (repeats counted once)."""
    return deposits.daily_deposits(inputs.distinct_flat(spark, data_dir))


def login_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins and login days per device and Monday-based week."""
    return activity.login_frequency(inputs.distinct_flat(spark, data_dir))


# -------------------------------------------------------------------- activity
def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices, signed-in accounts and events per UTC day."""
    return activity.daily_active_users(inputs.all_flat_events(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of active devices per UTC day."""
    return activity.approx_daily_active_users(inputs.all_flat_events(spark, data_dir))


def events_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event volume and devices per UTC hour and product event name."""
    return activity.events_per_hour(inputs.all_flat_events(spark, data_dir))


def engagement_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices, events and engagement time per country."""
    return activity.engagement_by_country(inputs.all_flat_events(spark, data_dir))


def link_customers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every device with the customer it belongs to, and whether the device and the customer have fallen silent."""
    return customers.link_customers(inputs.all_flat_events(spark, data_dir), store_step(spark, root))


def account_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and activity span per signed-in account."""
    return activity.account_devices(inputs.all_flat_events(spark, data_dir))


def top_devices_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 devices sending the most events, to spot test devices and bots."""
    return activity.top_devices_by_events(inputs.all_flat_events(spark, data_dir))


def sessions_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many devices have each number of sessions."""
    return activity.sessions_per_user_histogram(inputs.all_flat_events(spark, data_dir))


def login_dormancy_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop of each device's latest-week logins below its usual weekly rate."""
    return activity.login_dormancy_signal(inputs.distinct_flat(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, first and last activity and deposits per device."""
    return activity.user_activity(inputs.all_flat_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each daily acquisition cohort active on every later day."""
    return activity.cohort_retention(inputs.all_flat_events(spark, data_dir))
