"""Every runnable job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ebbflow.plans import backtest, dormancy, growth, jobs, nightly, pipelines
from ebbflow.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # flattening and raw-data quality
    "flatten_events": jobs.flatten_events,
    "validate_raw_events": jobs.validate_raw_events,
    "dedupe_raw_events": jobs.dedupe_raw_events,
    "shard_profile": jobs.shard_profile,
    "param_slot_profile": jobs.param_slot_profile,
    # sessions
    "sessionize_events": jobs.sessionize_events,
    "daily_session_metrics": jobs.daily_session_metrics,
    "session_metrics_by_source": jobs.session_metrics_by_source,
    "landing_page_bounce_rates": jobs.landing_page_bounce_rates,
    "approx_session_duration_quantiles": jobs.approx_session_duration_quantiles,
    "approx_top_landing_pages": jobs.approx_top_landing_pages,
    "dormancy_gaps": jobs.dormancy_gaps,
    "session_depth_trend": jobs.session_depth_trend,
    # features and the store
    "time_bounds": jobs.time_bounds,
    "changed_users": jobs.changed_users,
    "primary_country": jobs.primary_country,
    "full_feature_snapshot": jobs.full_feature_snapshot,
    "full_feature_snapshot_6h": jobs.full_feature_snapshot_6h,
    "user_features_incremental": jobs.user_features_incremental,
    "features_as_of": jobs.features_as_of,
    "refresh_feature_store": jobs.refresh_feature_store,
    "store_change_summary": jobs.store_change_summary,
    "replay_daily_refreshes": pipelines.replay_daily_refreshes,
    "validate_feature_store": jobs.validate_feature_store,
    "feature_store_profile": jobs.feature_store_profile,
    # training, models, reports and scores
    "split_assignment": jobs.split_assignment,
    "training_matrix": jobs.training_matrix,
    "class_weights": jobs.class_weights,
    "country_levels": jobs.country_levels,
    "train_churn_model": jobs.train_churn_model,
    "bias_reduced_churn_model": jobs.bias_reduced_churn_model,
    "train_unweighted_churn_model": jobs.train_unweighted_churn_model,
    "model_roundtrip": jobs.model_roundtrip,
    "coefficient_drift": jobs.coefficient_drift,
    "risk_factors_report": jobs.risk_factors_report,
    "end_to_end_churn_report": pipelines.end_to_end_churn_report,
    "score_users": jobs.score_users,
    "evaluate_holdout": jobs.evaluate_holdout,
    "holdout_calibration": jobs.holdout_calibration,
    "top_at_risk_depositors": jobs.top_at_risk_depositors,
    "churn_risk_tiers": jobs.churn_risk_tiers,
    "deposit_retention_by_tier": jobs.deposit_retention_by_tier,
    # churn analysis and survival
    "churn_by_country": jobs.churn_by_country,
    "churn_by_recency": jobs.churn_by_recency,
    "churn_by_bucket": jobs.churn_by_bucket,
    "person_periods": jobs.person_periods,
    "hazard_curve": jobs.hazard_curve,
    "hazard_curve_by_country": jobs.hazard_curve_by_country,
    "person_period_covariates": jobs.person_period_covariates,
    "fit_hazard_model": jobs.fit_hazard_model,
    "dormancy_forecast": jobs.dormancy_forecast,
    "dormancy_forecast_check": jobs.dormancy_forecast_check,
    "backtest_retraining": backtest.backtest_retraining,
    "nightly_risk_update": nightly.nightly_risk_update,
    "nightly_dormancy_alerts": dormancy.nightly_dormancy_alerts,
    # deposits
    "deposit_velocity": jobs.deposit_velocity,
    "deposit_trend_by_user": jobs.deposit_trend_by_user,
    "user_deposit_totals": jobs.user_deposit_totals,
    "net_deposits_by_country_day": jobs.net_deposits_by_country_day,
    "deposits_by_first_touch": jobs.deposits_by_first_touch,
    "deposit_funnel": jobs.deposit_funnel,
    "kyc_dropoff_users": jobs.kyc_dropoff_users,
    "approx_deposit_quantiles": jobs.approx_deposit_quantiles,
    "daily_deposits": jobs.daily_deposits,
    "deposit_velocity_by_cohort": jobs.deposit_velocity_by_cohort,
    "deposit_decline_thresholds": jobs.deposit_decline_thresholds,
    "customer_growth_accounting": growth.customer_growth_accounting,
    "deposit_attribution": growth.deposit_attribution,
    "deposit_lifetime_value": growth.deposit_lifetime_value,
    # activity
    "link_customers": jobs.link_customers,
    "login_frequency": jobs.login_frequency,
    "login_dormancy_signal": jobs.login_dormancy_signal,
    "account_devices": jobs.account_devices,
    "daily_active_users": jobs.daily_active_users,
    "approx_daily_active_users": jobs.approx_daily_active_users,
    "events_per_hour": jobs.events_per_hour,
    "engagement_by_country": jobs.engagement_by_country,
    "top_devices_by_events": jobs.top_devices_by_events,
    "sessions_per_user_histogram": jobs.sessions_per_user_histogram,
    "cohort_retention": jobs.cohort_retention,
    "user_activity": jobs.user_activity,
    # streams
    "stream_flatten_events": streams.run_stream_flatten,
    "stream_dedupe_events": streams.run_stream_dedupe,
    "stream_sessionize": streams.run_stream_sessionize,
    "stream_user_activity": streams.run_stream_user_activity,
    "stream_daily_deposits": streams.run_stream_daily_deposits,
    "stream_feature_refresh": streams.run_stream_feature_refresh,
}
