"""Approximate reports within their promised error; holdout metrics by brute force."""

import math

import numpy as np
import pytest

from ebbflow.plans import catalog
from tests.compare import duckdb_over
from ebbflow.plans.result_sql import ALL_SHARD_SESSIONS_SQL, DAILY_ACTIVE_USERS_SQL, DISTINCT_FLAT


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_daily_active_users_within_five_percent(spark, data_dir):
    got = {r.event_day: r for r in catalog.JOBS["approx_daily_active_users"](spark, data_dir).collect()}
    exact = {r[0]: r for r in duckdb_over(data_dir).sql(DAILY_ACTIVE_USERS_SQL).fetchall()}
    assert set(got) == set(exact)
    for day, (d, devices, _, events) in exact.items():
        assert abs(got[day].approx_devices - devices) <= 0.05 * devices
        assert got[day].events == events


def _rank_ok(values, answer, q, tol):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = sum(1 for v in values if v < answer) + 1
    hi = sum(1 for v in values if v <= answer)
    return answer in values and lo - tol <= target <= hi + tol


def test_approx_session_duration_quantiles(spark, data_dir):
    row = catalog.JOBS["approx_session_duration_quantiles"](spark, data_dir).first()
    durations = [r[-1] for r in duckdb_over(data_dir).sql(ALL_SHARD_SESSIONS_SQL).fetchall()]
    assert row.sessions == len(durations)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert _rank_ok(durations, v, q, 0.01 * len(durations))


def test_approx_deposit_quantiles(spark, data_dir):
    sql = f"""WITH {DISTINCT_FLAT}
    SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS d, deposit_amount_usd FROM flat
    WHERE fintech_event_name = 'deposit_money' AND deposit_amount_usd IS NOT NULL"""
    by_day = {}
    for d, amount in duckdb_over(data_dir).sql(sql).fetchall():
        by_day.setdefault(d, []).append(amount)
    got = catalog.JOBS["approx_deposit_quantiles"](spark, data_dir).collect()
    assert {r.event_day for r in got} == set(by_day)
    for r in got:
        vals = by_day[r.event_day]
        assert r.n_deposits == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q, 0.01 * len(vals))


def test_approx_top_landing_pages(spark, data_dir):
    sessions = duckdb_over(data_dir).sql(ALL_SHARD_SESSIONS_SQL).df()
    n = len(sessions)
    counts = sessions.landing_page.dropna().value_counts()
    got = {r.landing_page: r.approx_sessions for r in catalog.JOBS["approx_top_landing_pages"](spark, data_dir).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    for page, c in got.items():
        assert counts[page] >= 0.009 * n
        assert abs(c - counts[page]) <= 0.001 * n


def test_lift_is_null_when_nobody_churned(spark):
    from ebbflow.operators.churn_analysis import churn_by_recency

    store = spark.createDataFrame([(1, 0), (2, 0)], "days_since_last_visit long, churned long")
    assert [r.lift for r in churn_by_recency(store).collect()] == [None, None]


def test_churn_reports_on_an_empty_store(spark):
    from ebbflow.operators.churn_analysis import churn_by_bucket, churn_by_recency
    from ebbflow.schemas import FEATURE_STORE

    empty = spark.createDataFrame([], FEATURE_STORE)
    assert churn_by_recency(empty).count() == 0
    assert churn_by_bucket(empty).count() == 0
