"""Laws each job promises about its own output."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ebbflow import schemas
from ebbflow.plans import inputs
from ebbflow.plans.catalog import JOBS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_velocity_amounts_sum_to_totals(spark, data_dir):
    v = JOBS["deposit_velocity"](spark, data_dir).groupBy("user_pseudo_id").agg(F.sum("amount").alias("a"))
    t = JOBS["user_deposit_totals"](spark, data_dir).select("user_pseudo_id", F.col("deposit_amount").alias("a"))
    assert _sorted(v) == _sorted(t)


def test_retention_is_one_on_day_zero(spark, data_dir):
    rows = JOBS["cohort_retention"](spark, data_dir).where("day_offset = 0").collect()
    assert rows and all(r.retention == 1.0 for r in rows)


@pytest.mark.parametrize("name", ["hazard_curve", "hazard_curve_by_country"])
def test_life_tables_never_rise(spark, data_dir, name):
    pdf = JOBS[name](spark, data_dir).toPandas()
    groups = pdf.groupby("primary_country") if "primary_country" in pdf else [(None, pdf)]
    for _, g in groups:
        g = g.sort_values("period")
        assert list(g.period) == list(range(1, len(g) + 1))
        assert (g.at_risk.diff().dropna() <= 0).all()
        assert (g.survival.diff().dropna() <= 1e-12).all()
        assert g.survival.between(0, 1).all()


def test_person_periods_shape(spark, data_dir):
    pp = JOBS["person_periods"](spark, data_dir)
    store = inputs.feature_store(spark, data_dir)
    per = pp.groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("t"), F.max("period").alias("last"), F.sum("event").alias("e"),
        F.max(F.when(F.col("event") == 1, F.col("period"))).alias("event_period"),
    )
    assert per.count() == store.count()
    assert per.where("t != last").count() == 0
    assert per.where("event_period IS NOT NULL AND event_period != last").count() == 0
    assert pp.agg(F.sum("event")).first()[0] == store.where("churned = 1").count()


def test_change_summary_adds_up(spark, data_dir):
    r = JOBS["store_change_summary"](spark, data_dir).first()
    assert r.inserted + r.updated + r.unchanged == r.total_after


def test_repeated_deliveries_change_only_event_counts(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.schema(schemas.RAW_EVENTS).parquet(f"{data_dir}/raw_events.parquet")
    raw.unionByName(raw.limit(500)).write.parquet(f"{out}/raw_events.parquet")
    for name, cols in [("approx_daily_active_users", ["event_day", "approx_devices"]),
                       ("daily_active_users", ["event_day", "active_devices", "signed_in_accounts"])]:
        a = JOBS[name](spark, data_dir).select(*cols)
        b = JOBS[name](spark, out).select(*cols)
        assert _sorted(a) == _sorted(b)
