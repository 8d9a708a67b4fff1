"""A device sending a third of all rows gets exact results (made-up export)."""

import random
import tempfile

import pytest

from ebbflow.plans.catalog import JOBS
from ebbflow.plans.result_sql import result_sql
from tests.compare import assert_same_rows
from tests.rows import micros, raw_frame, raw_row

NAMES = ["page_view", "view_item", "add_to_cart", "purchase", "login", "begin_checkout"]


def _skewed_rows(seed: int = 3):
    rng = random.Random(seed)
    rows = []

    def event(user, day, sid):
        ts = micros(day, rng.randrange(24), rng.randrange(60), rng.randrange(60))
        name = rng.choice(NAMES)
        rows.append(
            raw_row(
                user, ts, name, sid, rng.choice(["/a", "/b", "/Deposit", None]),
                rng.choice([None, 10, 900, 4000]), rng.choice(["search", None]), "cpc",
                rng.choice(["US", "DE", "(not set)", None]),
                value_int=rng.choice([None, 25]) if name == "purchase" else None,
            )
        )

    for _ in range(1200):
        event("4000000000.1577836800", rng.randrange(1, 8), rng.randrange(400) or None)
    for u in range(240):
        for _ in range(10):
            event(f"{1000 + u}.{u}", rng.randrange(1, 8), rng.randrange(1, 4))
    rows += rows[:30]  # repeated deliveries
    return rows


@pytest.fixture(scope="module")
def skewed_export(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw_frame(spark, _skewed_rows()).repartition(7).write.parquet(f"{out}/raw_events.parquet")
    return out


@pytest.mark.parametrize(
    "name",
    ["sessionize_events", "full_feature_snapshot", "primary_country", "dormancy_gaps",
     "deposit_velocity", "cohort_retention", "top_devices_by_events", "daily_active_users",
     "session_depth_trend", "login_dormancy_signal"],
)
def test_hot_device_results_are_exact(spark, skewed_export, name):
    df = JOBS[name](spark, skewed_export)
    expected = duckdb_over_raw(skewed_export).sql(result_sql()[name])
    assert_same_rows(df.collect(), expected.fetchall(), df.columns)


def duckdb_over_raw(data_dir):
    import duckdb

    con = duckdb.connect()
    con.sql(f"CREATE VIEW raw_events AS SELECT * FROM read_parquet('{data_dir}/raw_events.parquet/*.parquet')")
    return con
