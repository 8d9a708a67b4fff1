"""Results do not depend on the session time zone: days are UTC days and
timestamps are the same instants."""

import pytest

from ebbflow.plans.catalog import JOBS

CASES = [
    "daily_active_users",
    "events_per_hour",
    "login_frequency",
    "cohort_retention",
    "daily_session_metrics",
    "deposit_velocity",
    "account_devices",
]


@pytest.mark.parametrize("name", CASES)
def test_same_result_in_another_session_time_zone(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    utc_rows = JOBS[name](spark, data_dir).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        la_rows = JOBS[name](spark, data_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # collect() renders timestamps in the Python process's zone in both runs,
    # so equal instants compare equal; dates must be the same UTC days.
    assert sorted(map(tuple, utc_rows), key=repr) == sorted(map(tuple, la_rows), key=repr)
