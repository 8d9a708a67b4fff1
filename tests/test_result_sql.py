"""Every job with a fully determined result equals its DuckDB statement."""

import pytest

from ebbflow.plans.catalog import JOBS
from ebbflow.plans.result_sql import result_sql
from tests.compare import assert_same_rows, duckdb_over

CASES = sorted(result_sql())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_result_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    df = JOBS[name](spark, data_dir)
    rows = df.collect()
    con = duckdb_over(data_dir)
    expected = con.sql(result_sql()[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected.columns]
    assert_same_rows(rows, expected.fetchall(), df.columns)
