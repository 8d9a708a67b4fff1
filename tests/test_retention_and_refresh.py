"""Deposits kept by risk tier, refreshes that build on each other, and lasting views, on rows made up for the tests."""

import tempfile

from ebbflow import schemas
from ebbflow.plans import jobs
from ebbflow.sources.tables import publish_view
from tests.rows import micros, raw_frame, raw_row

WEIGHTS = [(None, None, 0.0, None, None), ("total_events", None, 1.0, None, None)]


def export(spark, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw_frame(spark, rows).write.parquet(f"{folder}/raw_events.parquet")
    spark.createDataFrame(WEIGHTS, schemas.COEFFICIENTS).write.parquet(f"{folder}/model_weights.parquet")
    spark.createDataFrame([], schemas.FEATURE_STORE).write.parquet(f"{folder}/feature_store.parquet")
    return folder


def test_deposits_kept_by_tier(spark, warehouse):
    buy = lambda user, ts, value: raw_row(user, ts, "purchase", 1, "/a", value_int=value)
    cutoff = micros(8)
    rows = [
        buy("one", cutoff, 40),  # one event: probability 0.73
        buy("one", cutoff + 1, 10),
        buy("one", cutoff + 1, 10),  # delivered twice
        buy("one", micros(15), 5),
        buy("one", micros(15) + 1, 7),
        *(raw_row("many", micros(day), "page_view", 1, "/a") for day in (1, 2, 3)),  # 0.95
        buy("many", micros(16), 9),
        buy("late", micros(9), 99),  # unknown at the cutoff
        raw_row(None, micros(21, 12), "page_view"),  # the second week ends with this day
    ]
    found = jobs.deposit_retention_by_tier(spark, export(spark, rows), cutoff, root=warehouse)
    assert sorted(map(tuple, found.collect())) == [
        (7, 0, 1, 1, 1, 40, 1.0),
        (7, 1, 1, 1, 2, 15, 0.375),
        (7, 2, 1, 1, 1, 7, 0.175),
        (9, 0, 1, 0, 0, 0, None),
        (9, 1, 1, 0, 0, 0, None),
        (9, 2, 1, 1, 1, 9, None),
    ]


def test_refreshes_build_on_each_other(spark, warehouse):
    visits = lambda user, *days: [raw_row(user, micros(day, 12), "page_view", 1, "/a") for day in days]
    folder = export(spark, visits("a", 1, 3) + visits("b", 2, 6))
    refresh = lambda day, **kept: {r.user_pseudo_id for r in jobs.refresh_feature_store(spark, folder, warehouse, end=f"2021010{day}", **kept).collect()}
    assert refresh(3) == {"a"}
    assert refresh(6, from_published=True) == {"a", "b"}
    assert refresh(6) == {"b"}


def test_other_sessions_see_a_published_view(spark, warehouse):
    publish_view(spark, spark.range(3), "v_lasting", root=warehouse)
    assert spark.newSession().table("v_lasting").count() == 3
