"""Hand-checked sessions and features of twelve made-up events."""

import datetime as dt

import pytest

from ebbflow.operators import features, store
from ebbflow.operators.flatten import flatten_events, validate_raw_events
from ebbflow.schemas import FEATURE_STORE
from tests.rows import golden_rows, micros, param, raw_frame, raw_row


def _in_range(raw):
    return raw.where((raw.event_date >= "20210101") & (raw.event_date <= "20210107"))


@pytest.fixture()
def flat(spark):
    return flatten_events(_in_range(raw_frame(spark, golden_rows())))


def test_flattening_keeps_eleven_rows_and_aliases(flat):
    rows = {(r.user_pseudo_id, r.event_timestamp): r for r in flat.collect()}
    assert len(rows) == 11
    purchase = rows[("u1", micros(3, 9))]
    assert purchase.fintech_event_name == "deposit_money"
    assert purchase.deposit_amount_usd == 50
    assert purchase.event_date_parsed == dt.date(2021, 1, 3)
    # A value held in the double slot is not read by the integer extraction.
    assert rows[("u2", micros(5, 12))].deposit_amount_usd is None
    assert rows[("u3", micros(4, 0))].traffic_source is None
    assert rows[("u3", micros(4, 0))].country is None


def test_bounds(flat):
    b = features.collect_bounds(flat)
    assert b.end == micros(7, 12)
    assert b.cutoff == micros(5, 12)
    assert b.lookback == micros(6, 12)


def test_full_refresh_features(flat):
    rows = {r.user_pseudo_id: r for r in features.features_as_of(flat).collect()}
    assert set(rows) == {"u1", "u2", "u3"}
    u1, u2, u3 = rows["u1"], rows["u2"], rows["u3"]
    assert (u1.first_seen, u1.last_seen) == (micros(1, 10), micros(3, 9))
    assert (u1.total_sessions, u1.total_events, u1.total_engagement_ms) == (2, 3, 4200)
    assert (u1.purchase_sessions, u1.cart_sessions, u1.unique_pages_viewed) == (1, 1, 2)
    assert (u1.primary_country, u1.days_since_last_visit, u1.days_since_first_visit) == ("US", 2, 5)
    assert (u1.avg_session_duration_seconds, u1.purchase_rate, u1.cart_rate) == (2.1, 0.5, 0.5)
    assert (u1.sessions_per_day, u1.churned) == (1.0, 0)
    # Tie between US and DE goes to the smaller string; an event exactly at C counts.
    assert (u2.primary_country, u2.last_seen, u2.days_since_last_visit) == ("DE", micros(5, 12), 0)
    assert (u2.days_since_first_visit, u2.avg_session_duration_seconds) == (4, 0.9995)
    assert (u2.purchase_rate, u2.cart_rate, u2.sessions_per_day, u2.churned) == (0.5, 0.0, 0.5, 1)
    # Only a NULL session id: zero sessions, NULL ratios, 0 per day.
    assert (u3.total_sessions, u3.total_events, u3.total_engagement_ms) == (0, 1, None)
    assert (u3.primary_country, u3.days_since_last_visit, u3.days_since_first_visit) == (None, 1, 2)
    assert (u3.avg_session_duration_seconds, u3.purchase_rate, u3.cart_rate) == (None, None, None)
    assert (u3.sessions_per_day, u3.churned) == (0.0, 0)


def test_incremental_delta_and_upsert(spark, flat):
    b = features.collect_bounds(flat)
    changed = {r.user_pseudo_id for r in features.changed_users(flat, b).collect()}
    assert changed == {"u1", "u4"}
    delta = features.user_features(flat, b, incremental=True)
    assert [r.user_pseudo_id for r in delta.collect()] == ["u1"]
    assert delta.first().churned == 0
    stale = spark.createDataFrame(
        [("u1",) + (1,) * 8 + ("XX",) + (1, 1, 1.0, 1.0, 1.0, 1.0, 1), ("u2",) + (2,) * 8 + ("YY",) + (2, 2, 2.0, 2.0, 2.0, 2.0, 1)],
        FEATURE_STORE,
    )
    merged = {r.user_pseudo_id: r for r in store.upsert(stale, delta).collect()}
    assert merged["u1"].primary_country == "US" and merged["u2"].primary_country == "YY"
    empty = spark.createDataFrame([], FEATURE_STORE)
    assert [r.user_pseudo_id for r in store.upsert(empty, delta).collect()] == ["u1"]


def test_rejections(spark):
    ts = micros(2, 12)
    # Deliberately broken rows, made up for the test: repeated keys and bad shard dates.
    rows = [
        raw_row("a", ts, "page_view", params=[param("page_location", s="/x"), param("page_location", s="/y")]),
        raw_row("b", ts, "page_view", params=[param("debug_mode", i=1), param("debug_mode", i=1)]),
        raw_row("c", ts, "page_view", event_date="20211303"),
        raw_row("d", ts, "page_view", event_date="20210105 "),
        raw_row("e", ts, "page_view", params=None),
        raw_row("f", ts, "page_view", params=[]),
    ]
    raw = raw_frame(spark, rows)
    reasons = {r.user_pseudo_id: r.reason for r in validate_raw_events(raw).collect()}
    assert reasons == {"a": "repeated_param", "c": "bad_event_date", "d": "bad_event_date"}
    kept = {r.user_pseudo_id for r in flatten_events(raw).collect()}
    assert kept == {"b", "e", "f"}


def test_elapsed_days_ignore_daylight_saving(spark):
    from pyspark.sql import functions as F

    from ebbflow.functions import elapsed_days

    # 23 elapsed hours across the US spring-forward night are 0 days.
    a = micros(14, 7, month=3)
    b = a + 23 * 3_600_000_000
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.range(1).select(elapsed_days(F.lit(b), F.lit(a)).alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 0


def test_custom_parameter_map_checks_its_own_keys(spark):
    ts = micros(2, 12)
    rows = [
        raw_row("a", ts, "page_view", params=[param("page_title", s="Home"), param("page_title", s="Hi")]),
        raw_row("b", ts, "page_view", params=[param("page_title", s="Home")]),
    ]
    params = {"page_title": ("page_title", "string_value")}
    got = {r.user_pseudo_id: r.page_title for r in flatten_events(raw_frame(spark, rows), params=params).collect()}
    assert got == {"b": "Home"}
