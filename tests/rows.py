"""Builders of small export rows for tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from ebbflow import schemas

UTC = dt.timezone.utc


def micros(day: int, hh: int = 0, mm: int = 0, ss: float = 0.0, month: int = 1, year: int = 2021) -> int:
    base = dt.datetime(year, month, day, hh, mm, tzinfo=UTC)
    return int(base.timestamp()) * 1_000_000 + round(ss * 1_000_000)


def param(key, s=None, i=None, d=None):
    return {"key": key, "value": {"string_value": s, "int_value": i, "double_value": d}}


def raw_row(
    user,
    ts,
    name,
    sid=None,
    page=None,
    ms=None,
    source=None,
    medium=None,
    country=None,
    value_int=None,
    value_double=None,
    event_date=None,
    params=None,
    user_id=None,
):
    if params is None:
        params = []
        if sid is not None:
            params.append(param("ga_session_id", i=sid))
        if page is not None:
            params.append(param("page_location", s=page))
        if ms is not None:
            params.append(param("engagement_time_msec", i=ms))
        if value_int is not None:
            params.append(param("value", i=value_int))
        if value_double is not None:
            params.append(param("value", d=value_double))
    if event_date is None:
        event_date = dt.datetime.fromtimestamp(ts / 1_000_000, UTC).strftime("%Y%m%d")
    traffic = None if source is None and medium is None else {"source": source, "medium": medium}
    geo = None if country is None else {"country": country}
    return (
        event_date, ts, name, user, user_id, params, traffic, geo, 1, 0, "WEB",
        {"category": "desktop", "operating_system": "Linux", "language": "en"}, "1",
    )


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_EVENTS)


def golden_rows():
    """Twelve events over 1-8 January 2021 exercising ties, bounds and NULLs."""
    return [
        raw_row("u1", micros(1, 10), "view_item", 1, "/a", 400, "search", "organic", "US"),
        raw_row("u1", micros(1, 10, 0, 30.9), "add_to_cart", 1, "/b", 800, "direct", "none", "US"),
        raw_row("u1", micros(3, 9), "purchase", 2, "/b", 3000, "email", "cpc", "DE", value_int=50),
        raw_row("u1", micros(7, 12), "page_view", 3, "/a", 100, "direct", "none", "DE"),
        raw_row("u2", micros(2, 8), "page_view", 1, "/a", 999, "social", "cpc", "US"),
        raw_row("u2", micros(5, 12), "purchase", 4, "/a", 1000, "social", "cpc", "DE", value_double=19.99),
        raw_row("u3", micros(4, 0), "begin_checkout", None, "/a", None),
        raw_row("u3", micros(6, 12), "page_view", 5, "/a", 2000, "direct", "none", "FR"),
        raw_row("u4", micros(7, 0), "page_view", 6, None, 50, "search", "organic", "US"),
        raw_row("u4", micros(7, 0, 0, 5), "view_item", 6, "/c", 50, "direct", "none", "US"),
        raw_row("u5", micros(8, 0), "page_view", 7, "/a", 10, "direct", "none", "US"),
        raw_row(None, micros(2, 0), "page_view", 8, "/a", 10, "direct", "none", "US"),
    ]
