"""Stored device histories equal a recount of every shard, also after late events and restarts."""

import datetime as dt

import pytest

from ebbflow import schemas
from ebbflow.operators import features
from ebbflow.operators.device_history import DeviceHistory
from ebbflow.operators.flatten import flatten_events
from ebbflow.plans import dormancy, inputs
from tests.rows import golden_rows, micros, raw_frame, raw_row


def _recount(flat):
    return features.user_features(flat, features.collect_bounds(flat))


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_steps_add_up_to_a_recount(spark, warehouse):
    # Made-up rows: late events, a session and a page seen again, a tie of countries.
    late = [
        raw_row("u1", micros(1, 9), "purchase", 1, "/a", 5, country="DE"),
        raw_row("u6", micros(3, 1), "page_view", 9, "/z", None, country="FR"),
        raw_row("u4", micros(9, 1), "page_view", 9, "/z", None, country="FR"),
        raw_row("u7", micros(9, 2), "page_view", None, None, None),
    ]
    steps = [golden_rows()[::2], golden_rows()[1::2], [], late]
    history, so_far = DeviceHistory(spark, warehouse, "devices"), []
    for k, rows in enumerate(steps):
        so_far += rows
        history.take_in(flatten_events(raw_frame(spark, rows)), f"{k}")
        assert _rows(history.features()) == _rows(_recount(flatten_events(raw_frame(spark, so_far))))
    history.take_in(flatten_events(raw_frame(spark, late)), "3")
    assert _rows(history.features()) == _rows(_recount(flatten_events(raw_frame(spark, so_far))))
    with pytest.raises(ValueError):
        history.take_in(flatten_events(raw_frame(spark, late)), "2b")


def test_history_without_events(spark, warehouse):
    history = DeviceHistory(spark, warehouse, "devices")
    assert history.features().count() == 0
    history.take_in(flatten_events(raw_frame(spark, [])), "0")
    assert history.features().count() == 0


def test_alerts_equal_a_recount_of_all_shards(spark, data_root, warehouse, monkeypatch):
    data_dir, days = f"{data_root}/sf0.001", [dt.date(2021, 1, d) for d in (1, 2, 3)]
    read = []
    flat_events = inputs.flat_events
    monkeypatch.setattr(inputs, "flat_events", lambda spark, folder, start, end: read.append((start, end)) or flat_events(spark, folder, start, end))
    dormancy.nightly_dormancy_alerts(spark, data_dir, days[:1], root=warehouse)
    got = dormancy.nightly_dormancy_alerts(spark, data_dir, days, root=warehouse)
    assert read == [("00000000", "20201231"), ("20210101", "20210101"), ("20210102", "20210102"), ("20210103", "20210103")]
    state = {}
    expected = []
    for day in [dt.date(2020, 12, 31), *days]:
        rows = _recount(flat_events(spark, data_dir, "00000000", day.strftime("%Y%m%d"))).collect()
        for row in rows if day in days else []:
            if row.churned != state.get(row.user_pseudo_id, 0):
                values = [row[c] for c in schemas.FEATURE_COLUMNS if c not in ("user_pseudo_id", "churned")]
                expected.append((day, row.user_pseudo_id, "dormant" if row.churned else "returned", *values))
        state = {row.user_pseudo_id: row.churned for row in rows}
    assert {row.change for row in got.collect()} == {"dormant", "returned"}
    assert _rows(got) == sorted(expected, key=repr)


def test_open_runs_read_the_export_twice(spark, data_root, warehouse, monkeypatch):
    source, read = f"{data_root}/sf0.001", []
    read_raw_events = inputs.read_raw_events
    monkeypatch.setattr(inputs, "read_raw_events", lambda spark, folder, start=None, end=None: read.append((folder, start, end)) or read_raw_events(spark, folder, start, end))
    dormancy.nightly_dormancy_alerts(spark, source, tuple(dt.date(2021, 1, d) for d in (1, 2, 3)), root=warehouse)
    assert [shards for folder, *shards in read if folder == source] == [["00000000", "20201231"], ["20210101", "20210103"]]
