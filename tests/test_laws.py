"""Laws of the store refresh, replay, de-duplication and point-in-time features."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ebbflow.operators import features, flatten, store as store_ops
from ebbflow.operators.flatten import dedupe_raw_events, flatten_events
from ebbflow.plans import inputs
from ebbflow.schemas import FEATURE_COLUMNS, FEATURE_STORE
from tests.rows import golden_rows, micros, raw_frame, raw_row


def _rows(df):
    return sorted(tuple(r) for r in df.select(*FEATURE_COLUMNS).collect())


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_refresh_is_idempotent_and_keeps_keys_unique(spark, data_dir):
    flat = inputs.flat_events(spark, data_dir)
    delta = features.features_as_of(flat, incremental=True)
    base = inputs.feature_store(spark, data_dir)
    once = store_ops.upsert(base, delta)
    twice = store_ops.upsert(once, delta)
    assert _rows(once) == _rows(twice)
    assert once.count() == once.select("user_pseudo_id").distinct().count()
    empty_flat = flat.limit(0)
    unchanged = store_ops.upsert(base, features.features_as_of(empty_flat, incremental=True))
    assert _rows(unchanged) == _rows(base)


def test_incremental_rows_equal_full_rows(spark, data_dir):
    flat = inputs.flat_events(spark, data_dir)
    full = {r.user_pseudo_id: tuple(r) for r in features.features_as_of(flat).collect()}
    delta = features.features_as_of(flat, incremental=True).collect()
    assert delta and all(tuple(r) == full[r.user_pseudo_id] for r in delta)
    assert {r.churned for r in delta} == {0}


def test_events_after_as_of_change_nothing(spark):
    as_of = micros(6, 0)
    base = golden_rows()
    later = base + [raw_row("u1", micros(6, 5), "purchase", 9, "/z", 5, "x", "y", "ZZ"),
                    raw_row("u9", micros(7, 1), "login", 9, "/z", 5, "x", "y", "ZZ")]
    a = features.features_as_of(flatten_events(raw_frame(spark, base)), as_of=as_of)
    b = features.features_as_of(flatten_events(raw_frame(spark, later)), as_of=as_of)
    assert _rows(a) == _rows(b)


def test_dedupe_copies_sum_to_rows_and_is_stable(spark, data_dir):
    raw = inputs.raw_events(spark, data_dir)
    d = dedupe_raw_events(raw)
    assert d.agg(F.sum("copies")).first()[0] == raw.count()
    again = dedupe_raw_events(d.drop("copies"))
    assert again.agg(F.max("copies")).first()[0] == 1
    assert again.count() == d.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incremental_strategies_agree(spark, data_root, scale):
    flat = inputs.flat_events(spark, f"{data_root}/{scale}")
    fused = features.features_as_of(flat, incremental=True)
    restricted = features.features_as_of(flat, incremental=True, restrict_first=True)
    assert _rows(fused) == _rows(restricted)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_bounds_from_raw_equal_bounds_of_flat_events(spark, data_root, scale):
    raw = inputs.raw_events(spark, f"{data_root}/{scale}", "20210101", "20210107")
    assert features.bounds_from_raw(raw) == features.collect_bounds(flatten_events(raw))


def test_bounds_skip_a_rejected_latest_row(spark):
    from tests.rows import param

    rows = golden_rows() + [
        # Made-up latest row with a repeated read key: rejected, so not E.
        raw_row("u9", micros(8, 12), "page_view", params=[param("ga_session_id", i=1), param("ga_session_id", i=2)]),
        raw_row("u9", micros(8, 13), "page_view", event_date="20210132"),
    ]
    raw = raw_frame(spark, rows)
    got = features.bounds_from_raw(raw)
    assert got == features.collect_bounds(flatten_events(raw))
    assert got.end == micros(8, 0)


def test_events_between_cutoff_and_as_of_change_only_the_label(spark):
    as_of = micros(7, 12)  # E of the made-up rows, so C is 5 January 12:00
    base = golden_rows()[:10]
    # u2 becomes active again after C (but before as_of): only its label may change.
    more = base + [raw_row("u2", micros(6, 1), "login", 4, "/zz", 5, "x", "y", "ZZ")]
    a = {r.user_pseudo_id: r for r in features.features_as_of(flatten_events(raw_frame(spark, base)), as_of=as_of).collect()}
    b = {r.user_pseudo_id: r for r in features.features_as_of(flatten_events(raw_frame(spark, more)), as_of=as_of).collect()}
    assert set(a) == set(b)
    for uid in a:
        da, db = a[uid].asDict(), b[uid].asDict()
        changed = {k for k in da if da[k] != db[k]}
        assert changed <= {"churned"}
    assert (a["u2"].churned, b["u2"].churned) == (1, 0)


@pytest.mark.parametrize("most_keys", [0, 1000])
def test_only_repeated_rows_are_compared_whole(spark, monkeypatch, most_keys):
    one = raw_row("u1", micros(5), "login", 7, "/a", 5, "x", "y", "ZZ")
    nothing_known = raw_row(None, micros(5), "login", params=[])
    other_page = raw_row("u1", micros(5), "login", 7, "/b", 5, "x", "y", "ZZ")
    alone = [raw_row("u2", micros(6, h), "login", 8) for h in range(20)]
    raw = raw_frame(spark, [one, one, other_page, nothing_known, nothing_known, nothing_known, *alone])
    once, repeated = flatten.split_repeats(raw, flatten.repeated_keys(raw))
    assert (once.count(), repeated.count()) == (20, 6)
    monkeypatch.setattr(flatten, "MOST_KEYS", most_keys)
    assert sorted(r.copies for r in dedupe_raw_events(raw).collect()) == [1] * 21 + [2, 3]
    assert flatten.distinct_raw_events(raw).count() == flatten.distinct_flat_events(raw).count() == 23
    assert flatten.new_raw_events(raw, raw_frame(spark, [one, alone[0]])).count() == 21


def test_rows_without_a_repeat_are_read_by_needed_columns(spark, data_dir):
    amounts = flatten.distinct_flat_events(inputs.raw_events(spark, data_dir)).select("event_name", "deposit_amount_usd")
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        amounts.explain("formatted")
    scans = [line for line in plan.getvalue().splitlines() if line.startswith("ReadSchema") and "event_params" in line]
    assert any("stream_id" not in line for line in scans)
