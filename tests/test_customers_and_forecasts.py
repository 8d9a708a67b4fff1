"""Customer links, dormancy forecasts, decline thresholds, backtests and nightly runs (all rows made up for the tests)."""

import datetime as dt
import math
import random

import pytest

from ebbflow.operators import customers, thresholds
from ebbflow.operators.deposits import deposit_events
from ebbflow.operators.features import Bounds, collect_bounds, user_features
from ebbflow.operators.flatten import flatten_events
from ebbflow.plans import inputs, nightly
from ebbflow.sources.tables import store_step
from tests.rows import micros, raw_frame, raw_row


def union_find(links):
    group = {}

    def root(k):
        group.setdefault(k, k)
        while group[k] != k:
            k = group[k]
        return k

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        group[high] = low
    return {k: root(k) for k in group}


def test_linked_sets_equal_union_find(spark, warehouse):
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(1000, 1040)]  # a chain
    links += [(5000, k) for k in range(300)]  # one node on a third of all
    links += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)]
    rng.shuffle(links)
    found = customers.linked_sets(spark.createDataFrame(links, "a long, b long").repartition(4), store_step(spark, warehouse))
    assert {r.node: r.smallest for r in found.collect()} == union_find([(a, b) for a, b in links if a != b])


def test_customers(spark, warehouse):
    old, new = micros(1), micros(7)
    rows = [("d3", "acct", old), ("d1", "acct", old), ("d1", "other", old), ("d2", "other", new), (None, "acct", new), ("d4", None, old), ("d5", None, new), ("acct", "lone", old), (None, None, micros(8)), ("d6", "away", old), (None, "away", new)]
    flat = flatten_events(raw_frame(spark, [raw_row(d, ts, "page_view", user_id=a) for d, a, ts in rows * 2]))
    found = {r.user_pseudo_id: tuple(r)[1:] for r in customers.link_customers(flat, store_step(spark, warehouse)).collect()}
    joined = ("d1", 3, 2)
    assert found == {
        "d1": (*joined, True, False), "d2": (*joined, False, False), "d3": (*joined, True, False),
        "d4": ("d4", 1, 0, True, True), "d5": ("d5", 1, 0, False, False), "acct": ("acct", 1, 1, True, True), "d6": ("d6", 1, 1, True, False),
    }
    assert customers.link_customers(flat.limit(0), store_step(spark, warehouse)).count() == 0


def test_thresholds_equal_trying_every_cut(spark, warehouse):
    rng = random.Random(3)
    rows = [(s, rng.choice([-0.9, -0.5, -0.25, 0.0, 0.5]) if s == "logins" else rng.uniform(-1, 1), rng.random() < 0.6) for s in ("logins", "sessions") for _ in range(400)]
    rows = [(s, c, d or c < -0.4 and rng.random() < 0.5) for s, c, d in rows] + [("engagement_ms", -0.5, True)]
    found = {r.signal: r for r in thresholds.drop_thresholds(spark.createDataFrame(rows, "signal string, change double, declined boolean"), store_step(spark, warehouse)).collect()}
    for signal in ("logins", "sessions"):
        yes, no = ([c for s, c, d in rows if s == signal and d == side] for side in (True, False))
        cuts = {t: sum(c <= t for c in yes) * len(no) - sum(c <= t for c in no) * len(yes) for t in {*yes, *no} if t < 0}
        best = min(cuts, key=lambda t: (-cuts[t], t))
        r = found[signal]
        assert (r.users, r.declining_users, r.drop_threshold) == (len(yes) + len(no), len(yes), best)
        assert r.separation == pytest.approx(cuts[best] / len(yes) / len(no)) and (r.users_below, r.declining_below) == (sum(c <= best for c in yes + no), sum(c <= best for c in yes))
    assert tuple(found["engagement_ms"]) == ("engagement_ms", 1, 1, None, None, None, None)


def _copy_export(spark, source, target, raw=None):
    """The export tables in a folder of their own, with other ``raw_events`` if given."""
    for name in ("raw_events", "feature_store", "model_weights"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        (raw(table) if raw and name == "raw_events" else table).write.parquet(f"{target}/{name}.parquet")
    return target


def test_nightly_runs_go_on_where_they_stopped(spark, data_root, warehouse):
    source, days = f"{data_root}/sf0.001", [dt.date(2021, 1, d) for d in (1, 2, 3)]
    first = nightly.nightly_risk_update(spark, source, tuple(days[:2]), root=warehouse).collect()
    published = len(nightly.nightly_store(spark, source, warehouse).commits())
    # A later session: the same dates and one more.
    both = nightly.nightly_risk_update(spark.newSession(), source, tuple(days), root=warehouse).collect()
    assert published == 2 and len(nightly.nightly_store(spark, source, warehouse).commits()) == 3
    assert sorted(r for r in both if r.run_date < days[2]) == sorted(first) and any(r.run_date == days[2] for r in both)
    latest = {}
    for r in sorted(both, key=lambda r: r.run_date):
        if r.user_pseudo_id in latest:
            assert r.previous_probability == latest[r.user_pseudo_id]
        latest[r.user_pseudo_id] = r.churn_probability
    current = {r.user_pseudo_id: r.churn_probability for r in spark.table(nightly.RISK_VIEW).collect()}
    assert latest.items() <= current.items()
    with pytest.raises(ValueError):
        nightly.nightly_risk_update(spark, source, (dt.date(2020, 12, 31),), root=warehouse)


def test_distinct_deposits(spark, data_root):
    source = f"{data_root}/sf0.001"
    expected = deposit_events(inputs.distinct_flat(spark, source, with_any_slot=True))
    found = inputs.distinct_deposits(spark, source)
    assert found.count() and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
