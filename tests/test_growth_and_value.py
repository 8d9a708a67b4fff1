"""Channel credit, lifetime value, checked forecasts and the bias-reduced model (all rows made up for the tests)."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbflow.operators import attribution, customers, growth, lifetime_value
from ebbflow.operators.bias_reduced import fit_bias_reduced
from ebbflow.operators.flatten import flatten_events
from ebbflow.plans import inputs, jobs
from ebbflow.plans.growth import deposit_attribution, deposit_lifetime_value
from ebbflow.sources.tables import SnapshotTable, store_step, warehouse_root
from tests.rows import micros, raw_frame, raw_row


def test_growth_by_hand(spark, warehouse):
    paid = lambda device, day, value, account=None, month=1: raw_row(device, micros(day, month=month), "purchase", value_int=value, user_id=account)
    flat = flatten_events(raw_frame(spark, [
        paid("phone", 1, 100, "acct"), paid("laptop", 8, 150, "acct"),  # one customer, who expands
        paid("b", 2, 40), paid("b", 22, 30),  # lost, then won back
        paid("c", 9, 20), paid("c", 16, 5), paid(None, 16, 7, "alone"), paid(None, 16, 9), paid("c", 17, None),
        raw_row("z", micros(28), "page_view"),
    ]))
    store = store_step(spark, warehouse)
    members = customers.customer_members(store(customers.seen_together(flat)), store)
    found = [tuple(r)[1:] for r in growth.growth_accounting(flat, members).orderBy("week_start").collect()]
    assert found == [
        (2, 140, 140, 0, 0, 0, 0, None),
        (2, 170, 20, 0, 50, 0, 40, 70 / 40),
        (2, 12, 7, 0, 0, 15, 150, 7 / 165),
        (1, 30, 0, 30, 0, 0, 12, 30 / 12),
    ]
    assert growth.growth_accounting(flat.limit(0), members.limit(0)).count() == 0


def _deposit_chance(paths, without=None):
    """Chance to reach a deposit, by walking the chain step by step."""
    steps = {}
    for path in paths:
        for a, b in itertools.pairwise(["start", *path]):
            steps.setdefault(a, []).append(b)
    at, reached = {"start": 1.0}, 0.0
    for _ in range(400):
        after = {}
        for a, chance in at.items():
            for b in steps[a]:
                after[b] = after.get(b, 0.0) + chance / len(steps[a])
        reached += after.pop("deposit", 0.0)
        after.pop("none", None), after.pop(without, None)
        at = after
    return reached


def test_attribution_equals_walking_the_chain(spark, data_root, warehouse):
    source = f"{data_root}/sf0.01"
    found = {(r[0], r[1]): r for r in deposit_attribution(spark, source, root=warehouse).collect()}
    by_device = {}
    for r in jobs.sessionize(inputs.distinct_flat(spark, source)).collect():
        if r.user_pseudo_id is not None and r.ga_session_id is not None:
            by_device.setdefault(r.user_pseudo_id, []).append(((r.session_start, r.ga_session_id), (r.first_touch_source, r.first_touch_medium), r.had_deposit))
    paths, converting = [], []
    for device, sessions in by_device.items():
        path = []
        for _, channel, deposit in sorted(sessions):
            path.append(channel)
            if deposit:
                converting.append(device)
                break
        paths.append([*path, "deposit" if deposit else "none"])
    p = _deposit_chance(paths)
    assert p == pytest.approx(len(converting) / len(paths))
    effects = {c: 1 - _deposit_chance(paths, c) / p for c in found}
    amounts = {r.user_pseudo_id: r.deposit_amount for r in jobs.user_deposit_totals(spark, source).collect()}
    for channel, r in found.items():
        share = effects[channel] / sum(effects.values())
        assert (r.sessions, r.journeys) == (sum(path.count(channel) for path in paths), sum(channel in path for path in paths))
        assert (r.removal_effect, r.attributed_depositors) == pytest.approx((effects[channel], share * len(converting)), rel=1e-8)
        assert r.attributed_amount == pytest.approx(share * sum(amounts[d] for d in converting), rel=1e-8)


def test_attribution_without_deposits(spark, warehouse):
    flat = flatten_events(raw_frame(spark, [raw_row("a", micros(1), "page_view", 1, "/a"), raw_row(None, micros(1), "purchase", 1, "/a")]))
    totals = spark.createDataFrame([], "user_pseudo_id string, deposit_amount long")
    run = lambda events: [tuple(r) for r in attribution.deposit_attribution(jobs.sessionize(events), totals, store_step(spark, warehouse)).collect()]
    assert run(flat) == [(None, None, 1, 1, None, 0.0, 0.0)] and run(flat.limit(0)) == []


def _log_likelihood(r, alpha, a, b, x, t, observed):
    beta = lambda p, q: math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q)
    gamma = math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha)
    stays = math.exp(beta(a, b + x) - beta(a, b) + gamma - (r + x) * math.log(alpha + observed))
    return math.log(stays + (math.exp(beta(a + 1, b + x - 1) - beta(a, b) + gamma - (r + x) * math.log(alpha + t)) if x else 0))


def test_lifetime_value_fit_is_the_maximum(spark, data_root, warehouse):
    source = f"{data_root}/sf0.01"
    store = store_step(spark, warehouse)
    devices = store(lifetime_value.deposit_days(inputs.distinct_flat(spark, source)))
    model = lifetime_value.fit_deposit_rhythm(devices, store)
    rows = [(r.x, r.t, r.observed) for r in devices.collect()]
    total = lambda p: sum(_log_likelihood(*p, *row) for row in rows)
    best = (model.r, model.alpha, model.a, model.b)
    assert model.converged and model.devices == len(rows)
    for k in range(4):
        slopes = [total([v * (f if i == k else 1) for i, v in enumerate(best)]) for f in (0.9999, 1.0001)]
        assert abs(slopes[1] - slopes[0]) / 2e-4 < 1e-3
    values = {r.user_pseudo_id: r for r in deposit_lifetime_value(spark, source, root=warehouse).collect()}
    assert len(values) == len(rows) and all(v.active_probability == 1 for v in values.values() if v.repeat_deposit_days == 0)


def test_expected_deposit_days_equal_an_integral():
    model = lifetime_value.DepositRhythm(0.4, 3.0, 0.8, 2.5)
    x, t, observed = np.array([0, 1, 4]), np.array([0, 2, 9]), np.array([5, 12, 9])
    active, expected = lifetime_value.outlook(model, x, t, observed, 30)
    u = (np.arange(400_000) + 0.5) / 400_000
    p = u**4  # close steps near 0, where the density has no bound
    for k in range(3):
        density = p ** (model.a - 1) * (1 - p) ** (model.b + x[k] - 1) * 4 * u**3
        days = (1 - ((model.alpha + observed[k]) / (model.alpha + observed[k] + 30 * p)) ** (model.r + x[k])) / p
        assert expected[k] == pytest.approx(active[k] * (density * days).sum() / density.sum(), rel=1e-4)


def test_checked_forecast(spark, data_root, warehouse):
    source, as_of = f"{data_root}/sf0.01", jobs.FORECAST_CHECKED_AT
    found = {r.k: r for r in jobs.dormancy_forecast_check(spark, source, root=warehouse).collect()}
    made = spark.read.parquet(SnapshotTable(spark, warehouse_root(spark, warehouse), "dormancy_forecast_as_of").path_for_tag(str(as_of))).collect()
    seen = {}
    for r in inputs.all_flat_events(spark, source).select("user_pseudo_id", "event_timestamp").collect():
        seen.setdefault(r[0], []).append(r[1])
    day = 86_400_000_000
    for k, r in found.items():
        rows = [m for m in made if m.k == k]
        still = [max(seen[m.user_pseudo_id]) >= min(seen[m.user_pseudo_id]) + (m.current_period + k) * day for m in rows]
        yes, no = ([m.active_probability for m, s in zip(rows, still) if s == side] for side in (True, False))
        assert (r.users, r.observed_active) == (len(rows), len(yes))
        assert r.auc == pytest.approx(sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no))
        assert r.brier_score == pytest.approx(sum((m.active_probability - s) ** 2 for m, s in zip(rows, still)) / len(rows))
    assert [found[k].observed_deposits for k in range(1, 8)] == sorted(found[k].observed_deposits for k in range(1, 8))


def test_bias_reduced_model(spark):
    rng = random.Random(5)
    rows = [(int(rng.random() < 0.5 + 0.3 * (x > 0)), x, 1.0, rng.choice(["A", "B", "C"])) for x in (rng.gauss(0, 1) for _ in range(150))]
    rows += [(1, 0.3, 1.0, "all churned"), (1, -0.2, 1.0, "all churned"), (0, 0.1, 1.0, "stayed")]
    frame = lambda unit: spark.createDataFrame([(y, x * unit, c, level) for y, x, c, level in rows], "is_churned int, x double, constant double, primary_country string").repartition(3)
    fit = fit_bias_reduced(frame(1.0), numeric=["x", "constant"])
    found = {r[:2]: r for r in fit.rows}
    assert fit.converged and fit.dropped == ["constant"] and found["primary_country", fit.baseline][2:] == (0.0, None, None)

    names = [r[:2] for r in fit.rows if r[4] is not None]
    x = np.column_stack([np.ones(len(rows)) if n is None else [r[1] for r in rows] if v is None else [float(r[3] == v) for r in rows] for n, v in names])
    y = np.array([r[0] for r in rows], dtype=float)
    a = np.where(y == 1, len(y) / 2 / y.sum(), len(y) / 2 / (len(y) - y.sum()))

    def penalised(beta):
        p = 1 / (1 + np.exp(-x @ beta))
        return (a * np.log(np.where(y == 1, p, 1 - p))).sum() + np.linalg.slogdet(x.T @ ((a * p * (1 - p))[:, None] * x))[1] / 2

    def climb(free):
        """The maximum over the free terms, by plain Newton steps on numeric slopes."""
        beta, h = np.zeros(len(names)), 1e-4 * np.eye(len(names))[free]
        for _ in range(40):
            slope = np.array([penalised(beta + d) - penalised(beta - d) for d in h]) / 2e-4
            bend = np.array([[penalised(beta + d + e) - penalised(beta + d - e) - penalised(beta - d + e) + penalised(beta - d - e) for e in h] for d in h]) / 4e-8
            beta[free] -= np.clip(np.linalg.solve(bend, slope), -1, 1)
        return beta, penalised(beta)

    best, top = climb(list(range(len(names))))
    assert [found[n][2] for n in names] == pytest.approx(best.tolist(), abs=1e-5)
    for k, name in enumerate(names):
        drop = 2 * (top - climb([i for i in range(len(names)) if i != k])[1])
        assert found[name][4] == pytest.approx(math.erfc(math.sqrt(max(drop, 0) / 2)), abs=1e-4)

    scaled = {r[:2]: r for r in fit_bias_reduced(frame(1000.0), numeric=["x", "constant"]).rows}
    assert scaled["x", None][2] * 1000 == pytest.approx(found["x", None][2])
    assert all(scaled[n][4] == pytest.approx(found[n][4]) for n in names)
    with pytest.raises(ValueError):
        fit_bias_reduced(frame(1.0).where(F.col("is_churned") == 1), numeric=["x"])
