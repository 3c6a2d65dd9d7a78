"""Price optimisation against worked cases and a brute-force grid search."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from elastica.operators import pricing

INPUT_SCHEMA = (
    "series_id string, current_price double, date date, forecast double, lower_bound double, "
    "upper_bound double, slope double, min_price double, max_price double, max_change double, "
    "break_even_price double, base_price double, competitor_price double, competitor_weight double"
)
DAY = dt.date(2024, 6, 1)


def _row(sid, p0, f, slope, cap=0.2, lo=5.0, hi=50.0, be=8.0, base=15.0, comp=None, w=0.3):
    return (sid, p0, DAY, f, None if f is None else f * 0.9, None if f is None else f * 1.1,
            slope, lo, hi, cap, be, base, comp, w)


def test_worked_case(spark):
    # Q = 100 - 2p is forecast 70 at base price 15 with slope -2.
    inputs = spark.createDataFrame([_row("a", 20.0, 70.0, -2.0, cap=0.5)], INPUT_SCHEMA)
    got = pricing.optimize_price(inputs).first()
    assert got.success
    assert got.optimal_price == pytest.approx(25.0)
    assert got.expected_demand == pytest.approx(50.0)
    assert got.expected_revenue == pytest.approx(1250.0)
    assert got.price_change_pct == pytest.approx(0.25)


def test_odd_rows(spark):
    rows = [
        _row("infeasible", 10.0, 70.0, -2.0, be=30.0),  # break-even above the cap range
        _row("flat", 20.0, 70.0, 0.0),  # no price response: the top of the range wins
        _row("rising", 20.0, 70.0, 1.5),  # demand grows with price
        _row("zero_demand", 20.0, 0.0, -2.0),  # every price earns 0: keep the current price
        _row("no_forecast", 20.0, None, -2.0),
    ]
    got = {r.series_id: r for r in pricing.optimize_price(spark.createDataFrame(rows, INPUT_SCHEMA)).collect()}
    assert not got["infeasible"].success and got["infeasible"].optimal_price is None
    assert "no feasible price" in got["infeasible"].message
    assert got["flat"].optimal_price == pytest.approx(24.0)
    assert got["rising"].optimal_price == pytest.approx(24.0)
    assert got["zero_demand"].optimal_price == pytest.approx(20.0)
    assert got["zero_demand"].expected_revenue == pytest.approx(0.0)
    assert not got["no_forecast"].success


def _brute_force(p0, f, slope, cap, lo_abs, hi_abs, be, base, comp=None, w=0.3):
    lo = max(lo_abs, p0 * (1 - cap), be)
    hi = min(hi_abs, p0 * (1 + cap))
    if lo > hi:
        return None
    grid = np.unique(np.concatenate([np.linspace(lo, hi, 20001), [lo, hi, min(max(p0, lo), hi)]]))
    q = np.maximum(f + slope * (grid - base), 0.0)
    penalty = 0.0 if comp is None else w * np.maximum(grid - comp, 0.0)
    return float(np.max((grid - penalty) * q)), lo, hi


def test_optimum_beats_a_dense_grid(spark):
    rng = np.random.default_rng(7)
    rows, cases = [], {}
    for i in range(300):
        p0 = float(rng.uniform(6, 45))
        f = float(rng.uniform(0, 400))
        slope = float(rng.choice([rng.uniform(-30, 0), 0.0, rng.uniform(0, 5)]))
        cap = float(rng.uniform(0.05, 0.6))
        comp = float(rng.uniform(8, 40)) if i % 2 else None
        rows.append(_row(f"s{i}", p0, f, slope, cap=cap, comp=comp))
        cases[f"s{i}"] = (p0, f, slope, cap, 5.0, 50.0, 8.0, 15.0, comp)
    inputs = spark.createDataFrame(rows, INPUT_SCHEMA)
    plain = {r.series_id: r for r in pricing.optimize_price(inputs).collect()}
    comp = {r.series_id: r for r in pricing.optimize_with_competitor(inputs).collect()}
    for sid, (p0, f, slope, cap, lo_abs, hi_abs, be, base, k) in cases.items():
        best = _brute_force(p0, f, slope, cap, lo_abs, hi_abs, be, base)
        if best is None:
            assert not plain[sid].success
            continue
        top, lo, hi = best
        r = plain[sid]
        assert lo - 1e-9 <= r.optimal_price <= hi + 1e-9
        assert r.expected_revenue >= top - 1e-6 * max(1.0, top)
        if k is not None:
            top_k, _, _ = _brute_force(p0, f, slope, cap, lo_abs, hi_abs, be, base, k)
            c = comp[sid]
            q = max(f + slope * (c.optimal_price - base), 0.0)
            penalised = (c.optimal_price - 0.3 * max(c.optimal_price - k, 0.0)) * q
            assert lo - 1e-9 <= c.optimal_price <= hi + 1e-9
            assert penalised >= top_k - 1e-6 * max(1.0, top_k)


def test_price_path_chains_the_optimum(spark):
    current = spark.createDataFrame([("a", 20.0), ("b", 12.0)], "series_id string, current_price double")
    fc = spark.createDataFrame(
        [(s, k, DAY + dt.timedelta(days=k), 70.0 + 5 * k, 60.0, 90.0, "m") for s in "ab" for k in range(1, 8)],
        "series_id string, step int, date date, forecast double, lower_bound double, upper_bound double, model string",
    )
    post = spark.createDataFrame([("a", -2.0), ("b", -1.0)], "series_id string, elasticity_mean double")
    policies = spark.createDataFrame(
        [(s, None, None, None, None, None, None, 0.3) for s in "ab"],
        "series_id string, min_price double, max_price double, max_change double, break_even_price double, "
        "base_price double, competitor_price double, competitor_weight double",
    )
    path = pricing.price_path(current, fc, post, policies).orderBy("series_id", "step").toPandas()
    assert len(path) == 14
    flat = pricing.price_path_flat(current, fc, post, policies).orderBy("series_id", "step").toPandas()
    assert (flat.forecasted_demand == 75.0).all()  # every day reuses the step-1 forecast
    for _, g in flat.groupby("series_id"):
        g = g.reset_index(drop=True)
        assert all(g.current_price[k] == pytest.approx(g.optimal_price[k - 1]) for k in range(1, len(g)))
    for _, g in path.groupby("series_id"):
        g = g.reset_index(drop=True)
        for k in range(1, len(g)):
            assert g.current_price[k] == pytest.approx(g.optimal_price[k - 1])
        for _, r in g.iterrows():
            assert r.optimal_price <= r.current_price * 1.3 + 1e-9
            assert r.optimal_price >= max(r.current_price * 0.7, 8.0) - 1e-9


def test_backtest_replays_the_last_days(spark):
    days = [DAY + dt.timedelta(days=i) for i in range(60)]
    y = [100.0 + (i % 7) for i in range(60)]
    series = spark.createDataFrame(
        pd.DataFrame({"series_id": "a", "ds": days, "y": y}), "series_id string, ds date, y double"
    )
    clean = spark.createDataFrame(
        pd.DataFrame({"series_id": "a", "date": days, "price": 15.0}), "series_id string, date date, price double"
    )
    post = spark.createDataFrame([("a", -2.0)], "series_id string, elasticity_mean double")
    policies = spark.createDataFrame(
        [("a", None, None, None, None, None, None, 0.3)],
        "series_id string, min_price double, max_price double, max_change double, break_even_price double, "
        "base_price double, competitor_price double, competitor_weight double",
    )
    got = pricing.pricing_backtest(series, clean, post, policies).first()
    actual = np.array(y[-30:])
    assert got.days == 30
    assert got.mean_demand == pytest.approx(actual.mean())
    assert got.mean_revenue / got.mean_demand == pytest.approx(got.weighted_price)
    assert 15.0 <= got.weighted_price <= 15.0 * 1.3**30
