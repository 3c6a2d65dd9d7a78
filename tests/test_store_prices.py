"""Store plans, prices of new series and price exploration, held to exhaustive search and reference SQL."""

import itertools

import numpy as np
import pytest

from elastica.kernels.quantile import fit_quantile, pinball_loss
from elastica.operators import cleaning, effects, exploration, pricing, quantiles, stock, store_plan
from elastica.sources.tables import read_table
from tests.oracle import check_against_sql
from tests.samples import policies, sales

PRICED = "series_id string, current_price double, lo double, hi double, forecast double, slope double, base_price double"


@pytest.fixture(scope="module")
def clean(spark, tables_dir):
    return cleaning.clean_sales(read_table(spark, tables_dir, "daily_sales")).cache()


def plan(spark, rows, keep):
    stores = spark.createDataFrame([(r[0], int(r[0].split("-")[0])) for r in rows], "series_id string, store_id long")
    return {r.series_id: r for r in store_plan.store_price_plan(spark.createDataFrame(rows, PRICED), stores, keep).collect()}


@pytest.mark.parametrize("keep", [0.0, 0.9, 0.97, 1.0])
def test_store_plan_equals_exhaustive_search(spark, keep):
    rows = [("1-a", 20.0, 10.0, 30.0, 100.0, -4.0, 15.0), ("1-b", 12.0, 8.0, 18.0, 40.0, -1.0, 15.0), ("1-c", 9.0, 8.0, 11.0, 30.0, 0.5, 15.0)]
    found = plan(spark, rows, keep)
    units = lambda r, p: np.maximum(r[4] + r[5] * (p - r[6]), 0)
    grids = [np.linspace(r[2], r[3], 81) for r in rows]
    need = keep * sum(units(r, min(max(r[1], r[2]), r[3])) for r in rows)
    best = max(
        sum(p * units(r, p) for r, p in zip(rows, prices))
        for prices in itertools.product(*grids)
        if sum(units(r, p) for r, p in zip(rows, prices)) >= need - 1e-9
    )
    earned, sold = sum(r.expected_revenue for r in found.values()), sum(r.expected_demand for r in found.values())
    assert sold >= need - 1e-6 and best - 1e-6 <= earned <= best * 1.002
    assert all(r[2] <= found[r[0]].optimal_price <= r[3] for r in rows)


def test_stores_do_not_affect_each_other_and_idle_products_keep_their_price(spark):
    one = [("1-a", 20.0, 16.0, 24.0, 50.0, -3.0, 15.0), ("1-b", 50.0, 40.0, 45.0, 1.0, -2.0, 15.0)]
    other = [("2-a", 10.0, 8.0, 12.0, 9.0, -0.1, 15.0)]
    both = plan(spark, one + other, 0.95)
    assert both == {**plan(spark, one, 0.95), **plan(spark, other, 0.95)}
    assert (both["1-b"].optimal_price, both["1-b"].expected_demand) == (45.0, 0.0)


def test_new_series_are_priced_by_their_products_slope(spark):
    clean = sales(spark, [("new", 0, 10.0, 8, None), ("new", 1, 20.0, 12, None), ("new", 2, 400.0, 1, None), *(("old", k, 10.0, 5, None) for k in range(30))])
    products = spark.createDataFrame([("x", -4.0)], "product_code string, slope double")
    catalog = spark.createDataFrame([("x", 25.0)], "product_code string, list_price double")
    priced = pricing.new_series_price(clean, policies(spark, "new", "old", "none"), products, catalog)
    found = {r.series_id: r for r in priced.collect()}
    assert found.keys() == {"new", "none"}
    # Revenue p * (100 - 4 (p - 15)) is highest at 20, demand there is 80% of the mean of 10.
    assert tuple(found["new"])[1:] == (2, 20.0, 20.0, pytest.approx(8.0), pytest.approx(160.0))
    assert tuple(found["none"])[1:] == (0, 25.0, pytest.approx(25.0), None, None)


def test_favoured_prices(spark, tables_dir, clean):
    bounds = pricing.price_bounds(cleaning.latest_price(clean), read_table(spark, tables_dir, "price_policies"))
    limits = """SELECT series_id, greatest(coalesce(min_price, 5), current_price * (1 - coalesce(max_change, 0.2)), coalesce(break_even_price, 8)) AS lo,
        least(coalesce(max_price, 50), current_price * (1 + coalesce(max_change, 0.2))) AS hi
        FROM (%s) JOIN price_policies USING (series_id)""" % cleaning.LATEST_PRICE_SQL
    draws = read_table(spark, tables_dir, "posterior_draws")
    found = exploration.price_exploration(draws, bounds)
    got = check_against_sql(found.drop("is_chosen"), exploration.FAVOURED_PRICES_SQL % limits, tables_dir, ["series_id", "sunny", "candidate"])
    assert len(got)
    chosen = found.filter("is_chosen").toPandas()
    assert len(chosen) == len(got) // 11 and (chosen.probability > 0).all()
    again = exploration.price_exploration(draws.repartition(5), bounds).filter("is_chosen").toPandas()
    key = ["series_id", "sunny", "candidate"]
    assert sorted(map(tuple, again[key].values)) == sorted(map(tuple, chosen[key].values))


def test_candidates_are_chosen_as_often_as_they_are_favoured(spark):
    draws = [("s", p, 0, k, v) for k in range(4) for p, v in (("alpha", 100.0), ("beta", 1.0 if k else -50.0), ("gamma", 0.0))]
    table = spark.createDataFrame(draws, "series_id string, param string, chain int, draw int, value double")
    bounds = spark.createDataFrame([("s", 10.0, 20.0, True)], "series_id string, lo double, hi double, feasible boolean")
    high = [exploration.price_exploration(table, bounds, 2, seed).filter("is_chosen and sunny").first().candidate for seed in range(40)]
    assert 20 <= sum(high) < 40  # three of four draws favour the higher price


@pytest.mark.parametrize("tau", [0.05, 0.5, 0.9])
def test_quantile_fit_equals_the_best_of_all_exact_fits(tau):
    rng = np.random.default_rng(7)
    for case in range(12):
        n = 14
        x = np.column_stack([np.ones(n), rng.choice([10.0, 12.0, 15.0], n) if case % 2 else rng.uniform(5, 20, n), rng.integers(0, 2, n)])
        y = rng.poisson(30, n).astype(float)
        triples = (list(t) for t in itertools.combinations(range(n), 3) if abs(np.linalg.det(x[list(t)])) > 1e-9)
        best = min(pinball_loss(x, y, np.linalg.solve(x[t], y[t]), tau) for t in triples)
        assert pinball_loss(x, y, fit_quantile(x, y, tau), tau) <= best + 1e-4


def test_quantiles_of_series_without_price_changes(spark):
    rows = sales(spark, [("flat", k, 10.0, 5 + k % 10, None) for k in range(40)] + [("short", k, 10.0, 5, None) for k in range(9)])
    found = {r.tau: r for r in quantiles.demand_quantiles(rows.withColumn("is_sunny", rows["is_sunny"] & False)).collect()}
    assert found.keys() == {0.05, 0.5, 0.95} and {r.series_id for r in found.values()} == {"flat"}
    assert found[0.5].intercept + 10 * found[0.5].price_effect == pytest.approx(9.5, abs=0.51)
    assert found[0.05].loss == pytest.approx(np.mean([0.05 * (k % 10) for k in range(40)]), abs=1e-3)


def test_cross_price_effects(clean, tables_dir):
    check_against_sql(effects.cross_price_effects(clean), effects.CROSS_PRICE_EFFECTS_SQL, tables_dir, ["product_code", "other_product"])


def test_sellouts(spark, clean, tables_dir):
    found = stock.intraday_sellout(read_table(spark, tables_dir, "stock_readings"), clean)
    got = check_against_sql(found, stock.INTRADAY_SELLOUT_SQL % cleaning.INGEST_DAILY_SALES_SQL, tables_dir, ["series_id", "date"])
    marked = stock.mark_sellouts(clean, found)
    assert marked.count() == clean.count()
    assert marked.filter("sold_out").count() == got.quantity_sold.notna().sum() > 0
