"""Reconciled forecasts: nearest to the nodes' own forecasts among all that add up."""

import datetime as dt

import numpy as np

from elastica.operators import cleaning, reconcile
from elastica.sources.tables import read_table
from tests.samples import DAY, sales

DATES = [DAY, DAY + dt.timedelta(days=1)]


def least_squares(members, base, date):
    """All nodes' forecasts by a dense solver."""
    nodes = sorted({key for key in base if key[2] == date})
    belongs = {s: {("series", s), ("store", str(store)), ("product", product), ("total", "all")} for s, store, product in members}
    sums = np.array([[float(node[:2] in belongs[s]) for s, _, _ in members] for node in nodes])
    weight = 1 / np.sqrt(sums.sum(axis=1))
    own = np.array([base[node] for node in nodes])
    found = np.linalg.lstsq(sums * weight[:, None], own * weight, rcond=None)[0]
    return dict(zip(nodes, sums @ found))


def test_equals_a_dense_solver(spark):
    rng = np.random.default_rng(5)
    # Store 1 holds most series, one product is sold in one store only.
    members = [(f"s{k}", 1 if k < 9 else k % 4, f"p{k % 5}" if k else "rare") for k in range(14)]
    nodes = {("total", "all")} | {n for s, store, p in members for n in (("series", s), ("store", str(store)), ("product", p))}
    base = {(*node, date): float(rng.normal(0, 1000)) for node in sorted(nodes) for date in DATES}
    found = reconcile.reconcile(
        spark.createDataFrame(members, "series_id string, store_id long, product_code string"),
        spark.createDataFrame([(*key, value) for key, value in base.items()], "level string, id string, date date, base_forecast double"),
    ).collect()
    assert len(found) == len(base)
    exact = {date: least_squares(members, base, date) for date in DATES}
    for row in found:
        assert abs(row.forecast - exact[row.date][row.level, row.id, row.date]) < 1e-6


def test_gaps_are_no_drop_in_demand_and_ended_series_are_left_out(spark):
    days = lambda name, span, units: [(name, k, 10.0, units, dt.datetime(2024, 9, 1)) for k in span]
    rows = days("a", range(60), 10) + days("b", [k for k in range(20, 58) if k != 40], 10) + days("ended", range(40), 50)
    clean = cleaning.clean_sales(sales(spark, rows))
    series = cleaning.to_series(clean)
    members = reconcile.current_members(clean, series)
    assert {r.series_id for r in members.collect()} == {"a", "b"}
    total = {(r.ds - DAY).days: r.y for r in reconcile.node_history(series, members).where("level = 'total'").collect()}
    assert total == {k: 10.0 if k < 20 else 20.0 for k in range(60)}


def test_every_node_of_the_business_adds_up(spark, small_tables_dir):
    clean = cleaning.clean_sales(read_table(spark, small_tables_dir, "daily_sales"))
    series = cleaning.to_series(clean)
    rows = reconcile.reconciled_forecast(clean, series, ("seasonal_naive",)).toPandas()
    latest = series.toPandas().ds.max()
    assert sorted(set(rows.date)) == [latest + dt.timedelta(days=k) for k in range(1, 8)]
    sums = rows.groupby(["level", "date"]).forecast.sum().unstack("level")
    assert (sums.sub(sums["total"], axis=0).abs() < 1e-6).all().all()
    assert not rows.duplicated(["level", "id", "date"]).any() and rows.notna().all().all()
