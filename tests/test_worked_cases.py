"""Small operators against values computed by hand; all rows are made up."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from elastica.operators import anomaly, cleaning, elasticity, pricing
from elastica.plans import jobs
from tests.samples import DAY, at, policies

FORECAST = "series_id string, step int, date date, forecast double, lower_bound double, upper_bound double"
SERIES = "series_id string, ds date, y double"


def day(k):
    return DAY + dt.timedelta(days=k)


@pytest.fixture(scope="module")
def priced(spark):
    """One series at price 20 whose demand is 100 - 2p; prices may move by half."""
    rows = [("a", 20.0, day(1), 70.0, 63.0, 77.0, -2.0, 5.0, 50.0, 0.5, 8.0, 15.0)]
    return spark.createDataFrame(
        rows,
        "series_id string, current_price double, date date, forecast double, lower_bound double, upper_bound double, slope double, "
        "min_price double, max_price double, max_change double, break_even_price double, base_price double",
    )


def test_price_bounds(spark):
    current = spark.createDataFrame([("a", 20.0), ("b", 6.5)], "series_id string, current_price double")
    got = {r.series_id: (r.lo, r.hi, r.feasible) for r in pricing.price_bounds(current, policies(spark, "a", "b")).collect()}
    assert got["a"] == pytest.approx((16.0, 24.0, True)) and got["b"] == pytest.approx((8.0, 7.8, False))


def test_demand_and_price_of_one_step(spark):
    current = spark.createDataFrame([("a", 20.0), ("b", 60.0)], "series_id string, current_price double")
    forecast = spark.createDataFrame([(s, k, day(k), 60.0 + 5 * k, 66.0, 74.0) for s in "ab" for k in (1, 2)], FORECAST)
    slope = spark.createDataFrame([("a", -2.0), ("b", -2.0)], "series_id string, elasticity_mean double")
    both = policies(spark, "a", "b")
    found = {(r.series_id, r.step): r.demand for r in pricing.demand_at_price(current, forecast, slope, both).collect()}
    assert found == {("a", 1): 55.0, ("a", 2): 60.0, ("b", 1): 0.0, ("b", 2): 0.0}
    step = pricing.price_for_step(current, forecast, slope, both, step=2).filter("series_id = 'a'").first()
    assert (step.date, step.optimal_price, step.expected_revenue, step.price_change_pct, step.confidence) == (day(2), 25.0, 1250.0, 0.25, "high")
    with pytest.raises(ValueError):
        pricing.price_for_step(current, forecast, slope, both, step=8)


def test_revenue_curve_band_and_uplift(priced):
    curve = pricing.revenue_curve(priced).orderBy("point").collect()
    assert len(curve) == 100 and (curve[0].price, curve[-1].price, curve[-1].demand) == pytest.approx((5.0, 50.0, 0.0))
    assert [(r.point, r.price, r.revenue) for r in curve if r.is_best] == [pytest.approx((44, 25.0, 1250.0))]
    steady = pricing.revenue_curve(priced, lambda p: F.lit(10.0)).filter("is_best").first()
    assert (steady.price, steady.revenue) == pytest.approx((50.0, 500.0))
    band = pricing.revenue_band(priced).first()
    assert band[1:5] == pytest.approx((25.0, 1075.0, 1250.0, 1425.0))
    safe = 5 + 40 * 45 / 99  # of the grid, nearest to the peak of p (93 - 2p)
    assert band[5:7] == pytest.approx((safe, safe * (93 - 2 * safe)))
    uplift = pricing.revenue_uplift(priced).first()
    assert uplift[1:] == pytest.approx((1200.0, 1250.0, 100 * 50 / 1200))


def test_interval_labels(spark):
    widths = [(100.0, 95.0, 105.0), (100.0, 90.0, 110.0), (100.0, 80.0, 120.0), (0.5, 0.0, 0.1), (5.0, None, 6.0)]
    rows = spark.createDataFrame([("a", k, day(k), *w) for k, w in enumerate(widths)], FORECAST)
    assert [r.confidence for r in pricing.interval_label(rows).orderBy("step").collect()] == ["high", "medium", "low", "high", None]


def test_each_window_of_the_features_is_worked_out_once(spark, capsys):
    anomaly.rolling_features(spark.createDataFrame([("a", day(0), 1.0)], SERIES)).explain()
    # The day before, the first date, and a mean and a spread for each width.
    assert capsys.readouterr().out.count("windowspecdefinition(") == 2 + 2 * len(anomaly.ROLLING_WINDOWS)


def test_detectors_take_the_series_as_they_were_spread(spark, capsys):
    clean = spark.createDataFrame([("a", day(k), k) for k in range(40)], "series_id string, date date, quantity_sold long")
    anomaly.anomaly_knn(cleaning.to_series(clean)).explain()
    # Once for the series; features, scale and fit shuffle nothing.
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(series_id") == plan.count("REPARTITION_BY_NUM") == 1


def test_tasks_work_out_the_features_that_spark_does(spark):
    y = np.random.default_rng(3).integers(0, 9, 60).astype(float)
    rolled = anomaly.rolling_features(spark.createDataFrame([("a", day(k), float(v)) for k, v in enumerate(y)], SERIES))
    expected = rolled.orderBy("ds").toPandas()[anomaly.FEATURES].to_numpy(dtype=float)
    features = anomaly.features_of_values(y, np.arange(60) % 7)
    assert (features == expected).all()
    scaler = anomaly.fit_scaler(rolled).toPandas().iloc[0]
    for part, values in zip("ms", anomaly.scaler_of_points(features)):
        assert np.allclose(values, scaler[[f"{part}_{name}" for name in anomaly.FEATURES]].to_numpy(dtype=float), rtol=1e-14, atol=1e-14)


def test_slopes_are_integrated_in_many_tasks(spark, capsys):
    rows = "series_id string, price double, quantity_sold long, is_sunny boolean"
    elasticity.elasticity_with_weather(spark.createDataFrame([("a", 1.0, 2, True)], rows)).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_rolling_features_and_their_scale(spark):
    y = [float(v) for v in np.random.default_rng(2).integers(10, 90, 40)]
    rolled = anomaly.rolling_features(spark.createDataFrame([("a", day(k), v) for k, v in enumerate(y)], SERIES))
    last = rolled.orderBy(F.desc("ds")).first()
    for k in anomaly.ROLLING_WINDOWS:
        mean = np.mean(y[-k:])
        assert (last[f"mean_{k}"], last[f"std_{k}"], last[f"dev_{k}"]) == pytest.approx((mean, np.std(y[-k:], ddof=1), y[-1] - mean))
    assert (last.diff_1, last.cycle_pos) == (y[-1] - y[-2], 39 % 7)
    first = rolled.orderBy("ds").first()
    assert (first.diff_1, first.cycle_pos) == (0.0, 0) and first[f"std_{anomaly.ROLLING_WINDOWS[0]}"] == 0.0
    z = anomaly.apply_scaler(rolled, anomaly.fit_scaler(rolled)).toPandas()[anomaly.Z_FEATURES]
    assert np.allclose(z.mean(), 0) and np.allclose(z.std(ddof=0), 1)


def test_candidates_and_later_days_are_judged_by_the_history(spark):
    week = [100.0, 80.0, 85.0, 90.0, 95.0, 140.0, 150.0]
    usual = [(s, day(k), week[k % 7]) for s in ("jump", "calm") for k in range(70)]
    series = spark.createDataFrame(usual, SERIES)
    ahead = spark.createDataFrame([("jump", 1, day(70), 700.0, 0.0, 0.0), ("calm", 1, day(70), 100.0, 0.0, 0.0)], FORECAST)
    checked = anomaly.check_candidate(anomaly.with_candidate(series, ahead.select("series_id", F.col("date").alias("ds"), F.col("forecast").alias("y"))))
    assert {r.series_id: (r.ds, r.is_anomaly) for r in checked.collect()} == {"jump": (day(70), True), "calm": (day(70), False)}
    prices = ahead.select("series_id", "date", F.col("forecast").alias("forecasted_demand"), F.lit(9.0).alias("optimal_price"))
    tagged = {r.series_id: (r.optimal_price, r.anomaly_status) for r in jobs.anomaly_aware_price(series, ahead, prices).collect()}
    assert tagged == {"jump": (9.0, "ANOMALY"), "calm": (9.0, "NORMAL")}

    spiked = series.withColumn("y", F.when((F.col("series_id") == "jump") & (F.col("ds") == day(65)), 700.0).otherwise(F.col("y")))
    early = spark.createDataFrame([("ended", day(k), week[k % 7]) for k in range(30)], SERIES)
    labels = anomaly.anomaly_labels(spiked.union(early), cutoff=str(day(60)))
    found = {(r.series_id, r.ds): r.is_anomaly for r in labels.collect()}
    assert len(found) == 20 and found["jump", day(65)] and not any(v for (s, d), v in found.items() if s == "calm" or d < day(65))


def test_anomaly_summary(spark):
    rows = [("a", day(2), True), ("a", day(1), True), ("a", day(3), False), ("a", day(4), False), ("b", day(1), False)]
    got = {r.series_id: tuple(r)[1:] for r in anomaly.anomaly_summary(spark.createDataFrame(rows, "series_id string, ds date, is_anomaly boolean")).collect()}
    assert got == {"a": (4, 2, 50.0, [day(1), day(2)]), "b": (1, 0, 0.0, [])}


DECISION = (
    "series_id string, as_of timestamp, status string, message string, current_price double, forecasted_demand double, demand_lower double, "
    "demand_upper double, optimal_price double, expected_revenue double, anomaly_detected boolean, anomaly_status string"
)


def decisions(spark, hour, *rows):
    done = lambda s, price: (s, at(0, hour), "completed", "ok", 20.0, 70.0, 63.0, 77.0, price, 1250.0, False, "NORMAL")
    failed = lambda s: (s, at(0, hour), "failed", "no slope", *[None] * 8)
    return spark.createDataFrame([done(s, price) if price else failed(s) for s, price in rows], DECISION)
