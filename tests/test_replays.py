"""Audits and replays of past prices, and the choice of a demand curve, against SQL and worked cases."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from elastica.operators import audit, curves, feedback, pricing
from elastica.plans import jobs
from elastica.sources.tables import read_table
from tests.oracle import check_against_sql
from tests.samples import DAY, at, policies, sales


def test_audit_equals_its_sql(spark, small_tables_dir):
    found = audit.recommendation_audit(read_table(spark, small_tables_dir, "recommendation_log"), read_table(spark, small_tables_dir, "daily_sales"))
    check_against_sql(found, audit.RECOMMENDATION_AUDIT_SQL, small_tables_dir, ["recommendation_id"])


def test_audit_sees_only_what_was_loaded(spark):
    raw = sales(spark, [
        ("a", 0, 10.0, 5, at(1)), ("a", 1, 11.0, 5, at(2)), ("a", 1, 12.0, 5, at(9)),  # day 1 is restated later
        ("a", 2, None, 5, at(3)), ("a", 2, 13.0, 5, at(9)),  # day 2 first arrives without a price
    ])
    log = spark.createDataFrame(
        [("r1", "a", 9.0, at(3, 18), DAY + dt.timedelta(days=4)), ("r2", "a", 9.0, at(10), DAY + dt.timedelta(days=2)), ("r3", "b", 9.0, at(3), DAY)],
        "recommendation_id string, series_id string, current_price double, issued_at timestamp, price_date date",
    )
    found = {r.recommendation_id: (r.known_price, r.age_days, r.changed_days) for r in audit.recommendation_audit(log, raw).collect()}
    assert found == {"r1": (11.0, 3, 2), "r2": (12.0, 1, 0), "r3": (None, None, 0)}


def test_each_shape_of_demand_is_recognised(spark):
    price = [8.0 + 9 * (k * 7 % 20) / 20 for k in range(60)]
    shapes = {"linear": lambda p: 900 - 40 * p, "exponential": lambda p: 9000 * np.exp(-0.2 * p), "constant_elasticity": lambda p: 90_000 * p**-1.6}
    rows = [(name, k, p, round(f(p)), at(k)) for name, f in shapes.items() for k, p in enumerate(price)] + [("still", k, 9.0, 5, at(k)) for k in range(40)]
    bounds = spark.createDataFrame([(s, 12.0, 8.0, 15.0, s != "exponential") for s in shapes], "series_id string, current_price double, lo double, hi double, feasible boolean")
    own = curves.DemandCurve("fixed", lambda p, a, b: F.greatest(100 - (p - 10) * (p - 10), F.lit(0.0)))
    found = curves.demand_curve_choice(sales(spark, rows), bounds, (*curves.CURVES, own)).toPandas()
    best = found[found.is_best].set_index("series_id")
    assert best.curve.to_dict() == {s: s for s in shapes} and len(found) == 12
    assert best.best_price["linear"] == pytest.approx(900 / 80, abs=0.05) and np.isnan(best.best_price["exponential"])
    assert best.best_price["constant_elasticity"] == 8.0
    grid = np.linspace(8, 15, 100_001)
    fixed = found[(found.curve == "fixed") & (found.series_id == "linear")].iloc[0]
    assert fixed.best_revenue == pytest.approx((grid * np.maximum(100 - (grid - 10) ** 2, 0)).max(), rel=1e-5)


def test_backtest_lets_demand_react_to_its_prices(spark):
    rows = [("a", k, 14.0 + k % 3, 100 + k % 7, at(k)) for k in range(70)] + [("short", k, 14.0, 9, at(k)) for k in range(59)]
    split = pricing.backtest_rows(sales(spark, rows))
    earlier, tested = split.filter("not is_test"), split.filter("is_test")
    current = earlier.groupBy("series_id").agg(F.max("date").alias("last_date"), F.max_by("price", "date").alias("current_price"))
    week = spark.createDataFrame([("a", k, 80.0 + k) for k in range(1, 8)], "series_id string, step int, forecast double")
    slope = spark.createDataFrame([("a", -4.0)], "series_id string, elasticity_mean double")
    got = pricing.strategy_backtest(tested, current, week, slope, policies(spark, "a")).collect()
    limits = pricing.PIPELINE_LIMITS
    p, revenue, charged, prices = 14.0 + 39 % 3, 0.0, 0.0, []
    for k in range(40, 70):
        peak = (81.0 + (k - 40) % 7 + 4.0 * 15) / 8
        low, high = max(limits.min_price, p * (1 - limits.max_change), limits.break_even_price), min(limits.max_price, p * (1 + limits.max_change))
        p = min(max(peak, low), high)
        prices.append(p)
        revenue += p * max(100 + k % 7 - 4.0 * (p - 14.0 - k % 3), 0)
        charged += (14.0 + k % 3) * (100 + k % 7)
    assert len(got) == 1 and got[0].days == 30
    assert (got[0].model_revenue, got[0].charged_revenue, got[0].mean_price) == pytest.approx((revenue, charged, np.mean(prices)))


def test_price_in_force_prefers_the_last_override(spark):
    day = lambda k: DAY + dt.timedelta(days=k)
    current = spark.createDataFrame([(s, day(0), 10.0) for s in "abcd"], "series_id string, last_date date, current_price double")
    log = spark.createDataFrame(
        [("r1", "a", at(0), day(1), 11.0), ("r2", "b", at(0), day(2), 12.0), ("r3", "c", at(-1), day(0), 13.0), ("r4", "d", at(0), day(1), 0.0)],
        "recommendation_id string, series_id string, issued_at timestamp, price_date date, optimal_price double",
    )
    judged = spark.createDataFrame(
        [("q1", "r1", 20.0, at(1), "OVERRIDDEN"), ("q2", "r1", 21.0, at(1), "OVERRIDDEN"), ("q3", "r1", 99.0, at(2), "REJECTED")],
        "request_id string, recommendation_id string, human_price double, submitted_at timestamp, status string",
    )
    found = {r.series_id: (r.date, r.current_price, r.price_source) for r in feedback.price_in_force(current, log, judged).collect()}
    assert found == {"a": (day(2), 21.0, "override"), "b": (day(3), 12.0, "recommendation"), "c": (day(1), 10.0, "sales"), "d": (day(1), 10.0, "sales")}

    actuals = spark.createDataFrame([("r1", "a", 11.0, 50.0, True), ("r2", "b", 12.0, 9.0, True)], "recommendation_id string, series_id string, optimal_price double, actual_demand double, valid boolean")
    slope = spark.createDataFrame([("a", -3.0)], "series_id string, elasticity_mean double")
    impact = feedback.override_impact(judged, actuals, slope).collect()
    assert [(r.recommendation_id, r.human_revenue, r.recommended_revenue) for r in impact] == [("r1", 21.0 * 50, 11.0 * 80)]
    assert feedback.override_impact(judged, actuals, slope.limit(0)).first().recommended_revenue is None


def test_retraining_moves_only_series_with_feedback(spark):
    rows = [(s, k, 12.0 + k % 5, 200 - 6 * (k % 5) + k % 4, at(k)) for s in "ab" for k in range(60)]
    records = pd.DataFrame({"line_no": [1, 2], "series_id": "a", "date": [DAY + dt.timedelta(days=k) for k in (59, 60)], "logged_at": at(61), "final_price": 30.0, "actual_demand": 900.5})
    told = spark.createDataFrame(records, "line_no long, series_id string, date date, logged_at timestamp, final_price double, actual_demand double")
    found = {r.series_id: r for r in jobs.retrain_with_feedback(sales(spark, rows), told, policies(spark, "a", "b")).collect()}
    assert (found["a"].n_new, found["b"].n_new) == (1, 0)  # the other record's day has sales already
    assert found["a"].slope_after > found["a"].slope_before + 1 and found["a"].price_after > found["a"].price_before
    assert (found["b"].slope_after, found["b"].price_after) == (found["b"].slope_before, found["b"].price_before)
