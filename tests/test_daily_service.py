"""The pricing service over several mornings: each prices what it knew, and none alters another's rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from elastica.operators import anomaly, cleaning, elasticity, forecast, pricing
from elastica.config import OPTIMIZER_LIMITS
from elastica.plans.daily_service import _known_sales, run_mornings
from tests.samples import DAY, at, policies, sales

MORNINGS = [f"{DAY + dt.timedelta(days=k)} 07:00:00" for k in (40, 41, 43)]


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up sales: a series long known, one that starts late, and a day restated between two mornings."""
    units = lambda k: 100 + 7 * (k % 7) - 3 * (k % 5)
    rows = [("a", k, 12.0 + k % 5, units(k), at(k + 1, 2)) for k in range(43)]
    rows += [("late", k, 12.0 + k % 5, units(k), at(k + 1, 2)) for k in range(12, 43)]
    rows += [("a", 34, 12.0, 900, at(40, 12))]
    return sales(spark, rows).cache(), policies(spark, "a", "late")


def logged(rows):
    return {(r.series_id, str(r.issued_at)): r[2:] for r in rows.collect()}


def test_one_by_one_equals_all_at_once_and_reruns_add_nothing(spark, scratch, tables):
    at_once = logged(run_mornings(*tables, MORNINGS, f"{scratch}/at-once"))
    # The late series has 30 rows on the third morning only.
    assert set(at_once) == {("a", m) for m in MORNINGS} | {("late", MORNINGS[2])}
    for k in range(3):
        one_by_one = run_mornings(*tables, MORNINGS[: k + 1], f"{scratch}/one-by-one")
    assert logged(one_by_one) == at_once
    again = run_mornings(*tables, MORNINGS, f"{scratch}/one-by-one")
    assert again.count() == len(at_once)
    with pytest.raises(ValueError, match="earlier"):
        run_mornings(*tables, [f"{DAY + dt.timedelta(days=42)} 07:00:00"], f"{scratch}/one-by-one")


def test_a_morning_equals_the_operators_on_the_rows_it_knew(spark, scratch, tables):
    raw, limits = tables
    found = logged(run_mornings(raw, limits, MORNINGS[:2], scratch))
    for morning in MORNINGS[:2]:
        clean = cleaning.clean_sales(raw.where(F.col("loaded_at") <= F.to_timestamp(F.lit(morning))))
        series = cleaning.to_series(clean)
        today = forecast.seasonal_naive(series).where(F.col("date") == morning[:10])
        inputs = pricing.pricing_inputs(cleaning.latest_price(clean), today, elasticity.elasticity_with_weather(clean), limits, OPTIMIZER_LIMITS)
        price = pricing.optimize_price(inputs).first()
        value = today.first().forecast
        assert found["a", morning][:4] == pytest.approx((price.current_price, value, price.optimal_price, price.expected_revenue))
        if morning == MORNINGS[0]:
            candidate = today.select("series_id", F.col("date").alias("ds"), F.col("forecast").alias("y"))
            assert found["a", morning][4] == anomaly.check_candidate(anomaly.with_candidate(series, candidate)).first().is_anomaly
    # The restated day, a week before, is the second morning's forecast: far from all that the detector has seen.
    assert found["a", MORNINGS[1]][1] == 900 and found["a", MORNINGS[1]][4]


def test_sales_are_kept_once_for_all_mornings(spark, tables):
    raw, times = tables[0], [F.to_timestamp(F.lit(morning)) for morning in MORNINGS]
    known = _known_sales(raw, times).cache()
    # The restated day has a row for the first morning and another for the later two; all other days have one row.
    assert known.count() == raw.where(F.col("loaded_at") <= F.lit(MORNINGS[-1])).count()
    assert [r.n for r in known.where("series_id = 'a' and quantity_sold = 900").select(F.size("mornings").alias("n")).collect()] == [2]
    # A morning copies the last 30 rows of a series, and its first.
    assert known.where(F.array_contains("recent", times[2])).groupBy("series_id").count().orderBy("series_id").collect() == [("a", 31), ("late", 31)]
