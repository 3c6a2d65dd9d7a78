"""Forecast, interval, draw and feedback operators against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from elastica.operators import cleaning, draws, feedback, forecast
from elastica.sources.tables import read_table
from tests.oracle import check_against_sql


@pytest.fixture(scope="module")
def series(spark, tables_dir):
    return cleaning.to_series(cleaning.clean_sales(read_table(spark, tables_dir, "daily_sales"))).cache()


@pytest.fixture(scope="module")
def log(spark, tables_dir):
    return read_table(spark, tables_dir, "recommendation_log")


@pytest.fixture(scope="module")
def judged(spark, tables_dir, log):
    return feedback.apply_overrides(read_table(spark, tables_dir, "override_requests"), log).cache()


def test_seasonal_naive(series, tables_dir):
    fc = forecast.seasonal_naive(series)
    got = check_against_sql(fc, forecast.SEASONAL_NAIVE_SQL, tables_dir, ["series_id", "step"])
    assert (got.lower_bound <= got.forecast).all() and (got.forecast <= got.upper_bound).all()


def test_callers_forecaster(series, tables_dir):
    fc = forecast.forecast_rows(forecast.attempt_forecasts(series, forecast.weekday_mean, "weekday_mean"))
    check_against_sql(fc, forecast.WEEKDAY_MEAN_SQL, tables_dir, ["series_id", "step"])


def test_unknown_model_names_are_skipped(series, tables_dir):
    fc = forecast.demand_forecast(series, ["no_such_model", "seasonal_naive"])
    check_against_sql(fc, forecast.SEASONAL_NAIVE_SQL, tables_dir, ["series_id", "step"])
    with pytest.raises(ValueError):
        forecast.demand_forecast(series, ["no_such_model"])


@pytest.mark.parametrize(
    "op, sql",
    [
        (forecast.forecast_summary, forecast.FORECAST_SUMMARY_SQL),
        (forecast.interval_width_stats, forecast.INTERVAL_WIDTH_STATS_SQL),
    ],
)
def test_forecast_summaries(series, tables_dir, op, sql):
    check_against_sql(op(forecast.seasonal_naive(series)), sql, tables_dir, ["series_id"])


def test_forecast_accuracy(series, tables_dir):
    check_against_sql(forecast.holdout_accuracy(series), forecast.FORECAST_ACCURACY_SQL, tables_dir, ["series_id"])


def test_fallback_interval(series, tables_dir):
    blank = forecast.seasonal_naive(series).withColumn("lower_bound", F.lit(None).cast("double"))
    blank = blank.withColumn("upper_bound", F.lit(None).cast("double"))
    check_against_sql(
        forecast.fallback_interval(blank), forecast.FALLBACK_INTERVAL_SQL, tables_dir, ["series_id", "step"]
    )


def test_draws_hdi(spark, tables_dir):
    got = check_against_sql(
        draws.draws_hdi(read_table(spark, tables_dir, "posterior_draws")),
        draws.DRAWS_HDI_SQL,
        tables_dir,
        ["series_id", "param"],
    )
    assert (got.hdi_lower <= got["mean"]).all() and (got["mean"] <= got.hdi_upper).all()


def test_active_recommendations(log, tables_dir):
    check_against_sql(
        feedback.active_recommendations(log).select(
            "recommendation_id", "series_id", "price_date", "issued_at", "optimal_price",
            "confidence_level", "requires_review", "superseded",
        ),
        feedback.ACTIVE_RECOMMENDATIONS_SQL,
        tables_dir,
        ["recommendation_id"],
    )


def test_apply_overrides(judged, tables_dir):
    got = check_against_sql(
        judged.select(*feedback.OVERRIDE_COLUMNS), feedback.APPLY_OVERRIDES_SQL, tables_dir, ["request_id"]
    )
    accepted = got[got.status == "OVERRIDDEN"]
    assert (accepted.human_price > 0).all()
    assert set(got.status) <= {"OVERRIDDEN", "REJECTED"}


def test_feedback_records(judged, tables_dir):
    check_against_sql(feedback.feedback_records(judged), feedback.FEEDBACK_RECORDS_SQL, tables_dir, ["override_id"])


def test_review_queue(log, judged, tables_dir):
    check_against_sql(feedback.review_queue(log, judged), feedback.REVIEW_QUEUE_SQL, tables_dir, ["recommendation_id"])


def test_actuals_and_accuracy(spark, log, judged, tables_dir):
    matched, unknown = feedback.attach_actuals(read_table(spark, tables_dir, "actual_reports"), log)
    check_against_sql(matched, feedback.ATTACH_ACTUALS_SQL, tables_dir, ["recommendation_id"])
    assert unknown.join(log, "recommendation_id").count() == 0
    check_against_sql(
        feedback.recommendation_accuracy(matched, log, judged),
        feedback.RECOMMENDATION_ACCURACY_SQL,
        tables_dir,
        ["series_id"],
    )


def test_reviewer_stats(judged, tables_dir):
    check_against_sql(feedback.reviewer_stats(judged), feedback.REVIEWER_STATS_SQL, tables_dir, ["reviewer"])


def test_reviewer_names_fold(spark):
    # Made-up spellings of one reviewer: case, surrounding and doubled spaces, a no-break space.
    names = spark.createDataFrame([("Ana  Ruiz",), (" ana ruiz ",), ("ANA\u00a0RUIZ",), (None,)], "name string")
    got = {r.k for r in names.select(feedback.reviewer_key(F.col("name")).alias("k")).collect()}
    assert got == {"ana ruiz", None}
