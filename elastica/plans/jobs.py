"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads the tables it needs with their declared schemas, composes the
operators and returns the result DataFrame without collecting it. Jobs that
write (clean history, logs, decision files) write under a fresh folder
inside the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elastica.config import OPTIMIZER_LIMITS, PIPELINE_LIMITS, ForecastSettings
from elastica.operators import (
    anomaly,
    audit,
    cleaning,
    conformal,
    curves,
    draws,
    effects,
    elasticity,
    exploration,
    features,
    feedback,
    forecast,
    governance,
    pricing,
    quality,
    quantiles,
    reconcile,
    stock,
    store_plan,
)
from elastica.plans import daily_service
from elastica.plans import price_tomorrow as flagship
from elastica.session import work_path
from elastica.sources import feedback as feedback_io
from elastica.sources import files
from elastica.sources.tables import read_table

AS_OF = "2025-01-01 06:00:00"
#: The last two weeks of 2024, when the pricing service runs at seven.
MORNINGS = tuple(f"2024-12-{day} 07:00:00" for day in range(18, 32))


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "daily_sales")


def _clean(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_sales(_raw(spark, d))


def _series(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.to_series(cleaning.clean_sales(_raw(spark, d), cleaning.REQUIRED_SALES_COLUMNS))


# Clean sales, features and profiles.


def ingest_daily_sales_job(spark: SparkSession, d: str) -> DataFrame:
    clean, quarantine = cleaning.split_loads(_written(spark, cleaning.latest_loads(_raw(spark, d)), "latest-loads"))
    out = work_path(spark, "ingest")
    cleaning.write_clean_history(clean, f"{out}/clean")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return cleaning.read_clean_history(spark, f"{out}/clean")


def to_series_job(spark, d):
    """The modelling series; series too short to forecast are written beside as failed."""
    return _series_and_failed(spark, d)[0]


def _series_and_failed(spark, d):
    """The modelling series and those too short to forecast, both from one written table of clean sales."""
    clean = _written(spark, _clean(spark, d), "clean-sales")
    return cleaning.to_series(clean), _written(spark, cleaning.short_series(clean), "short-series")


def calendar_features_job(spark, d):
    return features.calendar_features(_clean(spark, d))


def weather_flags_job(spark, d):
    return features.weather_flags(_clean(spark, d))


def demand_features_job(spark, d):
    return features.demand_features(_clean(spark, d))


def time_split_job(spark, d):
    return cleaning.time_split(_series(spark, d))


def calibration_split_job(spark, d):
    return cleaning.calibration_split(_series(spark, d))


def latest_price_job(spark, d):
    return cleaning.latest_price(_clean(spark, d))


def recent_history_job(spark, d):
    return cleaning.recent_history(_clean(spark, d))


def validate_sales_job(spark, d):
    return quality.validate_sales(_raw(spark, d))


def null_profile_job(spark, d):
    return quality.null_profile(_raw(spark, d))


def quality_metrics_job(spark, d):
    return quality.quality_metrics(_raw(spark, d))


def sales_summary_job(spark, d):
    return quality.sales_summary(_clean(spark, d))


def weekend_demand_ratio_job(spark, d):
    return quality.weekend_demand_ratio(_clean(spark, d))


def correlation_matrix_job(spark, d):
    return quality.correlation_matrix(_clean(spark, d))


def write_sales_job(spark, d):
    clean = _clean(spark, d)
    path = work_path(spark, "sales") + ".csv"
    files.write_sales(clean, path)
    return files.read_sales(spark, path)


# Elasticity and draws.


def elasticity_posterior_job(spark, d):
    return elasticity.elasticity_posterior(_clean(spark, d))


def elasticity_with_weather_job(spark, d):
    return elasticity.elasticity_with_weather(_clean(spark, d))


def elasticity_interval_job(spark, d):
    return elasticity.elasticity_interval(elasticity.elasticity_posterior(_clean(spark, d)))


def draws_hdi_job(spark, d):
    return draws.draws_hdi(read_table(spark, d, "posterior_draws"))


def draws_diagnostics_job(spark, d):
    return draws.draws_diagnostics(read_table(spark, d, "posterior_draws"))


# Price and weather effects across stores.


def store_weather_effect_job(spark, d):
    return effects.store_weather_effect(_clean(spark, d))


def price_effect_did_job(spark, d):
    return effects.price_effect_did(_clean(spark, d))


def price_elasticity_by_product_job(spark, d):
    """Pooled slope per product; a slope for every priced series, new ones included, is written beside."""
    slopes = _written(spark, effects.series_slopes(_clean(spark, d)), "series-slopes")
    products = _written(spark, effects.price_elasticity_by_product(slopes), "product-slopes")
    _written(spark, effects.slopes_for_pricing(read_table(spark, d, "price_policies"), slopes, products), "pricing-slopes")
    return products


def cross_price_effects_job(spark, d):
    return effects.cross_price_effects(_clean(spark, d))


def demand_quantiles_job(spark, d):
    return quantiles.demand_quantiles(_clean(spark, d))


def intraday_sellout_job(spark, d):
    """Series-days that ended sold out; the clean history with these days marked is written beside."""
    clean = _written(spark, _clean(spark, d), "clean-sales")
    found = _written(spark, stock.intraday_sellout(read_table(spark, d, "stock_readings"), clean), "sellouts")
    cleaning.write_clean_history(stock.mark_sellouts(clean, found), work_path(spark, "marked-sales"))
    return found


# Forecasts.


def forecast_seasonal_naive_job(spark, d):
    return forecast.seasonal_naive(_series(spark, d))


def forecast_auto_arima_job(spark, d):
    return forecast.demand_forecast(_series(spark, d), ["auto_arima"])


def forecast_auto_ets_job(spark, d):
    return forecast.demand_forecast(_series(spark, d), ["auto_ets"])


def demand_forecast_job(spark, d):
    """The dispatcher with an unknown name first: it skips it and fits seasonal naive.

    Series too short to forecast are written beside as failed.
    """
    return forecast.demand_forecast(_series_and_failed(spark, d)[0], ["naive_x", "seasonal_naive"])


def custom_forecaster_job(spark, d, forecaster: forecast.Forecaster = forecast.weekday_mean):
    """Forecasts of any caller's forecaster; series it fails on are written beside with the reason."""
    attempts = _written(spark, forecast.attempt_forecasts(_series(spark, d), forecaster, forecaster.__name__), "forecasts")
    _written(spark, forecast.failed_series(attempts), "failed-series")
    return forecast.forecast_rows(attempts)


def forecast_summary_job(spark, d):
    return forecast.forecast_summary(forecast.seasonal_naive(_series(spark, d)))


def interval_width_stats_job(spark, d):
    return forecast.interval_width_stats(forecast.seasonal_naive(_series(spark, d)))


def forecast_accuracy_job(spark, d):
    return forecast.holdout_accuracy(_written(spark, _series(spark, d), "series"))


def reconciled_forecast_job(spark, d):
    """Forecasts of series, stores, products and the whole business that add up."""
    clean = _written(spark, _clean(spark, d), "clean-sales")
    return reconcile.reconciled_forecast(clean, cleaning.to_series(clean))


def forecast_model_comparison_job(spark, d):
    return forecast.model_comparison(_series(spark, d))


def conformal_intervals_job(spark, d):
    return conformal.conformal_intervals(_series(spark, d))


def interval_coverage_job(spark, d):
    return conformal.interval_coverage(conformal.conformal_intervals(_series(spark, d)))


def demand_regression_job(spark, d):
    clean = _written(spark, _clean(spark, d), "clean-sales")
    series = cleaning.to_series(clean)
    feats = features.demand_features(clean).join(
        series.select("series_id", F.col("ds").alias("date"), "y"), ["series_id", "date"]
    )
    return conformal.demand_regression(feats, cleaning.calibration_split(series))


# Anomalies.


def rolling_features_job(spark, d):
    return anomaly.rolling_features(_series(spark, d))


def standardize_features_job(spark, d):
    """Standardised features; the scaler that new values need is written as a table."""
    rolled = anomaly.rolling_features(_series(spark, d))
    scaler = _written(spark, anomaly.fit_scaler(rolled), "scaler")
    return anomaly.apply_scaler(rolled, scaler)


def anomaly_knn_job(spark, d):
    return anomaly.anomaly_knn(_series(spark, d))


def anomaly_lof_job(spark, d):
    return anomaly.anomaly_lof(_series(spark, d))


def anomaly_iforest_job(spark, d):
    return anomaly.anomaly_iforest(_series(spark, d))


def anomaly_labels_job(spark, d):
    return anomaly.anomaly_labels(_series(spark, d))


def anomaly_summary_job(spark, d):
    return anomaly.anomaly_summary(anomaly.anomaly_knn(_series(spark, d)))


def check_candidate_job(spark, d):
    return anomaly.check_candidate(_series(spark, d))


# Pricing.


def _pricing_parts(spark, d):
    """Series, forecast, slope and current price, all from one written table of clean sales.

    The slopes are written too: most jobs use them several times, and each time would integrate them anew.
    """
    clean = _written(spark, _clean(spark, d), "clean-sales")
    series = cleaning.to_series(clean)
    fc = forecast.seasonal_naive(series)
    post = _written(spark, elasticity.elasticity_with_weather(clean), "slopes")
    current = cleaning.latest_price(clean)
    policies = read_table(spark, d, "price_policies")
    return clean, series, fc, post, current, policies


def _step1_inputs(spark, d, limits=OPTIMIZER_LIMITS):
    clean, series, fc, post, current, policies = _pricing_parts(spark, d)
    return pricing.pricing_inputs(current, pricing.step_forecast(fc, 1), post, policies, limits)


def price_bounds_job(spark, d):
    return pricing.price_bounds(latest_price_job(spark, d), read_table(spark, d, "price_policies"))


def demand_at_price_job(spark, d):
    clean, series, fc, post, current, policies = _pricing_parts(spark, d)
    return pricing.demand_at_price(current, fc, post, policies)


def optimize_price_job(spark, d):
    return pricing.optimize_price(_step1_inputs(spark, d))


def optimize_with_competitor_job(spark, d):
    return pricing.optimize_with_competitor(_step1_inputs(spark, d))


def revenue_curve_job(spark, d):
    return pricing.revenue_curve(_step1_inputs(spark, d))


def revenue_uplift_job(spark, d):
    return pricing.revenue_uplift(_step1_inputs(spark, d))


def revenue_band_job(spark, d):
    return pricing.revenue_band(_step1_inputs(spark, d))


def interval_label_job(spark, d):
    return pricing.interval_label(forecast.seasonal_naive(_series(spark, d)))


def price_for_step_job(spark, d, step: int = 1):
    clean, series, fc, post, current, policies = _pricing_parts(spark, d)
    priced = pricing.price_for_step(current, fc, post, policies, step=step)
    return priced.select(*pricing.PRICE_FOR_STEP_COLUMNS)


def store_price_plan_job(spark, d, keep: float = 0.95):
    """Prices of all products of a store together, keeping ``keep`` of its customers' demand."""
    inputs = _written(spark, pricing.store_plan_inputs(_step1_inputs(spark, d)), "store-plan-inputs")
    return store_plan.store_price_plan(inputs, read_table(spark, d, "price_policies"), keep)


def new_series_price_job(spark, d):
    """Prices of the series that are too new to forecast."""
    clean = _written(spark, _clean(spark, d), "clean-sales")
    products = effects.price_elasticity_by_product(_written(spark, effects.series_slopes(clean), "series-slopes"))
    return pricing.new_series_price(clean, read_table(spark, d, "price_policies"), products, read_table(spark, d, "product_catalog"))


def price_exploration_job(spark, d):
    return exploration.price_exploration(read_table(spark, d, "posterior_draws"), price_bounds_job(spark, d))


def price_path_job(spark, d):
    clean, series, fc, post, current, policies = _pricing_parts(spark, d)
    return pricing.price_path(current, fc, post, policies)


def price_path_flat_job(spark, d):
    clean, series, fc, post, current, policies = _pricing_parts(spark, d)
    return pricing.price_path_flat(current, fc, post, policies)


def pricing_backtest_job(spark, d):
    clean, series, fc, post, current, policies = _pricing_parts(spark, d)
    return pricing.pricing_backtest(series, clean, post, policies)


def strategy_backtest_job(spark, d):
    """Replay the pricing engine over the last 30 days; only the days before shape its prices."""
    rows = _written(spark, pricing.backtest_rows(_clean(spark, d)), "backtest-rows")
    earlier, tested = rows.filter("not is_test"), rows.filter("is_test")
    return pricing.strategy_backtest(
        tested,
        cleaning.latest_price(earlier),
        forecast.seasonal_naive(cleaning.to_series(earlier)),
        elasticity.elasticity_with_weather(earlier),
        read_table(spark, d, "price_policies"),
    )


def demand_curve_choice_job(spark, d, shapes=curves.CURVES):
    """The best of several demand curves per series; callers may pass curves of their own."""
    clean = _written(spark, _clean(spark, d), "clean-sales")
    bounds = pricing.price_bounds(cleaning.latest_price(clean), read_table(spark, d, "price_policies"))
    return curves.demand_curve_choice(clean, bounds, shapes)


def price_after_overrides_job(spark, d):
    """Tomorrow's price from the price now in force, a person's override included."""
    clean, series, fc, post, current, policies = _pricing_parts(spark, d)
    return pricing.price_next_day(feedback.price_in_force(current, _log(spark, d), _judged(spark, d)), fc, post, policies)


def anomaly_aware_price_job(spark, d):
    clean, series, fc, post, current, policies = _pricing_parts(spark, d)
    return anomaly_aware_price(series, fc, pricing.price_for_step(current, fc, post, policies, step=1))


def anomaly_aware_price(series, fc, priced, method: str = "knn") -> DataFrame:
    """Tag the step-1 price ANOMALY or NORMAL by checking its forecast against the history."""
    candidate = pricing.step_forecast(fc, 1).select("series_id", F.col("date").alias("ds"), F.col("forecast").alias("y"))
    checked = anomaly.check_candidate(anomaly.with_candidate(series, candidate), method)
    joined = priced.join(checked.select("series_id", F.col("is_anomaly").alias("_a")), "series_id", "left")
    flag = F.coalesce(F.col("_a"), F.lit(False))
    return joined.select(
        "series_id",
        "date",
        "forecasted_demand",
        "optimal_price",
        flag.alias("anomaly_detected"),
        F.when(flag, F.lit("ANOMALY")).otherwise(F.lit("NORMAL")).alias("anomaly_status"),
    )


# Flagship and governance.


def _priced_run(spark, d, as_of=AS_OF):
    """Decisions of one run of the flagship, and the tables it fitted."""
    raw, policies = _raw(spark, d), read_table(spark, d, "price_policies")
    return flagship.decisions_for_run(spark, raw, policies, as_of, work_path(spark, "price-tomorrow"))


def price_tomorrow_job(spark, d):
    return _priced_run(spark, d)[0].select(*flagship.DECISION_COLUMNS)


def write_decisions_job(spark, d):
    decisions = price_tomorrow_job(spark, d)
    path = work_path(spark, "decisions-json")
    files.write_decisions(decisions, path)
    back = files.read_decisions(spark, path, decisions.schema)
    return back.select("series_id", "as_of", "date", "current_price", "optimal_price", "confidence", "status")


def _scored(spark, d, parts=None):
    """Confidence factors, scores and levels of the step-1 prices, from ``_pricing_parts``.

    What the scores need is one row per series; it is written once, so the
    three results do not fit the detector again.
    """
    clean, series, fc, post, current, policies = parts or _pricing_parts(spark, d)
    priced = _written(spark, pricing.price_for_step(current, fc, post, policies, step=1), "step-prices")
    aware = anomaly_aware_price(series, fc, priced)
    rows = (
        priced.select("series_id", "forecasted_demand", "demand_lower", "demand_upper")
        .join(post.select("series_id", "elasticity_mean", "elasticity_std"), "series_id")
        .join(aware.select("series_id", "anomaly_detected"), "series_id", "left")
    )
    factors = governance.confidence_factors(_written(spark, rows, "confidence-inputs"))
    scores = governance.confidence_score(factors)
    return factors, scores, governance.confidence_level(scores, policies)


def confidence_factors_job(spark, d):
    return _scored(spark, d)[0]


def confidence_score_job(spark, d):
    return _scored(spark, d)[1]


def confidence_level_job(spark, d):
    return _scored(spark, d)[2]


def _written(spark, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under a fresh work folder and read it back, so later stages reuse it."""
    path = work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _governed_parts(spark, d, as_of=AS_OF):
    """Decisions of the flagship with confidence scores and levels, built on the tables it fitted."""
    decisions, fitted = _priced_run(spark, d, as_of)
    policies = read_table(spark, d, "price_policies")
    fc = forecast.seasonal_naive(fitted.series)
    _, scores, levels = _scored(spark, d, (fitted.clean, fitted.series, fc, fitted.posterior, fitted.current, policies))
    routes = governance.route_decisions(decisions, levels)
    return decisions, scores, levels, routes


def route_decisions_job(spark, d):
    """Where each decision goes; what waits for a person is written as the review queue."""
    routes = _written(spark, _governed_parts(spark, d)[3], "routes")
    _written(spark, governance.review_queue_of(routes), "review-queue")
    return routes


def recommendations_job(spark, d, log_path: str | None = None, as_of: str = AS_OF):
    """Publish the run of ``as_of`` to the log at ``log_path``, which lasts beyond the session, and return the log.

    Without a path the run gets a log of its own. A rerun for the same time adds nothing.
    """
    decisions, scores, levels, routes = _governed_parts(spark, d, as_of)
    recs = governance.recommendations(decisions, scores, levels, routes)
    return governance.append_recommendations(recs, log_path or work_path(spark, "recommendation-log"))


def daily_service_job(spark, d, mornings=MORNINGS, home: str | None = None):
    """The log of the pricing service after ``mornings``; log and detectors last in the folder ``home``."""
    home = home or work_path(spark, "daily-service")
    return daily_service.run_mornings(_raw(spark, d), read_table(spark, d, "price_policies"), mornings, home)


def decision_history_job(spark, d):
    """Two runs and a rerun of the first: history keeps one row per run and series."""
    raw, policies = _raw(spark, d), read_table(spark, d, "price_policies")
    fitted = flagship.fit_models(raw, policies, work_dir=work_path(spark, "history-models"))
    history = work_path(spark, "history")
    for as_of in ("2024-12-31 06:00:00", AS_OF, "2024-12-31 06:00:00"):
        run = flagship.decide(fitted, as_of)
        governance.append_history(governance.history_rows(run), history)
    return governance.latest_state(governance.read_history(spark, history))


def governed_recommendations_job(spark, d):
    """Price, score, route, apply overrides that target this run, publish; review queue stored beside."""
    decisions, scores, levels, routes = _governed_parts(spark, d)
    recs = governance.recommendations(decisions, scores, levels, routes)
    latest = feedback.overrides_for_run(_judged(spark, d), _log(spark, d), decisions)
    resolved = governance.resolve_decisions(decisions, routes, latest)
    out = work_path(spark, "governed")
    governance.review_queue_of(routes).write.mode("overwrite").parquet(f"{out}/review_queue")
    published = recs.join(resolved.select("series_id", "final_price", "approved", "human_reviewed"), "series_id", "left")
    published.write.mode("overwrite").parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


# Recommendation log and feedback.


def _log(spark, d):
    return read_table(spark, d, "recommendation_log")


def _judged(spark, d):
    return feedback.apply_overrides(read_table(spark, d, "override_requests"), _log(spark, d))


def active_recommendations_job(spark, d):
    return feedback.active_recommendations(_log(spark, d)).select(
        "recommendation_id", "series_id", "price_date", "issued_at", "optimal_price",
        "confidence_level", "requires_review", "superseded",
    )


def apply_overrides_job(spark, d):
    """Judge all override requests; rejected ones and the feedback of accepted ones are written beside."""
    judged = _judged(spark, d)
    out = work_path(spark, "overrides")
    judged.filter(F.col("status") == "REJECTED").write.mode("overwrite").parquet(f"{out}/rejected")
    known, _ = feedback_io.parse_feedback_lines(read_table(spark, d, "feedback_lines"))
    records = feedback.feedback_records(judged)
    feedback_io.append_feedback(records, known, f"{out}/feedback-log")
    return judged.select(*feedback.OVERRIDE_COLUMNS)


def feedback_records_job(spark, d):
    return feedback.feedback_records(_judged(spark, d))


def override_reviewer_stats_job(spark, d):
    return feedback.reviewer_stats(_judged(spark, d))


def review_queue_job(spark, d):
    return feedback.review_queue(_log(spark, d), _judged(spark, d))


def attach_actuals_job(spark, d):
    """Observed demand per recommendation; reports that name no known one are written beside."""
    matched, unknown = feedback.attach_actuals(read_table(spark, d, "actual_reports"), _log(spark, d))
    _written(spark, unknown, "unknown-reports")
    return matched


def recommendation_accuracy_job(spark, d):
    matched, _ = feedback.attach_actuals(read_table(spark, d, "actual_reports"), _log(spark, d))
    return feedback.recommendation_accuracy(matched, _log(spark, d), _judged(spark, d))


def policy_replay_job(spark, d):
    return feedback.policy_replay(_log(spark, d), read_table(spark, d, "actual_reports"))


def read_feedback_job(spark, d):
    """The feedback log as typed records; malformed lines are written beside for repair."""
    records, malformed = feedback_io.parse_feedback_lines(read_table(spark, d, "feedback_lines"))
    _written(spark, malformed, "malformed-feedback")
    return records


def recent_feedback_job(spark, d, n: int = 10):
    return feedback.recent_feedback(read_feedback_job(spark, d), n)


def extend_training_job(spark, d):
    """Feedback rows new to the sales history; they are appended to it, and their number is written beside."""
    records = read_feedback_job(spark, d)
    history = work_path(spark, "training-sales")
    cleaning.write_clean_history(_clean(spark, d), history)
    added = feedback.extend_training(records, cleaning.read_clean_history(spark, history), read_table(spark, d, "price_policies"))
    new = _written(spark, added, "new-training-rows")
    new.write.mode("append").partitionBy("year").parquet(history)
    _written(spark, new.agg(F.count("*").alias("new_rows")), "new-training-count")
    return new.select(
        "series_id", "date", "price", "quantity_sold", "revenue", "is_raining", "is_sunny", "temperature",
        "day_of_week", "is_weekend", "month", "year", "loaded_at",
    )


def override_impact_job(spark, d):
    """Revenue of human prices against the recommended ones; totals per series are written beside."""
    matched, _ = feedback.attach_actuals(read_table(spark, d, "actual_reports"), _log(spark, d))
    impact = _written(spark, feedback.override_impact(_judged(spark, d), matched, elasticity_with_weather_job(spark, d)), "override-impact")
    _written(spark, impact.groupBy("series_id").agg(F.sum("human_revenue").alias("human_revenue"), F.sum("recommended_revenue").alias("recommended_revenue")), "override-totals")
    return impact


def recommendation_audit_job(spark, d):
    return audit.recommendation_audit(_log(spark, d), _raw(spark, d))


def retrain_with_feedback_job(spark, d):
    return retrain_with_feedback(_clean(spark, d), read_feedback_job(spark, d), read_table(spark, d, "price_policies"))


def retrain_with_feedback(clean: DataFrame, records: DataFrame, policies: DataFrame) -> DataFrame:
    """Add observed feedback to the sales history, refit, and show how each series' slope and price move.

    The new rows are appended to the written sales table, and the slopes of all
    series are kept as a table for the next pricing run. Only series with new
    rows are fitted again; the others keep slope and price.
    """
    spark = clean.sparkSession
    path = work_path(spark, "training-sales")
    cleaning.write_clean_history(clean, path)
    history = cleaning.read_clean_history(spark, path)
    before = _written(spark, _slopes_and_prices(history, policies), "slopes-before")
    new = _written(spark, feedback.extend_training(records, history, policies), "new-training-rows")
    new.write.mode("append").partitionBy("year").parquet(path)
    counts = new.groupBy("series_id").agg(F.count("*").alias("n_new"))
    extended = cleaning.read_clean_history(spark, path).join(counts, "series_id", "left_semi")
    after = _slopes_and_prices(extended, policies).select("series_id", F.col("slope").alias("_slope"), F.col("optimal_price").alias("_price"))
    fitted = F.col("n_new").isNotNull()
    moved = before.join(counts, "series_id", "left").join(after, "series_id", "left").select(
        "series_id",
        F.coalesce("n_new", F.lit(0)).alias("n_new"),
        F.col("slope").alias("slope_before"),
        F.when(fitted, F.col("_slope")).otherwise(F.col("slope")).alias("slope_after"),
        F.col("optimal_price").alias("price_before"),
        F.when(fitted, F.col("_price")).otherwise(F.col("optimal_price")).alias("price_after"),
    )
    moved = _written(spark, moved, "retrained")
    _written(spark, moved.select("series_id", F.col("slope_after").alias("elasticity_mean")), "refitted-slopes")
    return moved


def _slopes_and_prices(clean: DataFrame, policies: DataFrame) -> DataFrame:
    step = pricing.step_forecast(forecast.seasonal_naive(cleaning.to_series(clean)), 1)
    slopes = elasticity.elasticity_with_weather(clean)
    return pricing.slope_and_price(pricing.pricing_inputs(cleaning.latest_price(clean), step, slopes, policies, OPTIMIZER_LIMITS))
