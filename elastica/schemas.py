"""Declared schemas of the input tables; inputs are never type-inferred."""

from __future__ import annotations

from pyspark.sql import types as T

DAILY_SALES = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity_sold", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("is_raining", T.BooleanType()),
        T.StructField("is_sunny", T.BooleanType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("day_of_week", T.LongType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("month", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Columns whose null cells the quality checks count (the sales columns proper).
SALES_VALUE_COLUMNS = [
    "date",
    "price",
    "quantity_sold",
    "revenue",
    "is_raining",
    "is_sunny",
    "temperature",
    "day_of_week",
    "is_weekend",
    "month",
    "year",
]

PRICE_POLICIES = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("max_change", T.DoubleType()),
        T.StructField("break_even_price", T.DoubleType()),
        T.StructField("competitor_price", T.DoubleType()),
        T.StructField("competitor_weight", T.DoubleType()),
        T.StructField("base_price", T.DoubleType()),
        T.StructField("confidence_preset", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("product_code", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("launched_on", T.DateType()),
    ]
)

RECOMMENDATION_LOG = T.StructType(
    [
        T.StructField("recommendation_id", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("price_date", T.DateType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("forecasted_demand", T.DoubleType()),
        T.StructField("demand_lower", T.DoubleType()),
        T.StructField("demand_upper", T.DoubleType()),
        T.StructField("optimal_price", T.DoubleType()),
        T.StructField("expected_revenue", T.DoubleType()),
        T.StructField("confidence_score", T.DoubleType()),
        T.StructField("confidence_level", T.StringType()),
        T.StructField("anomaly_detected", T.BooleanType()),
        T.StructField("anomaly_status", T.StringType()),
        T.StructField("requires_review", T.BooleanType()),
    ]
)

OVERRIDE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("recommendation_id", T.StringType()),
        T.StructField("human_price", T.DoubleType()),
        T.StructField("notes", T.StringType()),
        T.StructField("reviewer_name", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ACTUAL_REPORTS = T.StructType(
    [
        T.StructField("recommendation_id", T.StringType()),
        T.StructField("actual_demand", T.DoubleType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

FEEDBACK_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

POSTERIOR_DRAWS = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("param", T.StringType()),
        T.StructField("chain", T.IntegerType()),
        T.StructField("draw", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# One JSON object of the feedback log, as written by the service.
FEEDBACK_JSON = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("original_price", T.DoubleType()),
        T.StructField("final_price", T.DoubleType()),
        T.StructField("forecasted_demand", T.DoubleType()),
        T.StructField("actual_demand", T.DoubleType()),
        T.StructField("confidence_score", T.DoubleType()),
        T.StructField("anomaly_detected", T.BooleanType()),
        T.StructField("human_override", T.BooleanType()),
        T.StructField("reviewer_name", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("recommendation_id", T.StringType()),
        T.StructField("override_id", T.StringType()),
    ]
)

FEEDBACK = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("original_price", T.DoubleType()),
        T.StructField("final_price", T.DoubleType()),
        T.StructField("forecasted_demand", T.DoubleType()),
        T.StructField("actual_demand", T.DoubleType()),
        T.StructField("confidence_score", T.DoubleType()),
        T.StructField("anomaly_detected", T.BooleanType()),
        T.StructField("human_override", T.BooleanType()),
        T.StructField("reviewer_name", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("recommendation_id", T.StringType()),
        T.StructField("override_id", T.StringType()),
    ]
)

STOCK_READINGS = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("read_at", T.TimestampType()),
        T.StructField("on_hand", T.LongType()),
        T.StructField("sold_today", T.LongType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "daily_sales": DAILY_SALES,
    "price_policies": PRICE_POLICIES,
    "product_catalog": PRODUCT_CATALOG,
    "recommendation_log": RECOMMENDATION_LOG,
    "override_requests": OVERRIDE_REQUESTS,
    "actual_reports": ACTUAL_REPORTS,
    "feedback_lines": FEEDBACK_LINES,
    "posterior_draws": POSTERIOR_DRAWS,
    "stock_readings": STOCK_READINGS,
}

FORECAST = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("lower_bound", T.DoubleType()),
        T.StructField("upper_bound", T.DoubleType()),
        T.StructField("model", T.StringType()),
    ]
)
