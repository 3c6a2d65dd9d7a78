"""Confidence scoring, levels, routing and override resolution on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from elastica.operators import feedback

PRICED = (
    "series_id string, demand_lower double, demand_upper double, forecasted_demand double, "
    "elasticity_mean double, elasticity_std double, anomaly_detected boolean"
)


def test_only_overrides_of_this_run_change_its_prices(spark):
    # Made-up overrides: one of an earlier day, two of the priced day at one instant, one of a series that failed.
    judged = spark.createDataFrame(
        [("q1", "r1", "a", 11.0, "OVERRIDDEN"), ("q3", "r2", "b", 12.0, "OVERRIDDEN"), ("q2", "r2", "b", 14.0, "OVERRIDDEN"),
         ("q4", "r3", "c", 13.0, "OVERRIDDEN"), ("q5", "r2", "b", 99.0, "REJECTED")],
        "request_id string, recommendation_id string, series_id string, human_price double, status string",
    ).withColumn("submitted_at", F.to_timestamp(F.lit("2024-12-31 20:00:00")))
    log = spark.createDataFrame([("r1", "2024-11-02"), ("r2", "2025-01-01"), ("r3", "2025-01-01")], "recommendation_id string, price_date string")
    log = log.withColumn("price_date", F.to_date("price_date"))
    decisions = spark.createDataFrame(
        [("a", "2025-01-01", "completed"), ("b", "2025-01-01", "completed"), ("c", None, "failed")], "series_id string, date string, status string"
    ).withColumn("date", F.to_date("date"))
    found = feedback.overrides_for_run(judged, log, decisions).collect()
    assert [(r.series_id, r.human_price) for r in found] == [("b", 12.0)]
