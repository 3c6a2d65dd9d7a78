"""Price and weather effects, and the replay of approval presets, against reference SQL and small worked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from elastica.operators import cleaning, effects, feedback
from elastica.sources.tables import read_table
from tests.oracle import check_against_sql


@pytest.fixture(scope="module")
def clean(spark, tables_dir):
    return cleaning.clean_sales(read_table(spark, tables_dir, "daily_sales")).cache()


def test_store_weather_effect(clean, tables_dir):
    check_against_sql(effects.store_weather_effect(clean), effects.STORE_WEATHER_EFFECT_SQL, tables_dir, ["store_id"])


def test_price_effect_did(clean, tables_dir):
    found = check_against_sql(effects.price_effect_did(clean), effects.PRICE_EFFECT_DID_SQL, tables_dir, ["product_code"])
    assert len(found)


def test_price_elasticity_by_product(spark, clean, tables_dir):
    slopes = effects.series_slopes(clean).cache()
    products = effects.price_elasticity_by_product(slopes).cache()
    check_against_sql(products, effects.PRICE_ELASTICITY_BY_PRODUCT_SQL, tables_dir, ["product_code"])
    policies = read_table(spark, tables_dir, "price_policies")
    priced = effects.slopes_for_pricing(policies, slopes, products)
    assert priced.count() == policies.count()
    assert priced.join(products.select("product_code"), "product_code").where("slope is null").count() == 0


def test_weather_of_a_store_is_shared_by_its_rows(spark):
    # Made-up store: day 1 sunny (one row says so), day 2 not, day 3 contradictory and so left out.
    rows = [(1, "a", 1, 30, True), (1, "b", 1, 3, None), (1, "a", 2, 10, False), (1, "b", 2, 1, None), (1, "a", 3, 20, True), (1, "b", 3, 2, False)]
    table = spark.createDataFrame(rows, "store_id long, series_id string, day int, quantity_sold long, is_sunny boolean")
    table = table.withColumn("date", F.date_add(F.lit(dt.date(2024, 5, 1)), "day")).withColumn("is_raining", F.lit(None).cast("boolean"))
    row = effects.store_weather_effect(table).first()
    assert (row.sunny_days, row.rainy_days, row.rainy_lift) == (1, 0, None)
    assert row.sunny_lift == pytest.approx(150 - 50)


def test_policy_replay(spark, tables_dir):
    log, reports = read_table(spark, tables_dir, "recommendation_log"), read_table(spark, tables_dir, "actual_reports")
    found = check_against_sql(feedback.policy_replay(log, reports), feedback.POLICY_REPLAY_SQL, tables_dir, ["preset", "review_anomalies"])
    assert (found.approved + found.reviewed).nunique() == 1
    assert (found[found.review_anomalies].approved_anomalies == 0).all()
    empty = feedback.policy_replay(log.limit(0), reports).toPandas()
    assert len(empty) == 6 and empty.approved.sum() == 0 and empty.mae.isna().all()
