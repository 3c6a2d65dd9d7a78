import pytest

from elastica import session
from elastica.operators import cleaning
from elastica.sources.tables import read_table
from tests.oracle import check_against_sql
from tests.samples import sales


@pytest.fixture(scope="module")
def raw(spark, tables_dir):
    return read_table(spark, tables_dir, "daily_sales")


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_sales(raw).cache()


def test_ingest_matches_sql(clean, tables_dir):
    got = check_against_sql(clean, cleaning.INGEST_DAILY_SALES_SQL, tables_dir, ["series_id", "date"])
    assert (got["price"] > 0).all()


def test_to_series(clean, tables_dir):
    check_against_sql(cleaning.to_series(clean), cleaning.TO_SERIES_SQL, tables_dir, ["series_id", "ds"])


def test_time_split(clean, tables_dir):
    got = check_against_sql(
        cleaning.time_split(cleaning.to_series(clean)), cleaning.TIME_SPLIT_SQL, tables_dir, ["series_id", "ds"]
    )
    for _, g in got.groupby("series_id"):
        assert g[g.split == "train"].ds.max() < g[g.split == "test"].ds.min()


def test_latest_price_and_history(clean, tables_dir):
    check_against_sql(cleaning.latest_price(clean), cleaning.LATEST_PRICE_SQL, tables_dir, ["series_id"])
    check_against_sql(
        cleaning.recent_history(clean), cleaning.RECENT_HISTORY_SQL, tables_dir, ["series_id", "date"]
    )


def test_calibration_split_is_stable(spark, clean):
    series = cleaning.to_series(clean)
    a = cleaning.calibration_split(series).toPandas()
    b = cleaning.calibration_split(series.repartition(5).orderBy("y")).toPandas()
    one = series.filter(series.series_id == a.series_id.iloc[0])
    c = cleaning.calibration_split(one).toPandas()
    key = ["series_id", "ds"]
    a, b = a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True)
    assert (a.part == b.part).all()
    merged = c.merge(a, on=key, suffixes=("_one", "_all"))
    assert (merged.part_one == merged.part_all).all()
    import math

    for _, g in a.groupby("series_id"):
        assert (g.part == "calibration").sum() == math.ceil(0.2 * len(g))


def test_missing_column_fails(spark, raw):
    with pytest.raises(ValueError):
        cleaning.clean_sales(raw.drop("price"))
    with pytest.raises(ValueError):
        cleaning.clean_sales(raw.withColumn("date", raw.date.cast("string")))


def test_large_sales_are_spread_before_copies_are_reduced(spark, scratch, monkeypatch, capsys):
    """Reducing them sorts, so it must not start on whole splits of the files."""
    sales(spark, [("a", k, 10.0, 5, None) for k in range(40)]).write.parquet(f"{scratch}/sales")
    table = spark.read.parquet(f"{scratch}/sales")
    monkeypatch.setattr(session, "PARTITION_BYTES", 3000)
    found = cleaning.clean_sales(table, cleaning.REQUIRED_SALES_COLUMNS)
    assert found.count() == 40 and found.columns == cleaning.REQUIRED_SALES_COLUMNS
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("SortAggregate") < plan.index("Exchange")
