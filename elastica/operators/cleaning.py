"""Clean sales, the forecasting series form and the splits built on it.

Raw daily sales arrive with repeats, restatements (a later load of the same
series-day), late rows and invalid values. *Clean sales* keep, per
``(series_id, date)``, the row with the greatest ``loaded_at`` and then drop it
unless its price is positive and its quantity non-negative; a series-day whose
latest load is invalid is dropped, never replaced by an older load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from elastica.functions.columns import nan_to_null
from elastica.schemas import DAILY_SALES
from elastica.session import spread_by_series, spread_if_large

SALES_COLUMNS = [f.name for f in DAILY_SALES.fields]
REQUIRED_SALES_COLUMNS = ["series_id", "date", "price", "quantity_sold"]


def check_sales_schema(raw: DataFrame) -> None:
    """Fail fast when a required column is missing or ``date`` is not a date."""
    names = set(raw.columns)
    missing = [c for c in SALES_COLUMNS if c not in names]
    if missing:
        raise ValueError(f"daily sales lack required columns: {missing}")
    date_type = raw.schema["date"].dataType
    if not isinstance(date_type, T.DateType):
        raise ValueError(f"column 'date' must be a date, found {date_type.simpleString()}")


def latest_loads(raw: DataFrame, columns: Sequence[str] = tuple(SALES_COLUMNS)) -> DataFrame:
    """Per ``(series_id, date)`` the row with the greatest ``loaded_at``; only its ``columns``, if named.

    Ties (exact repeats) go to the greater quantity, then the greater price.
    The shuffle key ``(series_id, date)`` spreads even the largest series over many
    tasks. A small table is reduced before the shuffle. A large one is spread first:
    a ``max`` over a struct sorts its rows, and a file's split may hold millions.
    """
    check_sales_schema(raw)
    order_first = ["loaded_at", "quantity_sold", "price"]
    rest = [c for c in columns if c not in order_first + ["series_id", "date"]]
    packed = F.struct(*[F.col(c) for c in order_first + rest]).alias("row")
    latest = spread_if_large(raw, "series_id", "date").groupBy("series_id", "date").agg(F.max(packed).alias("row"))
    latest = latest.select(*[F.col(f"row.{c}").alias(c) if c not in ("series_id", "date") else F.col(c) for c in columns])
    return latest.withColumn("temperature", nan_to_null("temperature")) if "temperature" in columns else latest


def _valid_row() -> F.Column:
    return (
        F.col("price").isNotNull()
        & (F.col("price") > 0)
        & F.col("quantity_sold").isNotNull()
        & (F.col("quantity_sold") >= 0)
    )


def _reject_reason() -> F.Column:
    return (
        F.when(F.col("price").isNull() | ~(F.col("price") > 0), F.lit("bad_price"))
        .when(F.col("quantity_sold").isNull() | (F.col("quantity_sold") < 0), F.lit("bad_quantity"))
    )


def clean_sales(raw: DataFrame, columns: Sequence[str] = tuple(SALES_COLUMNS)) -> DataFrame:
    """Clean sales: the latest load per series-day, kept only when valid.

    ``columns`` must hold the required ones; the fewer there are, the less is moved.
    """
    return latest_loads(raw, columns).filter(_valid_row())


def ingest_daily_sales(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the latest loads into the clean history and the quarantined rows.

    The quarantine holds every latest load that fails a check, with ``reason``
    ``bad_price`` (null or not positive) or ``bad_quantity`` (null or negative).
    Rows that lose to a later load appear in neither output.
    """
    return split_loads(latest_loads(raw))


def split_loads(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows and quarantined rows of the latest loads; write those first if both are used."""
    clean = latest.filter(_valid_row())
    quarantine = latest.filter(~_valid_row()).withColumn("reason", _reject_reason())
    return clean, quarantine


def write_clean_history(clean: DataFrame, path: str) -> None:
    """Write the clean history partitioned by year, replacing any earlier run.

    Every task writes its own rows (no repartition by year, which would leave a
    handful of tasks writing everything); sorting within the task by year
    keeps one open file per task at a time.
    """
    (
        clean.sortWithinPartitions("year", "series_id", "date")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(path)
    )


def read_clean_history(spark, path: str) -> DataFrame:
    return spark.read.schema(DAILY_SALES).parquet(path).select(*SALES_COLUMNS)


def series_lengths(clean: DataFrame) -> DataFrame:
    return clean.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_rows"))


def to_series(clean: DataFrame, min_rows: int = 30) -> DataFrame:
    """Forecasting form ``(series_id, ds, y)`` of series with at least ``min_rows`` rows.

    The rows are spread finely by ``series_id``, as the per-series model fits need
    them, and so shuffled once for both. The per-series count is a window in order
    of date, which later windows reuse without sorting again.
    """
    w = Window.partitionBy("series_id").orderBy("ds").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        spread_by_series(clean.select("series_id", F.col("date").alias("ds"), F.col("quantity_sold").cast("double").alias("y")))
        .withColumn("_n", F.count(F.lit(1)).over(w))
        .filter(F.col("_n") >= min_rows)
        .drop("_n")
    )


def short_series(clean: DataFrame, min_rows: int = 30) -> DataFrame:
    """Series that are too short to forecast, as failed rows with a reason."""
    return (
        series_lengths(clean)
        .filter(F.col("n_rows") < min_rows)
        .select(
            "series_id",
            "n_rows",
            F.lit("failed").alias("status"),
            F.concat(
                F.lit("too short: "),
                F.col("n_rows").cast("string"),
                F.lit(f" clean rows, at least {min_rows} needed"),
            ).alias("message"),
        )
    )


def time_split(series: DataFrame, horizon: int = 7, train_share: float = 0.8) -> DataFrame:
    """Chronological split: positions up to ``floor(share * n)`` train, the next ``horizon`` test."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    w_all = Window.partitionBy("series_id")
    w_ord = Window.partitionBy("series_id").orderBy("ds")
    staged = (
        series.withColumn("position", F.row_number().over(w_ord))
        .withColumn("_n", F.count(F.lit(1)).over(w_all))
        .withColumn("_cut", F.floor(F.col("_n") * F.lit(train_share)))
    )
    return (
        staged.withColumn(
            "split",
            F.when(F.col("position") <= F.col("_cut"), F.lit("train")).when(
                F.col("position") <= F.col("_cut") + F.lit(horizon), F.lit("test")
            ),
        )
        .filter(F.col("split").isNotNull())
        .select("series_id", "ds", "y", F.col("position").cast("int"), "split")
    )


def calibration_split(series: DataFrame, share: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded random split: exactly ``ceil(share * n)`` calibration rows per series.

    Rows are ranked by a hash of ``(seed, series_id, ds)``, so the assignment
    does not depend on row order, partitioning or which other series are present.
    """
    if not 0.0 < share < 1.0:
        raise ValueError("share must lie strictly between 0 and 1")
    key = F.xxhash64(F.lit(int(seed)), F.col("series_id"), F.col("ds"))
    w_rank = Window.partitionBy("series_id").orderBy(key, F.col("ds"))
    w_all = Window.partitionBy("series_id")
    return (
        series.withColumn("_r", F.row_number().over(w_rank))
        .withColumn("_n", F.count(F.lit(1)).over(w_all))
        .withColumn(
            "part",
            F.when(F.col("_r") <= F.ceil(F.col("_n") * F.lit(share)), F.lit("calibration")).otherwise(
                F.lit("fit")
            ),
        )
        .select("series_id", "ds", "y", "part")
    )


def latest_price(clean: DataFrame, supplied: DataFrame | None = None) -> DataFrame:
    """Current price per series: the price on its latest clean day, unless supplied.

    ``supplied`` is an optional ``(series_id, current_price)`` table whose
    non-null prices replace the historical one.
    """
    last = clean.groupBy("series_id").agg(
        F.max("date").alias("last_date"),
        F.max_by("price", "date").alias("current_price"),
    )
    if supplied is None:
        return last
    given = supplied.select("series_id", F.col("current_price").alias("_given"))
    return last.join(given, "series_id", "left").select(
        "series_id", "last_date", F.coalesce("_given", "current_price").alias("current_price")
    )


def recent_history(clean: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` latest clean rows per series, ``recency`` 1 for the latest."""
    w = Window.partitionBy("series_id").orderBy(F.col("date").desc())
    return (
        clean.withColumn("recency", F.row_number().over(w))
        .filter(F.col("recency") <= n)
        .select("series_id", "date", F.col("recency").cast("int"), "price", "quantity_sold")
    )


# Reference SQL (DuckDB) of clean sales, shared by the oracles of the
# operators that read clean rows.
CLEAN_SALES_CTE = """
latest_load AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY series_id, date
      ORDER BY loaded_at DESC, quantity_sold DESC NULLS LAST, price DESC NULLS LAST) AS rn_
    FROM daily_sales) WHERE rn_ = 1),
clean AS (
  SELECT series_id, store_id, product_code, date, price, quantity_sold, revenue,
         is_raining, is_sunny,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
         day_of_week, is_weekend, month, year, loaded_at
  FROM latest_load
  WHERE price IS NOT NULL AND price > 0 AND quantity_sold IS NOT NULL AND quantity_sold >= 0),
series AS (
  SELECT series_id, date AS ds, CAST(quantity_sold AS DOUBLE) AS y
  FROM clean
  WHERE series_id IN (SELECT series_id FROM clean GROUP BY series_id HAVING count(*) >= 30))
"""

INGEST_DAILY_SALES_SQL = "WITH" + CLEAN_SALES_CTE + "SELECT * FROM clean"

TO_SERIES_SQL = "WITH" + CLEAN_SALES_CTE + "SELECT * FROM series"

TIME_SPLIT_SQL = (
    "WITH"
    + CLEAN_SALES_CTE
    + """,
pos AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ds) AS position,
         count(*) OVER (PARTITION BY series_id) AS n_
  FROM series)
SELECT series_id, ds, y, CAST(position AS INTEGER) AS position,
       CASE WHEN position <= floor(0.8 * n_) THEN 'train' ELSE 'test' END AS split
FROM pos
WHERE position <= floor(0.8 * n_) + 7
"""
)

LATEST_PRICE_SQL = (
    "WITH"
    + CLEAN_SALES_CTE
    + """
SELECT series_id, max(date) AS last_date, arg_max(price, date) AS current_price
FROM clean GROUP BY series_id
"""
)

RECENT_HISTORY_SQL = (
    "WITH"
    + CLEAN_SALES_CTE
    + """
SELECT series_id, date, CAST(recency AS INTEGER) AS recency, price, quantity_sold FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS recency FROM clean)
WHERE recency <= 30
"""
)
