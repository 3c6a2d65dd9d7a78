"""Demand forecasts per series and their summaries.

``seasonal_naive`` is pure column work: one window pass over each series
(positions and the seasonal difference), one aggregation that keeps only the
last season, and an ``explode`` over the horizon. The learned forecasters
(ARIMA, exponential smoothing) run one series per group in
``applyInPandas``; a series is bounded by its number of days, so a group
never grows with the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from elastica.config import ForecastSettings
from elastica.functions.columns import normal_z
from elastica.operators.cleaning import CLEAN_SALES_CTE
from elastica.schemas import FORECAST
from elastica.session import ship_library, spread_by_series

KNOWN_MODELS = ("auto_arima", "auto_ets", "seasonal_naive")
FORECAST_COLUMNS = [f.name for f in FORECAST.fields]
#: Half-width of a missing interval, in standard deviations of the series' forecasts.
FALLBACK_WIDTH = 1.645 * 0.2


def seasonal_naive(series: DataFrame, settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """Repeat the last season; half-width ``z * s * sqrt(floor((h - 1) / m) + 1)``.

    ``s^2`` is the mean squared seasonal difference ``y(t) - y(t - m)``.
    Positions count rows, so calendar gaps are ignored.
    """
    m, h = settings.season, settings.horizon
    z = normal_z(settings.level)
    w = Window.partitionBy("series_id").orderBy("ds")
    staged = (
        series.withColumn("_pos", F.row_number().over(w))
        .withColumn("_n", F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("_d", F.col("y") - F.lag("y", m).over(w))
    )
    last = staged.groupBy("series_id").agg(
        F.max("ds").alias("_last"),
        F.avg(F.col("_d") * F.col("_d")).alias("_s2"),
        F.array_sort(
            F.collect_list(
                F.when(
                    F.col("_pos") > F.col("_n") - m,
                    F.struct((F.col("_pos") - F.col("_n") + m).alias("j"), F.col("y").alias("y")),
                )
            )
        ).alias("_season"),
    )
    steps = last.select("*", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"))
    idx = F.pmod(F.col("step") - 1, F.lit(m))
    half = F.lit(z) * F.sqrt(F.col("_s2")) * F.sqrt(F.floor((F.col("step") - 1) / m) + 1.0)
    value = F.element_at(F.col("_season"), (idx + 1).cast("int"))["y"]
    return steps.select(
        "series_id",
        F.col("step").cast("int").alias("step"),
        F.date_add("_last", F.col("step")).alias("date"),
        value.alias("forecast"),
        (value - half).alias("lower_bound"),
        (value + half).alias("upper_bound"),
        F.lit("seasonal_naive").alias("model"),
    )


def resolve_model(models: Sequence[str]) -> str:
    """The first known model name; unknown names are skipped, none left is an error."""
    for name in models:
        if name in KNOWN_MODELS:
            return name
    raise ValueError(f"no known forecasting model in {list(models)}; known: {list(KNOWN_MODELS)}")


def demand_forecast(
    series: DataFrame,
    models: Sequence[str] = ("auto_arima",),
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Forecast every series with the first known model of ``models``.

    Only that model is fitted. Settings are validated when constructed, so a
    bad horizon or level fails before any data is read.
    """
    name = resolve_model(models)
    if name == "seasonal_naive":
        return seasonal_naive(series, settings)
    return learned_forecast(series, name, settings)


def learned_forecast(series: DataFrame, name: str, settings: ForecastSettings) -> DataFrame:
    """Fit ARIMA or ETS per series; a series whose fit fails gives no rows."""
    from elastica.kernels import arima, ets

    m, level = settings.season, settings.level
    if name == "auto_ets":
        several = lambda histories, horizon: ets.forecast_many([h["y"].to_numpy(dtype=float) for h in histories], horizon, m, level)
        return forecast_rows(attempt_together(series, several, name, settings))

    def forecaster(history: pd.DataFrame, horizon: int):
        return arima.forecast_series(history["y"].to_numpy(dtype=float), horizon, m, level)[:3]

    return forecast_rows(attempt_forecasts(series, forecaster, name, settings))


#: A caller's forecaster: takes one series' history (``ds``, ``y``, by date) and the horizon, and returns
#: one forecast per step, or a tuple of forecasts, lower bounds and upper bounds.
Forecaster = Callable[[pd.DataFrame, int], Sequence[float] | tuple[Sequence[float], Sequence[float], Sequence[float]]]


def attempt_forecasts(
    series: DataFrame, forecaster: Forecaster, model: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Run any forecaster on every series: forecast rows, and one row with a ``reason`` per failed series.

    A series fails alone, if its forecaster raises or returns too few steps or
    a value that is not finite. Missing bounds are filled as by
    ``fallback_interval``. Write the result before using both ``forecast_rows``
    and ``failed_series``, or every model is fitted twice.
    """
    h = settings.horizon

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        history = pdf[["ds", "y"]].sort_values("ds", ignore_index=True)
        try:
            found = forecaster(history, h)
        except Exception as error:  # whatever a caller's forecaster raises fails this series only
            found = error
        return _attempt(pdf["series_id"].iloc[0], history, found, h, model)

    ship_library(series.sparkSession)
    rows = spread_by_series(series.select("series_id", "ds", "y"))
    return rows.groupBy("series_id").applyInPandas(per_series, _ATTEMPTS)


#: Forecast rows, or one row with the reason why a series has none.
_ATTEMPTS = StructType([*FORECAST.fields, StructField("reason", StringType())])


def _attempt(name: str, history: pd.DataFrame, found, h: int, model: str) -> pd.DataFrame:
    """Rows of one series from what its forecaster returned or raised."""
    try:
        if isinstance(found, Exception):
            raise found
        mean, lower, upper = found[:3] if isinstance(found, tuple) else (found, None, None)
        mean = np.asarray(mean, dtype=float)
        if len(mean) != h:
            raise ValueError(f"{len(mean)} forecasts for {h} steps")
        half = FALLBACK_WIDTH * mean.std()
        lower = mean - half if lower is None else np.asarray(lower, dtype=float)
        upper = mean + half if upper is None else np.asarray(upper, dtype=float)
        if not np.isfinite([mean, lower, upper]).all():
            raise ValueError("a forecast or bound is not finite")
        last = pd.Timestamp(history["ds"].iloc[-1])
        dates = [(last + pd.Timedelta(days=s)).date() for s in range(1, h + 1)]
        steps = np.arange(1, h + 1, dtype="int32")
        rows = pd.DataFrame({"step": steps, "date": dates, "forecast": mean, "lower_bound": lower, "upper_bound": upper, "reason": None})
    except Exception as error:
        rows = pd.DataFrame({**dict.fromkeys(FORECAST_COLUMNS), "reason": [f"{type(error).__name__}: {error}"]})
    return rows.assign(series_id=name, model=model).reindex(columns=[*FORECAST_COLUMNS, "reason"])


#: Series that a task holds and fits at once.
TOGETHER = 32


def attempt_together(
    series: DataFrame, fit: Callable[[list[pd.DataFrame], int], list], model: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Like :func:`attempt_forecasts`, for a ``fit`` that is faster for several series than for each alone.

    It gets a list of histories and returns a list with a forecast, or the error, for each.
    """
    h = settings.horizon

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for held in _whole_series(batches, TOGETHER):
            for (name, history), found in zip(held, fit([history for _, history in held], h)):
                yield _attempt(name, history, found, h, model)

    ship_library(series.sparkSession)
    rows = spread_by_series(series.select("series_id", "ds", "y")).sortWithinPartitions("series_id", "ds")
    return rows.mapInPandas(per_task, _ATTEMPTS)


def _whole_series(batches: Iterator[pd.DataFrame], most: int) -> Iterator[list[tuple[str, pd.DataFrame]]]:
    """Up to ``most`` series at a time from rows sorted by series; a series may span several batches."""
    held: dict[str, list[pd.DataFrame]] = {}
    joined = lambda: [(name, pd.concat(parts, ignore_index=True)) for name, parts in held.items()]
    for batch in batches:
        for name, rows in batch.groupby("series_id", sort=False):
            if name not in held and len(held) == most:
                yield joined()
                held.clear()
            held.setdefault(name, []).append(rows[["ds", "y"]])
    if held:
        yield joined()


def forecast_rows(attempts: DataFrame) -> DataFrame:
    return attempts.filter(F.col("reason").isNull()).select(*FORECAST_COLUMNS)


def failed_series(attempts: DataFrame) -> DataFrame:
    return attempts.filter(F.col("reason").isNotNull()).select("series_id", "model", "reason")


def weekday_mean(history: pd.DataFrame, horizon: int) -> list[float]:
    """Forecaster: the mean of the latest four rows on the same weekday, or of all of them if fewer."""
    days = pd.to_datetime(history["ds"])
    recent = history["y"].groupby(days.dt.weekday).apply(lambda y: y.tail(4).mean())
    return [float(recent[(days.iloc[-1].weekday() + step) % 7]) for step in range(1, horizon + 1)]


def fallback_interval(forecast: DataFrame) -> DataFrame:
    """Fill missing bounds with ``forecast ± 1.645 * 0.2 * sd`` of the series' forecast path."""
    sd = F.stddev_pop("forecast").over(Window.partitionBy("series_id"))
    half = F.lit(FALLBACK_WIDTH) * sd
    return forecast.select(
        "series_id",
        "step",
        "forecast",
        F.coalesce(F.col("lower_bound"), F.col("forecast") - half).alias("lower_bound"),
        F.coalesce(F.col("upper_bound"), F.col("forecast") + half).alias("upper_bound"),
    )


def forecast_summary(forecast: DataFrame) -> DataFrame:
    return forecast.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("horizon"),
        F.avg("forecast").alias("mean_forecast"),
        F.stddev_pop("forecast").alias("std_forecast"),
        F.avg(F.col("upper_bound") - F.col("lower_bound")).alias("mean_width"),
    )


def interval_width_stats(forecast: DataFrame) -> DataFrame:
    width = F.col("upper_bound") - F.col("lower_bound")
    return forecast.groupBy("series_id").agg(
        F.avg(width).alias("mean_width"),
        F.median(width).alias("median_width"),
        F.min(width).alias("min_width"),
        F.max(width).alias("max_width"),
        F.stddev_pop(width).alias("std_width"),
    )


def forecast_accuracy(test: DataFrame, forecast: DataFrame) -> DataFrame:
    """MAE, RMSE, MAPE and both sMAPE forms of a forecast against held-out rows.

    ``smape`` keeps the service's historical doubled form (range 0 to 400);
    ``smape_standard`` is the usual one. A metric with no qualifying row is null.
    """
    joined = test.select("series_id", F.col("ds").alias("date"), "y").join(
        forecast.select("series_id", "date", "forecast"), ["series_id", "date"], "left"
    )
    e = F.abs(F.col("y") - F.col("forecast"))
    denom = F.abs(F.col("y")) + F.abs(F.col("forecast"))
    return joined.groupBy("series_id").agg(
        F.count("forecast").alias("n_matched"),
        F.avg(e).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.lit(100.0) * F.avg(F.when(F.col("y") != 0, e / F.abs(F.col("y"))))).alias("mape"),
        (F.lit(100.0) * F.avg(F.when(denom != 0, 4.0 * e / denom))).alias("smape"),
        (F.lit(100.0) * F.avg(F.when(denom != 0, 2.0 * e / denom))).alias("smape_standard"),
    )


def holdout_accuracy(series: DataFrame, horizon: int = 7) -> DataFrame:
    """Train on the first 80% of each series, forecast, and score the next ``horizon`` rows."""
    from elastica.operators.cleaning import time_split

    split = time_split(series, horizon=horizon)
    train = split.filter(F.col("split") == "train").select("series_id", "ds", "y")
    test = split.filter(F.col("split") == "test").select("series_id", "ds", "y")
    fc = seasonal_naive(train, ForecastSettings(horizon=horizon))
    return forecast_accuracy(test, fc)


COMPARED_MODELS = ("seasonal_naive", "auto_arima", "auto_ets")


def model_comparison(series: DataFrame, models: Sequence[str] = COMPARED_MODELS, horizon: int = 7) -> DataFrame:
    """Holdout accuracy of several forecasters per series, ranked by MAE, to pick one per series.

    Every model is trained on the same first 80% of each series and scored on
    the next ``horizon`` rows. ``rank`` 1 (``is_best``) is the lowest MAE;
    ties and series a model could not score go to the model named first.
    """
    from functools import reduce

    from elastica.operators.cleaning import time_split

    split = time_split(series, horizon=horizon)
    train = split.filter(F.col("split") == "train").select("series_id", "ds", "y")
    test = split.filter(F.col("split") == "test").select("series_id", "ds", "y")
    settings = ForecastSettings(horizon=horizon)
    scored = []
    for order, name in enumerate(models):
        resolve_model([name])
        acc = forecast_accuracy(test, demand_forecast(train, [name], settings))
        scored.append(
            acc.select(
                "series_id",
                F.lit(name).alias("model"),
                F.lit(order).alias("_order"),
                "n_matched",
                "mae",
                "rmse",
                "smape_standard",
            )
        )
    table = reduce(DataFrame.unionByName, scored)
    w = Window.partitionBy("series_id").orderBy(F.col("mae").asc_nulls_last(), F.col("_order"))
    ranked = table.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select(
        "series_id", "model", "n_matched", "mae", "rmse", "smape_standard", "rank", (F.col("rank") == 1).alias("is_best")
    )


# Reference SQL (DuckDB) of the seasonal naive forecast and what reads it.
_SNAIVE_CTE = """,
pos AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ds) AS p_,
         count(*) OVER (PARTITION BY series_id) AS n_,
         y - lag(y, 7) OVER (PARTITION BY series_id ORDER BY ds) AS d_
  FROM series),
st AS (SELECT series_id, max(ds) AS last_, avg(d_ * d_) AS s2_ FROM pos GROUP BY series_id),
steps AS (SELECT range AS step FROM range(1, 8)),
snaive AS (
  SELECT st.series_id, CAST(steps.step AS INTEGER) AS step,
         CAST(st.last_ + CAST(steps.step AS INTEGER) AS DATE) AS date,
         pos.y AS forecast,
         pos.y - 1.6448536269514722 * sqrt(s2_) * sqrt(floor((steps.step - 1) / 7) + 1) AS lower_bound,
         pos.y + 1.6448536269514722 * sqrt(s2_) * sqrt(floor((steps.step - 1) / 7) + 1) AS upper_bound,
         'seasonal_naive' AS model
  FROM st CROSS JOIN steps
  JOIN pos ON pos.series_id = st.series_id AND pos.p_ = pos.n_ - 7 + 1 + (steps.step - 1) % 7)
"""

SEASONAL_NAIVE_SQL = "WITH" + CLEAN_SALES_CTE + _SNAIVE_CTE + "SELECT * FROM snaive"

FORECAST_SUMMARY_SQL = (
    "WITH"
    + CLEAN_SALES_CTE
    + _SNAIVE_CTE
    + """
SELECT series_id, count(*) AS horizon, avg(forecast) AS mean_forecast,
       stddev_pop(forecast) AS std_forecast, avg(upper_bound - lower_bound) AS mean_width
FROM snaive GROUP BY series_id
"""
)

INTERVAL_WIDTH_STATS_SQL = (
    "WITH"
    + CLEAN_SALES_CTE
    + _SNAIVE_CTE
    + """
SELECT series_id, avg(upper_bound - lower_bound) AS mean_width,
       median(upper_bound - lower_bound) AS median_width,
       min(upper_bound - lower_bound) AS min_width, max(upper_bound - lower_bound) AS max_width,
       stddev_pop(upper_bound - lower_bound) AS std_width
FROM snaive GROUP BY series_id
"""
)

FORECAST_ACCURACY_SQL = (
    "WITH"
    + CLEAN_SALES_CTE
    + """,
sp AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ds) AS position,
         count(*) OVER (PARTITION BY series_id) AS cnt_
  FROM series),
train AS (SELECT series_id, ds, y FROM sp WHERE position <= floor(0.8 * cnt_)),
test AS (SELECT series_id, ds, y FROM sp WHERE position > floor(0.8 * cnt_) AND position <= floor(0.8 * cnt_) + 7)
"""
    + _SNAIVE_CTE.replace("FROM series)", "FROM train)")
    + """
SELECT t.series_id, count(f.forecast) AS n_matched, avg(abs(t.y - f.forecast)) AS mae,
       sqrt(avg(abs(t.y - f.forecast) ^ 2)) AS rmse,
       100.0 * avg(CASE WHEN t.y != 0 THEN abs(t.y - f.forecast) / abs(t.y) END) AS mape,
       100.0 * avg(CASE WHEN abs(t.y) + abs(f.forecast) != 0
                   THEN 4 * abs(t.y - f.forecast) / (abs(t.y) + abs(f.forecast)) END) AS smape,
       100.0 * avg(CASE WHEN abs(t.y) + abs(f.forecast) != 0
                   THEN 2 * abs(t.y - f.forecast) / (abs(t.y) + abs(f.forecast)) END) AS smape_standard
FROM test t LEFT JOIN snaive f ON t.series_id = f.series_id AND t.ds = f.date
GROUP BY t.series_id
"""
)

WEEKDAY_MEAN_SQL = (
    "WITH"
    + CLEAN_SALES_CTE
    + """,
ranked AS (
  SELECT series_id, isodow(ds) AS dow, y, row_number() OVER (PARTITION BY series_id, isodow(ds) ORDER BY ds DESC) AS back
  FROM series),
means AS (SELECT series_id, dow, avg(y) AS forecast FROM ranked WHERE back <= 4 GROUP BY series_id, dow),
steps AS (
  SELECT series_id, CAST(range AS INTEGER) AS step, CAST(max(ds) + CAST(range AS INTEGER) AS DATE) AS date
  FROM series CROSS JOIN range(1, 8) GROUP BY series_id, range),
path AS (
  SELECT s.series_id, s.step, s.date, m.forecast, count(*) OVER (PARTITION BY s.series_id) AS found,
         stddev_pop(m.forecast) OVER (PARTITION BY s.series_id) AS sd
  FROM steps s JOIN means m ON m.series_id = s.series_id AND m.dow = isodow(s.date))
SELECT series_id, step, date, forecast, forecast - 1.645 * 0.2 * sd AS lower_bound,
       forecast + 1.645 * 0.2 * sd AS upper_bound, 'weekday_mean' AS model
FROM path WHERE found = 7
"""
)

FALLBACK_INTERVAL_SQL = (
    "WITH"
    + CLEAN_SALES_CTE
    + _SNAIVE_CTE
    + """
SELECT series_id, step, forecast,
       forecast - 1.645 * 0.2 * stddev_pop(forecast) OVER (PARTITION BY series_id) AS lower_bound,
       forecast + 1.645 * 0.2 * stddev_pop(forecast) OVER (PARTITION BY series_id) AS upper_bound
FROM snaive
"""
)
