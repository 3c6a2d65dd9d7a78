"""The pricing service, morning by morning, each on what was known then.

A morning prices every series from the sales rows loaded by then and appends the
prices to a log that outlives the session. It also checks the day's forecast for
anomalies: a series' detector is fitted on the first morning that prices the
series and kept as a table, which all later mornings use.

Mornings that are due together run together, and a series of one morning is a
series of its own to the operators. So catching up on two weeks takes one plan
instead of fourteen, and gives the same rows as running each morning on its day.
The sales are written once, each row with the mornings on which it counts. Only
its latest rows are copied for each morning; sums over the whole history are taken
where the rows lie, and a detector is fitted on the rows of one morning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from elastica.config import OPTIMIZER_LIMITS
from elastica.operators import anomaly, cleaning, detector, elasticity, forecast, pricing
from elastica.session import spread_by_series, written
from elastica.sources.files import append_new, kept_table

LOG_SCHEMA = (
    "series_id string, issued_at timestamp, current_price double, forecasted_demand double, "
    "optimal_price double, expected_revenue double, anomaly_detected boolean"
)
#: A morning's series are named by its time in this format, followed by the series' own name.
_STAMP = "yyyyMMddHHmmss"
#: Latest rows of a series that forecasts and features of the day need: as many as a series must have to be forecast.
_RECENT = 30


def _for_mornings(rows: DataFrame, mornings: Column) -> DataFrame:
    """A copy of each row for each of its ``mornings``, under that morning's name of the series."""
    copies = rows.withColumn("_morning", F.explode(mornings))
    return copies.withColumn("series_id", F.concat(F.date_format("_morning", _STAMP), "series_id")).drop("_morning")


def _issued_at() -> Column:
    return F.to_timestamp(F.substring("series_id", 1, len(_STAMP)), _STAMP)


def _series() -> Column:
    return F.expr(f"substring(series_id, {len(_STAMP) + 1})")


def _known_sales(raw: DataFrame, times: list[Column]) -> DataFrame:
    """Clean sales with the ``mornings`` on which each row is the latest load of its day.

    ``recent`` are those of them on which it is also one of the series' latest rows, or its first.
    """
    # Of the loads that become known on the same morning, the latest counts until a later morning brings another.
    first_known = F.slice(F.filter(F.array(*times), lambda morning: F.col("loaded_at") <= morning), 1, 1)
    latest = cleaning.latest_loads(_for_mornings(raw, first_known)).withColumn("_from", _issued_at()).withColumn("series_id", _series())
    until = F.lead("_from").over(Window.partitionBy("series_id", "date").orderBy("_from"))
    versions = cleaning.split_loads(spread_by_series(latest).withColumn("_until", until))[0]

    back = Window.partitionBy("series_id").orderBy(F.col("date").desc())
    whole = back.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts = lambda morning: (F.col("_from") <= morning) & (F.col("_until").isNull() | (morning < F.col("_until")))
    place = [F.count_if(counts(t)).over(back.rowsBetween(Window.unboundedPreceding, 0)).alias(f"_place_{i}") for i, t in enumerate(times)]
    rows = [F.count_if(counts(t)).over(whole).alias(f"_rows_{i}") for i, t in enumerate(times)]
    near = lambda i: (F.col(f"_place_{i}") <= _RECENT) | (F.col(f"_place_{i}") == F.col(f"_rows_{i}"))
    return versions.select("*", *place, *rows).select(
        *cleaning.SALES_COLUMNS,
        F.filter(F.array(*times), counts).alias("mornings"),
        F.array_compact(F.array(*[F.when(counts(t) & near(i), t) for i, t in enumerate(times)])).alias("recent"),
    )


def run_mornings(raw: DataFrame, policies: DataFrame, mornings: Sequence[str], home: str) -> DataFrame:
    """Price the ``mornings`` that the log under ``home`` lacks, and return the whole log.

    ``mornings`` are times such as ``2024-12-18 07:00:00``, at most one a day.
    Mornings that are logged already are skipped; a new one must be later than
    those, since detectors are fitted in that order.
    """
    spark = raw.sparkSession
    log = append_new(spark.createDataFrame([], LOG_SCHEMA), f"{home}/log", ["series_id", "issued_at"])
    logged = {row[0] for row in log.select(F.date_format("issued_at", "yyyy-MM-dd HH:mm:ss")).distinct().collect()}
    due = sorted(set(mornings) - logged)
    if len({morning[:10] for morning in due}) < len(due):
        raise ValueError("there can be only one morning a day")
    if not due:
        return log
    if logged and due[0] < max(logged):
        raise ValueError(f"{due[0]} is earlier than the latest morning in the log, {max(logged)}")

    times = [F.to_timestamp(F.lit(morning)) for morning in due]
    known = written(_known_sales(raw, times), "known-sales")
    recent = _for_mornings(known.where(F.size("recent") > 0), F.col("recent"))
    series = cleaning.to_series(recent)
    today = forecast.seasonal_naive(series).where(F.col("date") == F.to_date(_issued_at()))
    # The forecast repeats the last season; its bounds would need the whole history, and the log has none.
    today = written(today.select("series_id", "date", "forecast"), "forecasts-of-the-day")
    slopes = elasticity.elasticity_with_weather(_for_mornings(known, F.col("mornings")))
    inputs = pricing.pricing_inputs(
        cleaning.latest_price(recent), today, slopes, _for_mornings(policies, F.array(*times)), OPTIMIZER_LIMITS
    )
    priced = written(pricing.optimize_price(inputs).join(today.select("series_id", "date", "forecast"), "series_id"), "priced")

    detectors = _detectors(known, priced, f"{home}/detectors")
    candidates = priced.select("series_id", F.col("date").alias("ds"), F.col("forecast").alias("y"))
    features = anomaly.candidate_features(series, candidates)
    verdicts = detector.judge_by_neighbours(features.withColumn("series_id", _series()), detectors)
    rows = priced.withColumn("issued_at", _issued_at()).withColumn("series_id", _series()).join(
        verdicts.select("series_id", F.col("ds").alias("date"), "is_anomaly"), ["series_id", "date"], "left"
    )
    rows = rows.select(
        "series_id", "issued_at", "current_price", F.col("forecast").alias("forecasted_demand"), "optimal_price", "expected_revenue",
        F.coalesce("is_anomaly", F.lit(False)).alias("anomaly_detected"),
    )
    return append_new(rows, f"{home}/log", ["series_id", "issued_at"])


def _detectors(known: DataFrame, priced: DataFrame, path: str) -> DataFrame:
    """All kept detectors, after fitting those of series that are priced for the first time."""
    first = priced.groupBy(_series().alias("series_id")).agg(F.min(_issued_at()).alias("_first"))

    def fitted(chosen: DataFrame) -> DataFrame:
        rows = known.join(chosen, "series_id").where(F.array_contains("mornings", F.col("_first")))
        return detector.fit_neighbours(cleaning.to_series(rows))

    kept = kept_table(fitted(first), path)
    fitted(first.join(kept, "series_id", "left_anti")).write.mode("append").parquet(path)
    return kept_table(kept, path)
