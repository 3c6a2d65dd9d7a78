"""Demand anomaly detection per series.

Features are window functions over each series (trailing row frames, lag,
position); standardisation is a model table of per-series means and
spreads joined back on the key. Detectors (kNN distance, local outlier
factor, isolation forest) score the points of one series inside a grouped
Arrow task, which works out the same features from the series' values; thresholds are the ``1 - contamination`` percentile of the
training scores with linear interpolation, and a score above it is an
anomaly.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from elastica.config import AnomalySettings
from elastica.session import ship_library, spread_by_series

ROLLING_WINDOWS = (3, 7, 14)


def feature_names(windows=ROLLING_WINDOWS) -> list[str]:
    names = ["y"]
    for w in windows:
        names += [f"mean_{w}", f"std_{w}", f"dev_{w}"]
    return names + ["diff_1", "cycle_pos"]


FEATURES = feature_names()
Z_FEATURES = [f"z_{c}" for c in FEATURES]


def _finite(c: F.Column) -> F.Column:
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")), F.lit(0.0)).otherwise(c)


def rolling_features(series: DataFrame, windows=ROLLING_WINDOWS) -> DataFrame:
    """Twelve features per series row: level, trailing means, spreads, deviations, change, weekly position.

    Frames count rows and include the current one; the first rows use what is
    available. ``cycle_pos`` counts days from the series' first date, mod 7.
    """
    w = Window.partitionBy("series_id").orderBy("ds")
    first = F.min("ds").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    # Spark works out a window expression again for every place that uses it, so each gets a name first.
    named = [F.lag("y", 1).over(w).alias("_before"), first.alias("_first")]
    cols = [F.col("series_id"), F.col("ds"), F.col("y")]
    for k in windows:
        frame = w.rowsBetween(1 - k, 0)
        named += [F.avg("y").over(frame).alias(f"_mean_{k}"), F.stddev_samp("y").over(frame).alias(f"_std_{k}")]
        cols += [
            _finite(F.col(f"_mean_{k}")).alias(f"mean_{k}"),
            _finite(F.coalesce(F.col(f"_std_{k}"), F.lit(0.0))).alias(f"std_{k}"),
            _finite(F.col("y") - F.col(f"_mean_{k}")).alias(f"dev_{k}"),
        ]
    cols.append(_finite(F.coalesce(F.col("y") - F.col("_before"), F.lit(0.0))).alias("diff_1"))
    cols.append(F.pmod(F.datediff("ds", "_first"), F.lit(7)).cast("int").alias("cycle_pos"))
    return series.select("series_id", "ds", "y", *named).select(*cols)


def features_of_values(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The columns of :func:`rolling_features` for one series' values in order of date and their weekly positions.

    Each frame is summed from its oldest row on, as Spark does, so the results are the same to the last digit.
    """
    y = np.asarray(values, dtype=float)
    columns = [y]
    for k in ROLLING_WINDOWS:
        there, total, centre, squares = np.zeros((4, len(y)))
        for back in range(min(k, len(y)) - 1, -1, -1):
            value = y[: len(y) - back]
            there[back:] += 1.0
            total[back:] += value
            delta = value - centre[back:]
            step = delta / there[back:]
            centre[back:] += step
            squares[back:] += delta * (delta - step)
        mean = total / there
        columns += [mean, np.sqrt(squares / np.maximum(there - 1.0, 1.0)), y - mean]
    features = np.column_stack([*columns, np.diff(y, prepend=y[:1]), positions])
    features[:, 1:] = np.where(np.isfinite(features[:, 1:]), features[:, 1:], 0.0)
    return features


def scaler_of_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and spreads of :func:`fit_scaler` for the features of one series' rows.

    The squares are summed row by row, as Spark does: in the last digit a forest may tell points apart.
    """
    centre = np.zeros(points.shape[1])
    deltas, steps = np.empty((2, *points.shape))
    for there, point, delta, step in zip(np.arange(1.0, len(points) + 1)[:, None], points, deltas, steps):
        np.subtract(point, centre, out=delta)
        np.divide(delta, there, out=step)
        np.add(centre, step, out=centre)
    spreads = np.sqrt(np.cumsum(deltas * (deltas - steps), axis=0)[-1] / len(points))
    return np.cumsum(points, axis=0)[-1] / len(points), np.where(spreads == 0, 1.0, spreads)


@dataclass(frozen=True)
class SeriesPoints:
    """One series in order of date: its values and their standardised features, with the scaler of the training rows."""

    series_id: str
    days: np.ndarray
    values: np.ndarray
    positions: np.ndarray
    train: np.ndarray
    points: np.ndarray
    means: np.ndarray
    spreads: np.ndarray


def fit_each_series(
    series: DataFrame, fit: Callable[[SeriesPoints], dict[str, object] | None], schema: str, min_train: int
) -> DataFrame:
    """Run ``fit`` on the rolling features of every series with at least ``min_train`` training rows.

    ``series`` may mark the training rows as ``_train``; otherwise all are. Only dates and values
    move to the tasks: a series' features are twelve times as large and follow from them there.
    ``fit`` returns the columns of ``schema`` as arrays, or nothing.
    """
    columns = [part.split()[0] for part in schema.split(", ")]

    def per_series(rows: pa.Table) -> pa.Table:
        order = np.argsort(rows["day"].to_numpy(), kind="stable")
        day, y, train = (rows[name].to_numpy()[order] for name in ("day", "y", "_train"))
        found = None
        if train.sum() >= min_train:
            positions = (day - day[0]) % 7
            features = features_of_values(y, positions)
            means, spreads = scaler_of_points(features[train])
            name = rows["series_id"][0].as_py()
            found = fit(SeriesPoints(name, day, y, positions, train, (features - means) / spreads, means, spreads))
        return pa.Table.from_pydict(found or {name: [] for name in columns}, schema=arrow_schema)

    arrow_schema = to_arrow_schema(T._parse_datatype_string(schema))
    ship_library(series.sparkSession)
    train = F.col("_train") if "_train" in series.columns else F.lit(True)
    rows = series.select("series_id", F.unix_date("ds").alias("day"), F.col("y").cast("double").alias("y"), train.alias("_train"))
    return spread_by_series(rows).groupBy("series_id").applyInArrow(per_series, schema)


def fit_scaler(features: DataFrame) -> DataFrame:
    """Model table: per-series mean and population sd of every feature (sd 0 becomes 1)."""
    aggs = []
    for c in FEATURES:
        aggs.append(F.avg(F.col(c).cast("double")).alias(f"m_{c}"))
        aggs.append(F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}"))
    fitted = features.groupBy("series_id").agg(*aggs)
    return fitted.select(
        "series_id",
        *[F.col(f"m_{c}") for c in FEATURES],
        *[F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}")).alias(f"s_{c}") for c in FEATURES],
    )


def apply_scaler(features: DataFrame, scaler: DataFrame, keep: list[str] | None = None) -> DataFrame:
    joined = features.join(scaler, "series_id")
    z = [((F.col(c).cast("double") - F.col(f"m_{c}")) / F.col(f"s_{c}")).alias(f"z_{c}") for c in FEATURES]
    extra = [F.col(c) for c in (keep or [])]
    return joined.select("series_id", "ds", *extra, *z)


SCORE_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("is_anomaly", T.BooleanType()),
    ]
)


def series_seed(series_id: str, seed: int) -> int:
    return (zlib.crc32(series_id.encode("utf-8")) ^ (seed * 2654435761)) & 0xFFFFFFFF


def _score_groups(series: DataFrame, method: str, settings: AnomalySettings, min_train: int) -> DataFrame:
    """Run a detector per series; ``_train`` marks rows that fit it, the rest are scored.

    Training rows are scored by the same detector (never their own
    neighbour); the threshold comes from the training scores. When every row
    is a training row, every row is returned; otherwise only the others.
    """
    q = 100.0 * (1.0 - settings.contamination)

    def score(rows: SeriesPoints) -> dict[str, object]:
        train, other = rows.points[rows.train], rows.points[~rows.train]
        if method == "knn":
            from elastica.kernels.neighbours import knn_scores

            train_scores, other_scores = knn_scores(train, settings.knn_k, other if len(other) else None)
        elif method == "lof":
            from elastica.kernels.neighbours import lof_scores

            train_scores, other_scores = lof_scores(train, settings.lof_k), None
        else:
            from elastica.kernels.iforest import isolation_scores

            seed = series_seed(rows.series_id, settings.seed)
            train_scores, other_scores = isolation_scores(
                train, seed, settings.n_trees, settings.max_samples, other if len(other) else None
            )
        threshold = float(np.percentile(train_scores, q))
        chosen, scores = (~rows.train, other_scores) if len(other) else (rows.train, train_scores)
        return {
            "series_id": [rows.series_id] * len(scores),
            "day": rows.days[chosen],
            "y": rows.values[chosen],
            "score": scores,
            "threshold": np.full(len(scores), threshold),
            "is_anomaly": scores > threshold,
        }

    schema = "series_id string, day int, y double, score double, threshold double, is_anomaly boolean"
    scored = fit_each_series(series, score, schema, min_train)
    return scored.select("series_id", F.date_from_unix_date("day").alias("ds"), "y", "score", "threshold", "is_anomaly")


def detect(series: DataFrame, method: str = "knn", settings: AnomalySettings = AnomalySettings()) -> DataFrame:
    """Score every row of every series with one detector fitted on the whole series."""
    min_rows = {"knn": settings.knn_k + 1, "lof": settings.lof_k + 1, "iforest": 2}[method]
    return _score_groups(series.select("series_id", "ds", "y"), method, settings, min_rows)


def anomaly_knn(series: DataFrame, settings: AnomalySettings = AnomalySettings()) -> DataFrame:
    return detect(series, "knn", settings)


def anomaly_lof(series: DataFrame, settings: AnomalySettings = AnomalySettings()) -> DataFrame:
    return detect(series, "lof", settings)


def anomaly_iforest(series: DataFrame, settings: AnomalySettings = AnomalySettings()) -> DataFrame:
    return detect(series, "iforest", settings)


def label_after(
    series: DataFrame,
    train_flag: F.Column,
    method: str = "knn",
    settings: AnomalySettings = AnomalySettings(),
    min_train: int = 6,
) -> DataFrame:
    """Fit on rows where ``train_flag`` holds and label the other rows.

    Features are computed over the whole series; the scaler, the neighbours
    (or trees) and the threshold come from the training rows only.
    """
    return _score_groups(series.select("series_id", "ds", "y", train_flag.alias("_train")), method, settings, min_train)


def anomaly_labels(
    series: DataFrame,
    cutoff: str = "2024-10-01",
    method: str = "knn",
    settings: AnomalySettings = AnomalySettings(),
) -> DataFrame:
    """Label rows dated on or after ``cutoff`` against a detector fitted before it.

    Series with no row after the cutoff give no rows.
    """
    flag = F.col("ds") < F.to_date(F.lit(cutoff))
    has_after = series.groupBy("series_id").agg(F.max("ds").alias("_last")).filter(
        F.col("_last") >= F.to_date(F.lit(cutoff))
    )
    return label_after(series.join(has_after.select("series_id"), "series_id", "left_semi"), flag, method, settings)


def check_candidate(
    series: DataFrame, method: str = "knn", settings: AnomalySettings = AnomalySettings()
) -> DataFrame:
    """Label each series' newest row against a detector fitted on all its earlier rows."""
    newest = F.max("ds").over(Window.partitionBy("series_id"))
    return label_after(series, F.col("ds") < newest, method, settings)


def anomaly_summary(scores: DataFrame) -> DataFrame:
    agg = scores.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("is_anomaly").alias("n_anomalies"),
        F.array_sort(F.collect_list(F.when(F.col("is_anomaly"), F.col("ds")))).alias("anomaly_dates"),
    )
    return agg.select(
        "series_id",
        "n_rows",
        "n_anomalies",
        F.when(F.col("n_rows") > 0, F.lit(100.0) * F.col("n_anomalies") / F.col("n_rows"))
        .otherwise(F.lit(0.0))
        .alias("anomaly_pct"),
        "anomaly_dates",
    )


def with_candidate(series: DataFrame, candidates: DataFrame) -> DataFrame:
    """Append one candidate value per series (``series_id, ds, y``) after its history."""
    return series.select("series_id", "ds", "y").unionByName(candidates.select("series_id", "ds", "y"))


def candidate_features(series: DataFrame, candidates: DataFrame) -> DataFrame:
    """:func:`rolling_features` of one later value per series, without working out those of its history.

    They depend on the rows of the longest window, and on the first date alone.
    """
    of_series = Window.partitionBy("series_id")
    back = F.row_number().over(of_series.orderBy(F.col("ds").desc()))
    near = series.select("series_id", "ds", "y", back.alias("_back"), F.min("ds").over(of_series).alias("_first"))
    needed = near.where((F.col("_back") < max(ROLLING_WINDOWS)) | (F.col("ds") == F.col("_first")))
    return rolling_features(with_candidate(needed, candidates)).join(candidates.select("series_id", "ds"), ["series_id", "ds"], "left_semi")
