"""Score arriving daily demand against each series' fitted detector.

The model is fitted in batch on rows before a cutoff: a table of kNN
detectors, plus a seed of the last training values. The stream keeps, per series, only the last 13 values
and the last accepted date (``applyInPandasWithState``), enough for the
14-row rolling features; a row dated on or before the last accepted date is
``late`` and not scored. Of several copies of a series-day the one loaded
first counts, wherever it stands in its file; the state also remembers the days
that arrived within the lateness limit, so that later copies give no row. Each micro-batch then scores its rows
with the kept detectors of their series.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from elastica.config import AnomalySettings
from elastica.operators import anomaly, detector
from elastica.schemas import DAILY_SALES
from elastica.session import ship_library

HISTORY = 13
#: Groups of series. Detectors lie in a folder for each, so that a batch reads only those it needs, and the
#: state function is called once for each, since a call costs far more than a series.
BUCKETS = 256
#: Training rows that a threshold needs.
MIN_TRAIN = 6
_EPOCH = dt.date(1970, 1, 1)

FEATURE_ROW = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("quantity_sold", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in anomaly.FEATURES]
)

RESULT = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("quantity_sold", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("is_anomaly", T.BooleanType()),
    ]
)

#: What is remembered of each series of a bucket, as JSON: see ``_accepted``.
STATE = "series string"


def _bucket() -> F.Column:
    return F.pmod(F.crc32("series_id"), F.lit(BUCKETS)).cast("int")


def fit_stream_model(series: DataFrame, cutoff: str, model_dir: str, settings: AnomalySettings = AnomalySettings()):
    """Write the detector tables fitted on rows before ``cutoff``; returns their paths."""
    train = series.filter(F.col("ds") < F.to_date(F.lit(cutoff)))
    detectors = detector.fit_neighbours(train, settings, min_train=1)
    # A few training rows give distances, but no threshold to judge them by.
    detectors = detectors.withColumn("threshold", F.when(F.size("history") >= MIN_TRAIN, F.col("threshold")))
    w = Window.partitionBy("series_id").orderBy(F.col("ds").desc())
    seeds = (
        train.withColumn("_back", F.row_number().over(w))
        .groupBy("series_id")
        .agg(
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.array_sort(F.collect_list(F.when(F.col("_back") <= HISTORY, F.struct(F.col("ds"), F.col("y"))))).alias(
                "_tail"
            ),
        )
        .select("series_id", "first_ds", "last_ds", F.transform("_tail", lambda s: s["y"]).alias("seed_values"))
    )
    paths = {name: f"{model_dir}/{name}" for name in ("detectors", "seeds")}
    dealt = detectors.withColumn("bucket", _bucket()).repartition("bucket")
    dealt.write.mode("overwrite").partitionBy("bucket").parquet(paths["detectors"])
    seeds.write.mode("overwrite").parquet(paths["seeds"])
    return paths


def _accepted(arrived: list, held: list | None, lateness_s: int) -> tuple[list[tuple], list]:
    """Result rows of one series' arrivals in order of loading, and what to remember of the series.

    ``held`` is what was remembered before: the last accepted day, the last values and the days seen with their time.
    """
    first = arrived[0]
    if held is None:
        values = [] if first.seed_values is None else [float(v) for v in first.seed_values]
        held = [None if first.last_ds is None else (first.last_ds - _EPOCH).days, values, []]
    last_day, values, seen = held[0], held[1], dict(held[2])
    out, days, new = [], [], []
    for r in arrived:
        day = (r.date - _EPOCH).days
        if day in seen:
            continue
        seen[day] = int(r.loaded_at.timestamp())
        late = last_day is not None and day <= last_day
        out.append((r.series_id, r.date, int(r.quantity_sold), "late" if late else "scored"))
        if not late:
            days.append(day)
            new.append(float(r.quantity_sold))
            last_day = day
    features = iter(())
    if new:
        first_day = days[0] if first.first_ds is None else (first.first_ds - _EPOCH).days
        positions = np.r_[np.zeros(len(values)), (np.array(days) - first_day) % 7]
        features = iter(anomaly.features_of_values(np.array(values + new), positions)[len(values) :].tolist())
    rows = [(*row, *(next(features) if row[3] == "scored" else [None] * len(anomaly.FEATURES))) for row in out]
    oldest = int(arrived[-1].loaded_at.timestamp()) - lateness_s
    return rows, [last_day, (values + new)[-HISTORY:], [pair for pair in seen.items() if pair[1] >= oldest]]


def _stateful(lateness_s: int):
    """State function that gives one row per first arrival of a series-day, for all series of a bucket."""

    def first_arrivals(key, batches: Iterator[pd.DataFrame], state):
        rows = pd.concat(list(batches)).sort_values(["series_id", "loaded_at", "date", "quantity_sold"])
        held = json.loads(state.get[0]) if state.exists else {}
        out = []
        for name, arrived in groupby(rows.itertuples(index=False), attrgetter("series_id")):
            found, held[name] = _accepted(list(arrived), held.get(name), lateness_s)
            out += found
        state.update((json.dumps(held),))
        yield pd.DataFrame(out, columns=[f.name for f in FEATURE_ROW.fields])

    return first_arrivals


def _score_batch(rows: DataFrame, paths: dict, settings: AnomalySettings) -> DataFrame:
    detectors = rows.sparkSession.read.parquet(paths["detectors"])
    scored = rows.filter(F.col("status") == "scored").withColumnRenamed("date", "ds")
    buckets = [row.bucket for row in scored.select(_bucket().alias("bucket")).distinct().collect()]
    needed = detectors.filter(F.col("bucket").isin(buckets)).drop("bucket")
    scores = detector.judge_by_neighbours(scored.select("series_id", "ds", *anomaly.FEATURES), needed, settings)
    scores = scores.select("series_id", "ds", "score", F.when(~F.isnan("threshold"), F.col("threshold")).alias("threshold"))
    judged = (
        scored.select("series_id", "ds", "quantity_sold", "status")
        .join(scores, ["series_id", "ds"], "left")
        .select(
            "series_id",
            F.col("ds").alias("date"),
            "quantity_sold",
            "status",
            "score",
            "threshold",
            (F.col("score") > F.col("threshold")).alias("is_anomaly"),
        )
    )
    late = rows.filter(F.col("status") != "scored").select(
        "series_id",
        "date",
        "quantity_sold",
        "status",
        F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(None).cast("boolean").alias("is_anomaly"),
    )
    return judged.unionByName(late)


def start_anomaly_stream(
    spark: SparkSession,
    source_dir: str,
    paths: dict,
    cutoff: str,
    out_dir: str,
    checkpoint_dir: str,
    settings: AnomalySettings = AnomalySettings(),
    lateness: str = "41 days",
    files_per_batch: int = 1000,
):
    """Process every sales file now in ``source_dir`` and stop; call again to resume.

    Rows of one micro-batch are taken in the order of ``loaded_at``. A copy that
    arrives more than ``lateness`` after the first one may be taken for new.
    """
    ship_library(spark)
    seeds = spark.read.parquet(paths["seeds"])
    stream = (
        spark.readStream.schema(DAILY_SALES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .filter(
            (F.col("date") >= F.to_date(F.lit(cutoff)))
            & F.col("price").isNotNull()
            & (F.col("price") > 0)
            & F.col("quantity_sold").isNotNull()
            & (F.col("quantity_sold") >= 0)
        )
        .select("series_id", "date", "quantity_sold", "loaded_at")
        .join(seeds, "series_id", "left")
    )
    features = stream.withColumn("bucket", _bucket()).groupBy("bucket").applyInPandasWithState(
        _stateful(int(pd.Timedelta(lateness).total_seconds())), FEATURE_ROW, STATE, "append", GroupStateTimeout.NoTimeout
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _score_batch(batch, paths, settings).write.mode("overwrite").parquet(
            f"{out_dir.rstrip('/')}/batch={batch_id:012d}"
        )
        batch.unpersist()

    query = (
        features.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_stream_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(RESULT).option("recursiveFileLookup", "true").parquet(out_dir)
