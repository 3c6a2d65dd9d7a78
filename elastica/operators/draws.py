"""Summaries of posterior draws per series and parameter.

``draws_hdi`` is column work: one aggregation per (series, parameter) keeps
the sorted draws (bounded by chains times draws of one sampler run) and
array functions find the shortest interval. ``draws_diagnostics`` needs
ranks, FFT autocorrelations and Geyer's sequence, so each (series,
parameter) group runs the diagnostics kernel in a pandas task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from elastica.session import ship_library


def draws_hdi(draws: DataFrame, mass: float = 0.95) -> DataFrame:
    """Mean, population sd and the shortest interval holding ``floor(mass * n)`` steps of sorted draws."""
    if not 0.0 < mass < 1.0:
        raise ValueError("mass must lie strictly between 0 and 1")
    agg = draws.groupBy("series_id", "param").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
        F.array_sort(F.collect_list("value")).alias("_x"),
    )
    k = F.floor(F.col("n") * F.lit(mass)).cast("int")
    staged = agg.withColumn("_k", k)
    widths = F.transform(
        F.sequence(F.lit(1), F.greatest(F.col("n").cast("int") - F.col("_k"), F.lit(1))),
        lambda i: F.struct(
            (F.element_at("_x", i + F.col("_k")) - F.element_at("_x", i)).alias("w"), i.alias("i")
        ),
    )
    best = F.array_min(widths)["i"]
    staged = staged.withColumn("_i", best)
    return staged.select(
        "series_id",
        "param",
        "n",
        "mean",
        "std",
        F.element_at("_x", F.col("_i")).alias("hdi_lower"),
        F.element_at("_x", F.col("_i") + F.col("_k")).alias("hdi_upper"),
    )


DIAGNOSTICS_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("param", T.StringType()),
        T.StructField("n_chains", T.IntegerType()),
        T.StructField("draws_per_chain", T.IntegerType()),
        T.StructField("rhat", T.DoubleType()),
        T.StructField("ess", T.DoubleType()),
    ]
)


def draws_diagnostics(draws: DataFrame) -> DataFrame:
    """R-hat and bulk ESS per (series, parameter), chains trimmed to the shortest chain."""
    from elastica.kernels.diagnostics import bulk_ess, rhat

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        chains = [g.sort_values("draw")["value"].to_numpy(dtype=float) for _, g in pdf.groupby("chain")]
        length = min(len(c) for c in chains)
        x = np.vstack([c[:length] for c in chains])
        r = rhat(x) if length >= 4 else math.nan
        e = bulk_ess(x) if length >= 4 else math.nan
        return pd.DataFrame(
            {
                "series_id": [pdf["series_id"].iloc[0]],
                "param": [pdf["param"].iloc[0]],
                "n_chains": [len(chains)],
                "draws_per_chain": [length],
                "rhat": [r],
                "ess": [e],
            }
        )

    ship_library(draws.sparkSession)
    return (
        draws.select("series_id", "param", "chain", "draw", "value")
        .groupBy("series_id", "param")
        .applyInPandas(per_group, DIAGNOSTICS_SCHEMA)
    )


DRAWS_HDI_SQL = """
WITH s AS (
  SELECT series_id, param, value,
         row_number() OVER (PARTITION BY series_id, param ORDER BY value) AS r,
         count(*) OVER (PARTITION BY series_id, param) AS n
  FROM posterior_draws),
k AS (SELECT *, CAST(floor(n * 0.95) AS BIGINT) AS k FROM s),
w AS (
  SELECT a.series_id, a.param, a.r, a.value AS lo, b.value AS hi, b.value - a.value AS width
  FROM k a JOIN k b ON a.series_id = b.series_id AND a.param = b.param AND b.r = a.r + a.k),
best AS (
  SELECT series_id, param, arg_min(lo, (width, r)) AS hdi_lower, arg_min(hi, (width, r)) AS hdi_upper
  FROM w GROUP BY series_id, param)
SELECT g.series_id, g.param, g.n, g.mean, g.std, b.hdi_lower, b.hdi_upper
FROM (SELECT series_id, param, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS std
      FROM posterior_draws GROUP BY series_id, param) g
JOIN best b USING (series_id, param)
"""
