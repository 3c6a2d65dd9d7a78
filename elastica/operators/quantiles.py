"""Quantile regression of demand: how price and sun move bad, usual and good days."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from elastica.operators.cleaning import series_lengths
from elastica.session import ship_library, spread_by_series

_FITTED = "series_id string, tau double, n long, intercept double, price_effect double, sunny_effect double, loss double"


def demand_quantiles(clean: DataFrame, taus: Sequence[float] = (0.05, 0.5, 0.95), max_price: float = 100.0, min_rows: int = 30) -> DataFrame:
    """Per series and quantile, demand as ``intercept + price_effect * price + sunny_effect * sunny``.

    The coefficients have the smallest pinball loss (``loss``, a mean over the
    ``n`` rows). Series shorter than ``min_rows`` are left out, as are rows
    with a price above ``max_price`` or without the sunny flag.
    """
    if not all(0.0 < tau < 1.0 for tau in taus):
        raise ValueError("quantiles lie strictly between 0 and 1")

    def per_series(rows: pd.DataFrame) -> pd.DataFrame:
        from elastica.kernels.quantile import fit_quantile, pinball_loss

        rows = rows.sort_values("date")
        x = np.column_stack([np.ones(len(rows)), rows["price"], rows["sunny"]]).astype(float)
        y = rows["y"].to_numpy(float)
        fits = [(tau, fit_quantile(x, y, tau)) for tau in taus]
        series_id = rows["series_id"].iloc[0]
        return pd.DataFrame([(series_id, tau, len(y), *b, pinball_loss(x, y, b, tau)) for tau, b in fits], columns=[c.split()[0] for c in _FITTED.split(", ")])

    ship_library(clean.sparkSession)
    long_enough = series_lengths(clean).filter(F.col("n_rows") >= min_rows)
    usable = clean.filter((F.col("price") <= max_price) & F.col("is_sunny").isNotNull()).join(long_enough, "series_id", "left_semi")
    rows = usable.select("series_id", "date", "price", F.col("is_sunny").cast("int").alias("sunny"), F.col("quantity_sold").alias("y"))
    return spread_by_series(rows).groupBy("series_id").applyInPandas(per_series, _FITTED)
