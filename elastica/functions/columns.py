"""Small column helpers: null-safe arithmetic, NaN handling, bands."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_missing(col: Column | str, numeric: bool = False) -> Column:
    """True for null, and for NaN when the column is floating point."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives null instead of failing on a zero denominator."""
    return F.try_divide(num, den)


def normal_z(level: float) -> float:
    """Two-sided standard normal quantile: z with P(|Z| <= z) = level."""
    return NormalDist().inv_cdf((1.0 + level) / 2.0)


def band(value: Column, edges: Sequence[float], scores: Sequence[float]) -> Column:
    """Map ``value`` to ``scores[i]`` for the first strict edge ``value < edges[i]``.

    ``scores`` has one more entry than ``edges``: the score above every edge.
    A null value gives null.
    """
    expr = F.lit(float(scores[-1]))
    for edge, score in reversed(list(zip(edges, scores[:-1]))):
        expr = F.when(value < F.lit(float(edge)), F.lit(float(score))).otherwise(expr)
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(expr)
