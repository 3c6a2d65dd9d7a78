"""Bayesian linear price slope per series, without a sampler.

Model per series: ``quantity = alpha + beta * price (+ gamma * sunny) + noise``,
noise normal with sd ``sigma``; independent normal priors on the coefficients
and a half-normal prior on ``sigma``. Given ``sigma`` the posterior of the
coefficients is Gaussian in closed form, so the exact posterior moments need
only a one-dimensional integral over ``sigma``. The integral is a trapezoid
rule over ``log sigma`` (spectrally accurate for this smooth integrand). Its
first pass spans an interval that must hold the posterior's mode whatever the
size of the demand; two more passes close in on the posterior mass.

One grouped aggregation gives the sufficient statistics, one row per series. The
integrals of many series are then taken together, as arrays of series by grid nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from elastica.config import ElasticityPriors
from elastica.functions.linalg import sym2_inverse, sym3_inverse
from elastica.session import ship_library, spread_by_series

#: Grid nodes of each pass; a grid reaches ``_REACH`` scale units to either side of its centre.
_PASSES = (33, 33, 65)
_REACH = 8.0
#: Series whose integrals are taken together.
_TOGETHER = 1000


def sufficient_statistics(rows: DataFrame, with_weather: bool) -> DataFrame:
    """Per-series sums of the normal equations of price (and sunny) against quantity."""
    y = F.col("quantity_sold").cast("double")
    p = F.col("price")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(p).alias("s_p"),
        F.sum(p * p).alias("s_pp"),
        F.sum(y).alias("s_y"),
        F.sum(p * y).alias("s_py"),
        F.sum(y * y).alias("s_yy"),
        F.min(p).alias("p_min"),
        F.max(p).alias("p_max"),
        F.regr_sxx(y, p).alias("c_pp"),
        F.regr_sxy(y, p).alias("c_py"),
        F.regr_syy(y, p).alias("c_yy"),
    ]
    if with_weather:
        s = F.col("is_sunny").cast("double")
        aggs += [
            F.sum(s).alias("s_s"),
            F.sum(s * s).alias("s_ss"),
            F.sum(p * s).alias("s_ps"),
            F.sum(s * y).alias("s_sy"),
        ]
    return rows.groupBy("series_id").agg(*aggs)


def _noise_bracket(pr: ElasticityPriors, weather: bool) -> tuple[Column, Column]:
    """Logarithms of two noise sds between which the posterior of the noise has its mode.

    At the mode the noise variance ``u`` solves ``rss / u - u / scale^2 = k``. Here
    ``rss`` lies between the least-squares fit's squared error and the prior mean's,
    and ``k`` between ``n - 1`` less the number of coefficients and ``n - 1``.
    """
    n = F.col("n").cast("double")
    a, b, g = pr.alpha_mean, pr.beta_mean, pr.gamma_mean
    least = F.col("c_yy") - F.col("c_py") * F.col("c_py") / F.col("c_pp")
    most = F.col("s_yy") + n * a * a + b * b * F.col("s_pp")
    most = most + 2.0 * (a * b * F.col("s_p") - a * F.col("s_y") - b * F.col("s_py"))
    if weather:
        c_ps = F.col("s_ps") - F.col("s_p") * F.col("s_s") / n
        c_sy = F.col("s_sy") - F.col("s_s") * F.col("s_y") / n - c_ps * F.col("c_py") / F.col("c_pp")
        c_ss = F.col("s_ss") - F.col("s_s") * F.col("s_s") / n - c_ps * c_ps / F.col("c_pp")
        least = least - F.when(c_ss > 1e-9, c_sy * c_sy / c_ss).otherwise(0.0)
        most = most + g * g * F.col("s_ss") + 2.0 * g * (a * F.col("s_s") + b * F.col("s_ps") - F.col("s_sy"))
    least = F.greatest(least, 1e-6 * n)

    def log_sd(rss: Column, k: Column) -> Column:
        return 0.5 * F.log(2.0 * rss / (k + F.sqrt(k * k + 4.0 * rss / pr.sigma_scale**2)))

    coefficients = 3.0 if weather else 2.0
    return log_sd(least, n - 1.0), log_sd(F.greatest(most, least), F.greatest(n - 1.0 - coefficients, F.lit(0.0)))


def _conditional(ls: np.ndarray, row: dict[str, np.ndarray], pr: ElasticityPriors, weather: bool):
    """Log weight of each node ``log sigma``, the means of the three coefficients there, the price slope's variance and the determinant."""
    la, lb, lg = 1.0 / pr.alpha_sd**2, 1.0 / pr.beta_sd**2, 1.0 / pr.gamma_sd**2
    tau, n = np.exp(-2.0 * ls), row["n"]
    a, b, d = la + tau * n, tau * row["s_p"], lb + tau * row["s_pp"]
    va, vb = la * pr.alpha_mean + tau * row["s_y"], lb * pr.beta_mean + tau * row["s_py"]
    if weather:
        vg = lg * pr.gamma_mean + tau * row["s_sy"]
        det, i00, i01, i02, i11, i12, i22 = sym3_inverse(a, b, tau * row["s_s"], d, tau * row["s_ps"], lg + tau * row["s_ss"])
        ma, mb, mg = i00 * va + i01 * vb + i02 * vg, i01 * va + i11 * vb + i12 * vg, i02 * va + i12 * vb + i22 * vg
        fitted = va * ma + vb * mb + vg * mg
    else:
        det, i00, i01, i11 = sym2_inverse(a, b, d)
        ma, mb, mg = i00 * va + i01 * vb, i01 * va + i11 * vb, np.zeros_like(ls)
        fitted = va * ma + vb * mb
    log_w = -(n - 1.0) * ls - 0.5 * np.log(det) - 0.5 * (tau * row["s_yy"] - fitted) - np.exp(2.0 * ls) / (2.0 * pr.sigma_scale**2)
    return log_w, ma, mb, mg, i11, det


def _integrated(row: dict[str, np.ndarray], priors: ElasticityPriors, weather: bool) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Posterior moments of several series, and which of them have none. ``row`` has a column vector for each sum."""
    low, high = row["_low"], row["_high"]
    center, scale = (low + high) / 2.0, (high - low) / (2.0 * _REACH) + 1.0 / np.sqrt(2.0 * row["n"])
    singular = np.zeros(len(low), dtype=bool)
    for k in _PASSES:
        ls = center + scale * np.linspace(-_REACH, _REACH, k)
        log_w, ma, mb, mg, variance, det = _conditional(ls, row, priors, weather)
        singular |= (det <= 0).any(axis=1)
        weight = np.exp(log_w - log_w.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        mean = lambda value: (weight * value).sum(axis=1, keepdims=True)
        center = mean(ls)
        # Where one node holds all the weight, the next grid still spans two steps to either side of it.
        scale = np.maximum(np.sqrt(mean((ls - center) ** 2)), 4.0 / (k - 1) * scale)
    slope = mean(mb)
    moments = {
        "alpha_mean": mean(ma), "elasticity_mean": slope, "elasticity_std": np.sqrt(mean(variance + (mb - slope) ** 2)),
        "gamma_mean": mean(mg), "sigma_mean": mean(np.exp(ls)),
    }
    return {name: values[:, 0] for name, values in moments.items()}, singular


def posterior_moments(stats: DataFrame, priors: ElasticityPriors, with_weather: bool) -> DataFrame:
    """Integrate the closed-form conditional posteriors over ``log sigma``."""
    low, high = _noise_bracket(priors, with_weather)
    sums = ["n", "s_p", "s_pp", "s_y", "s_py", "s_yy"] + (["s_s", "s_ss", "s_ps", "s_sy"] if with_weather else []) + ["_low", "_high"]
    names = ["alpha_mean", "elasticity_mean", "elasticity_std"] + (["gamma_mean"] if with_weather else []) + ["sigma_mean"]

    def integrate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TOGETHER):
                part = batch.slice(start, _TOGETHER)
                row = {c: part.column(c).to_numpy(zero_copy_only=False).astype(float)[:, None] for c in sums}
                with np.errstate(all="ignore"):
                    moments, singular = _integrated(row, priors, with_weather)
                none = singular | part.column("_low").is_null().to_numpy(zero_copy_only=False)
                found = [pa.array(moments[name], mask=none, from_pandas=False) for name in names]
                yield pa.RecordBatch.from_arrays([part.column("series_id"), part.column("n"), *found], names=["series_id", "n", *names])

    ship_library(stats.sparkSession)
    rows = spread_by_series(stats).withColumns({"_low": low, "_high": high}).select("series_id", *sums)
    return rows.mapInArrow(integrate, "series_id string, n long, " + ", ".join(f"{name} double" for name in names))


def elasticity_posterior(
    clean: DataFrame, priors: ElasticityPriors = ElasticityPriors(), min_rows: int = 3
) -> DataFrame:
    """Posterior of the price slope of every series with enough rows and two prices."""
    stats = sufficient_statistics(clean, with_weather=False)
    stats = stats.filter((F.col("n") >= min_rows) & (F.col("p_max") > F.col("p_min")))
    return posterior_moments(stats, priors, with_weather=False)


def elasticity_with_weather(
    clean: DataFrame, priors: ElasticityPriors = ElasticityPriors(), min_rows: int = 4
) -> DataFrame:
    """Posterior of the price slope with a sunny-day covariate, on rows with a known sunny flag."""
    rows = clean.filter(F.col("is_sunny").isNotNull())
    stats = sufficient_statistics(rows, with_weather=True)
    stats = stats.filter((F.col("n") >= min_rows) & (F.col("p_max") > F.col("p_min")))
    return posterior_moments(stats, priors, with_weather=True)


def elasticity_interval(posterior: DataFrame, mass: float = 0.95) -> DataFrame:
    """Normal credible interval ``mean ± z * std`` of the slope at probability ``mass``."""
    if not 0.0 < mass < 1.0:
        raise ValueError("mass must lie strictly between 0 and 1")
    z = NormalDist().inv_cdf((1.0 + mass) / 2.0)
    return posterior.select(
        "series_id",
        F.lit(float(mass)).alias("mass"),
        "elasticity_mean",
        (F.col("elasticity_mean") - z * F.col("elasticity_std")).alias("lower"),
        (F.col("elasticity_mean") + z * F.col("elasticity_std")).alias("upper"),
    )
