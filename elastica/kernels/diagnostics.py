"""Convergence diagnostics of MCMC draws (Vehtari, Gelman, Simpson, Carpenter and Bürkner 2021).

R-hat is the rank-normalised split form, the larger of the bulk and the
folded value; ESS is the bulk effective sample size with autocorrelations
truncated by Geyer's initial monotone sequence.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_INV = NormalDist().inv_cdf


def _ranks(x: np.ndarray) -> np.ndarray:
    """Average ranks (1-based) with ties sharing their mean rank."""
    order = np.argsort(x, kind="mergesort")
    ranks = np.empty(len(x))
    ranks[order] = np.arange(1, len(x) + 1)
    vals = x[order]
    start = 0
    for i in range(1, len(vals) + 1):
        if i == len(vals) or vals[i] != vals[start]:
            if i - start > 1:
                ranks[order[start:i]] = (start + 1 + i) / 2.0
            start = i
    return ranks


def rank_normalise(chains: np.ndarray) -> np.ndarray:
    flat = chains.ravel()
    r = _ranks(flat)
    s = len(flat)
    z = np.array([_INV((v - 0.375) / (s + 0.25)) for v in r])
    return z.reshape(chains.shape)


def split_chains(chains: np.ndarray) -> np.ndarray:
    n = chains.shape[1]
    half = n // 2
    return np.vstack([chains[:, :half], chains[:, n - half :]])


def _rhat(chains: np.ndarray) -> float:
    m, n = chains.shape
    means = chains.mean(axis=1)
    within = chains.var(axis=1, ddof=1).mean()
    between = n * means.var(ddof=1)
    if within <= 0:
        return float("nan")
    var_plus = (n - 1) / n * within + between / n
    return math.sqrt(var_plus / within)


def rhat(chains: np.ndarray) -> float:
    split = split_chains(np.asarray(chains, dtype=float))
    bulk = _rhat(rank_normalise(split))
    folded = _rhat(rank_normalise(np.abs(split - np.median(split))))
    return max(bulk, folded)


def autocorrelations(chains: np.ndarray) -> np.ndarray:
    """Autocorrelation of the chains together at every lag, allowing for different chain means."""
    count, length = chains.shape
    centred = chains - chains.mean(axis=1, keepdims=True)
    spectrum = np.abs(np.fft.rfft(centred, 2 * length)) ** 2  # padded, so that lags do not wrap around
    covariance = np.fft.irfft(spectrum)[:, :length].mean(axis=0) / length
    within = covariance[0] * length / (length - 1)
    between = chains.mean(axis=1).var(ddof=1) if count > 1 else 0.0
    total = covariance[0] + between
    return 1.0 - (within - covariance) / total if total > 0 else np.full(length, np.nan)


def ess(chains: np.ndarray) -> float:
    """Draws divided by the autocorrelation time.

    Sums of neighbouring lags (0 and 1, 2 and 3, ...) are positive and fall for
    any reversible chain; the sum stops at the first that is not positive, of
    which only a positive even lag counts, once; no sum counts for more than the
    one before it. Anticorrelated draws may exceed
    their number by a factor of its decimal logarithm at most.
    """
    x = np.asarray(chains, dtype=float)
    if x.shape[1] < 4:
        return float("nan")
    lags = autocorrelations(x)
    if np.isnan(lags).any():
        return float("nan")
    lags[0] = 1.0
    pairs = lags[: len(lags) // 2 * 2].reshape(-1, 2).sum(axis=1)
    noise = np.flatnonzero(pairs <= 0)
    signal = np.minimum.accumulate(pairs[: noise[0]] if len(noise) else pairs)
    rest = max(lags[2 * noise[0]], 0.0) if len(noise) else 0.0
    return x.size / max(2.0 * signal.sum() - 1.0 + rest, 1.0 / math.log10(x.size))


def bulk_ess(chains: np.ndarray) -> float:
    return ess(rank_normalise(split_chains(np.asarray(chains, dtype=float))))
