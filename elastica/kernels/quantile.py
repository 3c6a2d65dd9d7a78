"""Exact quantile regression of one series by descent along the edges of its loss."""

from __future__ import annotations

import numpy as np

#: Ties between rows are broken by shifts of up to this share of the values' scale.
JITTER = 1e-7


def pinball_loss(x: np.ndarray, y: np.ndarray, coefficients: np.ndarray, tau: float) -> float:
    """Mean of ``tau * u`` above the prediction and ``(tau - 1) * u`` below it."""
    u = y - x @ coefficients
    return float(np.maximum(tau * u, (tau - 1) * u).mean())


def independent_columns(x: np.ndarray) -> list[int]:
    """Columns that are no combination of those before them."""
    kept: list[int] = []
    for j in range(x.shape[1]):
        if np.linalg.matrix_rank(x[:, [*kept, j]]) > len(kept):
            kept.append(j)
    return kept


def independent_rows(x: np.ndarray) -> np.ndarray:
    """As many rows as ``x`` has columns, none a combination of the others."""
    rest, rows = x.astype(float).copy(), []
    for _ in range(x.shape[1]):
        norms = (rest * rest).sum(axis=1)
        rows.append(int(norms.argmax()))
        along = rest[rows[-1]] / np.sqrt(norms.max())
        rest -= np.outer(rest @ along, along)
    return np.array(rows)


def fit_quantile(x: np.ndarray, y: np.ndarray, tau: float) -> np.ndarray:
    """Coefficients with the smallest pinball loss; 0 for columns that add nothing.

    Some best fit passes through as many rows as it has coefficients. From such
    a fit, one row at a time is let go in the direction that lowers the loss
    most, up to the row where it would rise again.
    """
    columns = independent_columns(x)
    found = np.zeros(x.shape[1])
    x = x[:, columns].astype(float)
    y = y + np.random.default_rng(0).random(len(y)) * JITTER * max(1.0, float(np.abs(y).max()))
    basis = independent_rows(x)
    for _ in range(20 * len(y)):
        inverse = np.linalg.inv(x[basis])
        u = y - x @ (inverse @ y[basis])
        u[basis] = 0
        pull = np.where(u < 0, tau - 1, tau)
        pull[basis] = 0
        slope = (pull @ x) @ inverse
        # Loss per step if a row's residual turns negative, or positive.
        change = np.concatenate([1 - tau - slope, tau + slope])
        best = int(change.argmin())
        if change[best] >= -1e-9 * len(y):
            break
        leaving, sign = best % len(basis), 1 if best < len(basis) else -1
        speed = x @ (sign * inverse[:, leaving])
        speed[basis] = 0
        ahead = np.flatnonzero(u * speed > 0)
        ahead = ahead[np.argsort(u[ahead] / speed[ahead], kind="stable")]
        reached = change[best] + np.cumsum(np.abs(speed[ahead]))
        basis[leaving] = ahead[min(int(np.searchsorted(reached, 0)), len(ahead) - 1)]
    found[columns] = np.linalg.inv(x[basis]) @ y[basis]
    return found
