"""Nearest-neighbour outlier scores (kNN distance, local outlier factor).

Distances are computed in row blocks, each one matrix product, so memory
stays ``block * n`` even for a long series. A row is never its own neighbour; distance ties go to the
earlier row (rows arrive sorted by date).
"""

from __future__ import annotations

import numpy as np

_BLOCK = 256


def _squared_distances(queries: np.ndarray, refs: np.ndarray, exclude_offset: int | None):
    """Blocks of squared distances, each with the number of its first query.

    ``exclude_offset``: when queries are ``refs[offset:offset + len]``, the row itself is infinitely far.
    """
    ref_sq = np.einsum("ij,ij->i", refs, refs)
    for start in range(0, len(queries), _BLOCK):
        q = queries[start : start + _BLOCK]
        # |q - r|^2 = |q|^2 + |r|^2 - 2 q.r: one matrix product, block * n memory.
        sq = np.einsum("ij,ij->i", q, q)[:, None] + ref_sq[None, :] - 2.0 * (q @ refs.T)
        if exclude_offset is not None:
            rows = np.arange(len(q))
            sq[rows, exclude_offset + start + rows] = np.inf
        yield start, sq


def _block_neighbours(queries: np.ndarray, refs: np.ndarray, k: int, exclude_offset: int | None):
    """Indices and distances of the ``k`` nearest ``refs`` of each query row; ties go to the lower index."""
    nq = len(queries)
    idx_out = np.empty((nq, k), dtype=np.int64)
    dist_out = np.empty((nq, k), dtype=float)
    for start, sq in _squared_distances(queries, refs, exclude_offset):
        d = np.sqrt(np.maximum(sq, 0.0))
        # Only rows up to the k-th distance are ordered; they come by index, which settles ties.
        furthest = np.partition(d, k - 1, axis=1)[:, k - 1 : k]
        row, ref = np.nonzero(d <= furthest)
        near = np.lexsort((d[row, ref], row))
        first = np.searchsorted(row, np.arange(len(d)))
        order = ref[near[first[:, None] + np.arange(k)]]
        idx_out[start : start + len(d)] = order
        dist_out[start : start + len(d)] = np.take_along_axis(d, order, axis=1)
    return idx_out, dist_out


def neighbour_distance(train: np.ndarray, k: int, rows: np.ndarray | None = None) -> np.ndarray:
    """Distance of each of ``rows`` to its k-th nearest training row; by default of the training rows to one another."""
    k = min(k, len(train) - (rows is None))
    queries = train if rows is None else rows
    kth = [np.partition(sq, k - 1, axis=1)[:, k - 1] for _, sq in _squared_distances(queries, train, 0 if rows is None else None)]
    return np.sqrt(np.maximum(np.concatenate(kth), 0.0))


def knn_scores(train: np.ndarray, k: int, score_rows: np.ndarray | None = None):
    """Distance to the k-th nearest training row.

    Returns ``(train_scores, other_scores)``: training rows exclude
    themselves; ``score_rows`` (if any) are scored against all training rows.
    """
    other = neighbour_distance(train, k, score_rows) if score_rows is not None and len(score_rows) else None
    return neighbour_distance(train, k), other


def lof_scores(points: np.ndarray, k: int) -> np.ndarray:
    """Local outlier factor (Breunig et al. 2000) with ``lrd = 1 / (mean reach + 1e-10)``."""
    k_eff = min(k, len(points) - 1)
    idx, d = _block_neighbours(points, points, k_eff, exclude_offset=0)
    kdist = d[:, k_eff - 1]
    reach = np.maximum(kdist[idx], d)
    lrd = 1.0 / (reach.mean(axis=1) + 1e-10)
    return lrd[idx].mean(axis=1) / lrd
