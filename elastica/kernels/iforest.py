"""Isolation forest (Liu, Ting and Zhou 2008) for the points of one series.

Each tree is grown on a random subsample of ``min(max_samples, n)`` rows to
depth ``ceil(log2(sample))``, splitting a random non-constant feature at a
uniform point between its node minimum and maximum. The score is
``2 ** (-mean path length / c(sample))``, in (0, 1], higher is more anomalous.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_EULER = 0.5772156649015329
#: Pairs of tree and point that go down the trees together.
_CACHED = 8192


def average_path(n: np.ndarray | float) -> np.ndarray:
    """``c(n)``: mean path length of an unsuccessful binary-search-tree search."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + _EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _varies(columns: np.ndarray, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per node and feature, whether the node's rows differ in it.

    The first and last row tell it for nearly all; the other pairs of node and feature are looked through.
    """
    first = columns.take(rows[starts], axis=1)
    found = first != columns.take(rows[starts + counts - 1], axis=1)
    feature, node = np.nonzero(~found & (counts > 2))
    if len(node):
        length = counts[node]
        begin = np.cumsum(length) - length
        pair = np.repeat(np.arange(len(node)), length)
        at = np.arange(len(pair)) + (starts[node] - begin)[pair]
        values = columns.ravel().take((feature * columns.shape[1])[pair] + rows[at])
        found[feature, node] = np.logical_or.reduceat(values != first[feature, node][pair], begin)
    return found.T


def _grow_forest(x: np.ndarray, rng: np.random.Generator, n_trees: int, sample: int, limit: int):
    """All trees at once, level by level, in heap layout (children of node k are 2k+1, 2k+2).

    Returns per tree and node the split feature (-1 for a leaf), the split
    threshold and the number of sampled rows that reached the node. The rows of a
    node lie side by side, and only nodes that were split just now are looked at
    again, so each level is a few passes over the rows that are still moving.
    """
    n = len(x)
    columns = np.ascontiguousarray(x.T)
    width = 2 ** (limit + 1) - 1
    feat = np.full((n_trees, width), -1, dtype=np.int64)
    thr = np.zeros((n_trees, width))
    size = np.zeros((n_trees, width), dtype=np.int64)
    rows = np.concatenate([rng.choice(n, size=sample, replace=False) for _ in range(n_trees)])
    tree, node = np.arange(n_trees), np.zeros(n_trees, dtype=np.int64)
    counts = np.full(n_trees, sample)
    leaves = np.zeros(n_trees, dtype=np.int64)
    for depth in range(limit + 1):
        size[tree, node] = counts
        if depth == limit or not len(tree):
            break
        starts = np.cumsum(counts) - counts
        usable = _varies(columns, rows, starts, counts)
        n_usable = usable.sum(axis=1)
        # Every node has its random numbers, finished leaves too; those of a tree come first.
        drawn = np.arange(len(tree)) + np.cumsum(leaves)[tree]
        total = len(tree) + leaves.sum()
        # A random usable feature per node: the one with as many usable ones before it as the draw says.
        pick = np.floor(rng.random(total)[drawn] * n_usable).astype(np.int64)
        share = rng.random(total)[drawn]
        f, seen = np.zeros((2, len(tree)), dtype=np.int64)
        for varies in usable.T:
            seen += varies
            f += seen <= pick
        # Only rows of split nodes move on.
        split = n_usable > 0
        leaves += np.bincount(tree[~split], minlength=n_trees)
        rows = rows[np.repeat(split, counts)]
        tree, node, counts, f = tree[split], node[split], counts[split], f[split]
        if not len(tree):
            break
        starts = np.cumsum(counts) - counts
        own = np.repeat(np.arange(len(tree)), counts)
        # A uniform cut inside the feature's range.
        values = columns.ravel().take((f * n)[own] + rows)
        lo, hi = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
        cut = lo + share[split] * (hi - lo)
        feat[tree, node] = f
        thr[tree, node] = cut
        # Within a node the rows of the left child come first.
        left = values < cut[own]
        before = np.cumsum(left) - left
        n_left = np.append(before[starts[1:]], left.sum()) - before[starts]
        moved = np.empty_like(rows)
        to_left, to_right = np.flatnonzero(left), np.flatnonzero(~left)
        moved[before[to_left] + (starts - before[starts])[own[to_left]]] = rows[to_left]
        moved[to_right - before[to_right] + (before[starts] + n_left)[own[to_right]]] = rows[to_right]
        rows = moved
        counts = np.column_stack([n_left, counts - n_left]).ravel()
        node = np.column_stack([2 * node + 1, 2 * node + 2]).ravel()
        tree = np.repeat(tree, 2)
        held = counts > 0
        tree, node, counts = tree[held], node[held], counts[held]
    return feat, thr, size


def _path_lengths(forest, points: np.ndarray, limit: int) -> np.ndarray:
    """Mean over trees of the isolation path length of each point.

    Below a leaf all nodes stand for it, so every point goes down to the last level without a test for leaves.
    """
    feat, thr, size = forest
    n_trees, width = feat.shape
    leaf = np.zeros((n_trees, width))
    done = np.zeros((n_trees, 1), dtype=bool)
    average = average_path(np.arange(size.max() + 1))
    for depth in range(limit + 1):
        level = slice(2**depth - 1, 2 ** (depth + 1) - 1)
        above = np.repeat(leaf[:, 2 ** (depth - 1) - 1 : 2**depth - 1], 2, axis=1) if depth else leaf[:, :1]
        leaf[:, level] = np.where(done, above, depth + average[size[:, level]])
        done = np.repeat(done | (feat[:, level] < 0), 2, axis=1)
    n = len(points)
    columns = np.ascontiguousarray(points.T).ravel()
    start = (np.maximum(feat, 0) * n).ravel()
    cut = thr.ravel()
    point = np.arange(n)
    lengths = np.empty((n_trees, n))
    # A few trees at a time, so that all arrays stay in the processor's cache.
    together = max(1, _CACHED // max(n, 1))
    for first in range(0, n_trees, together):
        root = np.arange(first, min(first + together, n_trees))[:, None] * width
        at = np.repeat(root, n, axis=1)
        value, bound = np.empty((2, *at.shape))
        place = np.empty_like(at)
        for _ in range(limit):
            # Every index is in range; "clip" only spares the copy that a check would need.
            start.take(at, out=place, mode="clip")
            place += point
            columns.take(place, out=value, mode="clip")
            cut.take(at, out=bound, mode="clip")
            at += at
            at += 2 - root
            at -= value < bound
        leaf.ravel().take(at, out=lengths[first : first + together], mode="clip")
    return lengths.mean(axis=0)


@dataclass(frozen=True)
class Forest:
    """Split feature, split value and sampled rows of every tree's nodes (see ``_grow_forest``)."""

    feature: np.ndarray
    cut: np.ndarray
    size: np.ndarray
    sample: int
    depth: int


def fit_forest(points: np.ndarray, seed: int, n_trees: int = 100, max_samples: int = 256) -> Forest:
    sample = min(max_samples, len(points))
    depth = int(math.ceil(math.log2(max(sample, 2))))
    rng = np.random.default_rng(seed)
    return Forest(*_grow_forest(np.asarray(points, dtype=float), rng, n_trees, sample, depth), sample, depth)


def forest_scores(forest: Forest, points: np.ndarray) -> np.ndarray:
    norm = float(average_path(np.array([forest.sample]))[0]) or 1.0
    lengths = _path_lengths((forest.feature, forest.cut, forest.size), np.asarray(points, dtype=float), forest.depth)
    return np.power(2.0, -lengths / norm)


def isolation_scores(
    points: np.ndarray,
    seed: int,
    n_trees: int = 100,
    max_samples: int = 256,
    score_points: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Scores of the training points and, optionally, of other points."""
    forest = fit_forest(points, seed, n_trees, max_samples)
    return forest_scores(forest, points), None if score_points is None else forest_scores(forest, score_points)
