"""Whitening of embeddings: uncorrelated components of variance 1, strongest first.

Two passes over the vectors give their exact sums and the scatter of the
centred vectors, a small square matrix. A pivoted Cholesky factorisation writes
the scatter as L times its transpose and stops where nothing but rounding is
left. One-sided Jacobi rotations then make the columns of L orthogonal: their
squared norms are the eigenvalues of the scatter, and the columns scaled to length 1 are
its eigenvectors. Working on the factor instead of the scatter keeps small
eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from elastica.llm.common import read_corpus

#: Largest magnitude of an entry; sums of 2^31 rows of such entries are exact.
LARGEST = 1 << 31


@dataclass(frozen=True)
class Whitening:
    """A fitted model: row count, exact sums per dimension, components as columns, variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def added_up(df: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``partial(vectors)``, a vector or matrix of bounded size, over all batches of ``df``.

    Each task adds up its own batches; the positions are then summed by Spark.
    """

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = partial(matrix(batch.column("vector")))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "value": total.ravel()})

    parts = df.select("vector").mapInArrow(per_task, f"at long, value {kind}")
    found = parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")
    return found["value"].to_numpy()


def centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Entries less their mean, rounded once: ``n * x - sum`` is exact."""
    return (n * vectors - sums) / n


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """L with ``L @ L.T`` equal to ``scatter``, one column for each dimension of its rank."""
    rest, factor = scatter.copy(), []
    smallest = np.finfo(float).eps * len(scatter) * max(np.diag(scatter).max(initial=0), 0)
    for _ in range(len(scatter)):
        pivot = int(np.diag(rest).argmax())
        if rest[pivot, pivot] <= smallest:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        factor.append(column)
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
    return np.array(factor).reshape(len(factor), len(scatter)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """One-sided Jacobi: rotate pairs of columns until all are orthogonal, and sort them by falling norm.

    A sweep meets every pair once, in rounds of disjoint pairs that are rotated together.
    """
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    order = np.arange(len(columns))
    for _ in range(60):
        turned = False
        for _ in range(len(columns) - 1):
            i, j = order[: len(order) // 2], order[: len(order) // 2 - 1 : -1]
            a, b = columns[i], columns[j]
            aa, bb, ab = (a * a).sum(axis=1), (b * b).sum(axis=1), (a * b).sum(axis=1)
            skewed = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            turned |= bool(skewed.any())
            ratio = (bb - aa) / (2 * np.where(skewed, ab, 1))
            tangent = np.where(skewed, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)[:, None]
            cosine = 1 / np.hypot(1, tangent)
            columns[i], columns[j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not turned:
            break
    norms = (columns * columns).sum(axis=1)
    return columns[np.argsort(-norms, kind="stable")][: factor.shape[1]].T


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit on the column ``vector`` of whole numbers (array of long), all of one length; ``None`` without rows."""
    totals = added_up(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(totals):
        return None
    sums, n = totals[:-1].astype(np.int64), int(totals[-1])

    def scatter_of(x: np.ndarray) -> np.ndarray:
        d = centred(x, n, sums)
        return d.T @ d

    scatter = added_up(vectors, scatter_of, "double").reshape(len(sums), -1) / n
    columns = orthogonal_columns(pivoted_cholesky((scatter + scatter.T) / 2))
    variances = (columns * columns).sum(axis=0)
    return Whitening(n, sums, columns / np.sqrt(variances), variances, float(np.trace(scatter)))


def whitened(x: np.ndarray, model: Whitening, k: int) -> np.ndarray:
    return centred(x, model.n, model.sums) @ (model.components[:, :k] / np.sqrt(model.variances[:k]))


def identity_error(vectors: DataFrame, model: Whitening, k: int) -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity, measured on all rows."""

    def moments(x: np.ndarray) -> np.ndarray:
        w = whitened(x, model, k)
        return np.vstack([w.T @ w, w.sum(axis=0)])

    k = min(k, len(model.variances))
    sums = added_up(vectors, moments, "double").reshape(k + 1, k) / model.n
    return float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(k)).max(initial=0))


def squared_deviation(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Exact sums of ``(n * x - sum)^2`` for each row; ``None`` where they exceed 64 bits."""
    gaps = model.n * x - model.sums
    if x.shape[1] * float(np.abs(gaps).max(initial=0)) ** 2 < 2**62:
        return (gaps * gaps).sum(axis=1).tolist()
    exact = [sum(g * g for g in row) for row in gaps.tolist()]
    return [value if value < 2**63 else None for value in exact]


def whiten(vectors: DataFrame, model: Whitening, k: int) -> DataFrame:
    """``id, component, deviation, whitened, explained`` for each row of ``vectors`` and component up to ``k``.

    ``deviation`` is :func:`squared_deviation`, ``explained`` the component's
    share of the whole variance. Vectors that span fewer than ``k`` dimensions
    have as many components as they span.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        share = model.variances[:k] / model.total_variance
        for batch in batches:
            x = matrix(batch.column("vector"))
            values = whitened(x, model, k)
            rows = np.repeat(np.arange(len(x)), len(share))
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id").take(pa.array(rows)),
                    "component": pa.array(np.tile(np.arange(1, len(share) + 1), len(x)), pa.int32()),
                    "deviation": pa.array(squared_deviation(x, model), pa.int64()).take(pa.array(rows)),
                    "whitened": values.ravel(),
                    "explained": np.tile(share, len(x)),
                }
            )

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(project, f"id {kind}, component int, deviation long, whitened double, explained double")


def on_grid(vector: Column, steps: int, shift: int = 0) -> Column:
    """Entries as whole numbers of ``1 / steps``, rounded down and shifted.

    Null if the vector is null, or has an entry that is null, not finite or too large.
    """
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * steps) < LARGEST - abs(shift))
    return F.when(F.forall(vector, fits), F.transform(vector, lambda x: F.floor(x.cast("double") * steps) + F.lit(shift).cast("long")))


def of_usual_length(vectors: DataFrame) -> DataFrame:
    """The rows whose ``vector`` is not null and as long as most are (of equally common lengths, the shortest)."""
    lengths = vectors.where("vector is not null").groupBy(F.size("vector").alias("n")).count()
    usual = lengths.orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("vector") == (usual.n if usual else 0)).where("vector is not null")


def whitened_embeddings(spark: SparkSession, tables_dir: str, k: int = 32) -> DataFrame:
    """The first ``k`` whitened components of every embedding, with what they explain and how exact they are."""
    table = read_corpus(spark, tables_dir, "embeddings")
    vectors = of_usual_length(table.select(F.col("vec_id").alias("id"), on_grid(F.col("embedding"), 64, 1_000_000).alias("vector")))
    model = fit_whitening(vectors)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    error = identity_error(vectors, model, k)
    return whiten(vectors, model, k).select(
        F.col("id").alias("vec_id"), "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error")
    )
