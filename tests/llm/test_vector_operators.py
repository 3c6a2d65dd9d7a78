"""Whitening and exact search held to plain NumPy; all vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from elastica.llm import topk, whitening
from elastica.session import ship_library


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_library(spark)


def table(spark, ids, vectors, kind="long"):
    rows = [(None if i is None else int(i), None if v is None else [None if x is None else (float(x) if kind == "double" else int(x)) for x in v]) for i, v in zip(ids, vectors)]
    return spark.createDataFrame(rows, f"id long, vector array<{kind}>")


def plain_top_k(ids, vectors, queries, k):
    found = {}
    for q in queries:
        scores = vectors @ vectors[ids == q][0]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:k]
        found.update({(q, rank): (int(ids[j]), int(scores[j])) for rank, j in enumerate(order, 1)})
    return found


SMALL = topk.TopkSettings(range_rows=70, block_rows=8, queries=9, sample_rows=20, round_blocks=4)


@pytest.mark.parametrize("clusters", [1, 12])
def test_search_equals_a_full_scan(spark, clusters):
    rng = np.random.default_rng(clusters)
    centres = rng.integers(-300, 300, (clusters, 10)) * (clusters > 1)
    vectors = centres[rng.integers(0, clusters, 500)] + rng.integers(-20, 20, (500, 10))
    vectors[100:260] = vectors[3]  # a frequent vector: most of its neighbours are ties
    ids = rng.permutation(500) - 40
    found = topk.top_k(table(spark, ids, vectors), F.col("id") % 10 == 0, 5, SMALL).collect()
    assert {(r.query_id, r.rank): (r.id, r.score) for r in found} == plain_top_k(ids, vectors, ids[ids % 10 == 0], 5)


def test_copies_of_the_queries_are_never_broadcast(spark, capsys):
    vectors = np.random.default_rng(3).integers(-20, 20, (300, 4))
    topk.top_k(table(spark, np.arange(300), vectors), F.col("id") % 10 == 0, 5, SMALL).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_blocks_whose_bound_is_too_low_are_left_out(monkeypatch):
    vectors = np.vstack([np.full((8, 3), 100), np.full((80, 3), -100)])
    blocks = topk.Blocks(np.arange(88), vectors, 8)
    scored = []
    plain = topk.dot
    monkeypatch.setattr(topk, "dot", lambda a, b: scored.append(len(b)) or plain(a, b))
    _, ids, scores = blocks.search(np.array([-1]), np.full((1, 3), 2), np.full(1, -(2**60)), 5, 4)
    assert ids.tolist() == [0, 1, 2, 3, 4] and set(scores) == {600}
    assert scored == [11, 11, 8]  # both halves of the bounds, then one block


def test_search_leaves_out_unusable_rows_and_counts_ids_once(spark):
    rows = [(0, [1, 2]), (0, [3, 1]), (1, [5, 5]), (1, [5, 5]), (2, None), (3, [1]), (4, [0, 0]), (None, [9, 9]), (5, [2**40, 0])]
    found = topk.top_k(table(spark, *zip(*rows)).withColumn("score", F.lit("x")), F.col("id") < 2, 5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found if r.query_id == 0] == [(0, 1, 5, 3 * 2**40), (0, 2, 1, 20), (0, 3, 4, 0)]
    assert [r.id for r in found if r.query_id == 1] == [5, 0, 4]
    assert topk.top_k(table(spark, [], []), F.lit(True), 5).count() == 0
    huge = np.array([[2**31, 1], [2**31 - 1, 3]])
    assert topk.dot(huge, huge).tolist() == [[a[0] * b[0] + a[1] * b[1] for b in huge.tolist()] for a in huge.tolist()]


def test_whitened_vectors_equal_an_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    x = (rng.standard_normal((400, 9)) @ rng.standard_normal((9, 9)) * 30).astype(int) + 1_000_000
    vectors = table(spark, range(400), x)
    model = whitening.fit_whitening(vectors)
    centred = x - x.mean(axis=0)
    variances, components = np.linalg.eigh(centred.T @ centred / 400)
    assert np.allclose(model.variances, variances[::-1], rtol=1e-9)
    assert np.allclose(np.abs((model.components * components[:, ::-1]).sum(axis=0)), 1)
    assert whitening.identity_error(vectors, model, 5) < 1e-9
    rows = whitening.whiten(vectors, model, 5).where("id = 7").orderBy("component").collect()
    expected = centred[7] @ components[:, ::-1][:, :5] / np.sqrt(variances[::-1][:5])
    assert np.allclose(np.abs([r.whitened for r in rows]), np.abs(expected))
    assert {r.deviation for r in rows} == {int(((400 * x[7] - x.sum(axis=0)) ** 2).sum())}
    assert np.isclose(sum(r.explained for r in rows), variances[::-1][:5].sum() / variances.sum())


def test_small_variances_stay_accurate_and_missing_ones_give_no_component():
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.standard_normal((6, 6)))[0]
    variances = np.array([1e6, 1.0, 1.0, 1e-3])
    scatter = (basis[:, :4] * variances) @ basis[:, :4].T
    columns = whitening.orthogonal_columns(whitening.pivoted_cholesky(scatter))
    assert np.allclose((columns**2).sum(axis=0)[:4], variances, rtol=1e-5) and columns.shape[1] <= 5
    assert whitening.pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_whitening_of_odd_tables(spark):
    assert whitening.fit_whitening(table(spark, [], [])) is None
    same = table(spark, [1, 1, 2], [[4, 5]] * 3)
    model = whitening.fit_whitening(same)
    assert model.total_variance == 0 and whitening.whiten(same, model, 3).count() == 0
    odd = [[0.5, -0.26], None, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1e300, 1.0], [1.0], []]
    grid = table(spark, range(8), odd, "double").withColumn("vector", whitening.on_grid(F.col("vector"), 4, 10))
    assert [r.vector for r in grid.orderBy("id").collect()] == [[12, 8], None, None, None, None, None, [14], []]
    twice = grid.union(grid.where("id = 0").withColumn("id", F.lit(9)))
    assert {r.id for r in whitening.of_usual_length(twice).collect()} == {0, 9}
