"""Whitened coordinates equal a dense eigendecomposition, and eigenvalue counts are right."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm.spectrum import eigenvalues_above, leading_eigenpairs
from basketflow.llm.vectors import fixed_point
from basketflow.llm.whitening import whiten

ROWS = "vec_id bigint, embedding array<bigint>"


def _symmetric(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (q * np.array(values, float)) @ q.T


def test_inertia_counts():
    v = _symmetric([5, 3, 3, 0.5, -2, -7])
    assert [eigenvalues_above(v, s) for s in (-8, -3, 0, 1, 4, 6)] == [6, 5, 4, 3, 1, 0]
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    assert eigenvalues_above(np.zeros((3, 3)), 0.0) == 0


@pytest.mark.parametrize("values", [
    np.arange(20.0, 0, -1), [9, 9, 9, 4, 1], [1, 1 - 1e-9, 1 - 2e-9, 0.5], [1e6, 1, 1e-3], [3, 0, 0], [2] * 6,
])
def test_leading_pairs(values):
    v = _symmetric(values)
    found, vectors = leading_eigenpairs(v, 4)
    want = [x for x in sorted(values, reverse=True)[:4] if x > 0]
    assert np.allclose(found, want, rtol=1e-12, atol=1e-9 * max(values) * 1e-3)
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-12)
    assert np.abs(v @ vectors.T - vectors.T * found).max() < 1e-12 * max(values)


def test_equals_dense_decomposition_far_from_the_origin(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(400, 12)) @ np.diag(np.arange(12, 0, -1)) * 50).astype(int) + 10**9
    got = whiten(spark.createDataFrame(list(enumerate(x.tolist())), ROWS).repartition(5), components=5).toPandas()
    c = x - x.mean(0)
    e, u = np.linalg.eigh(c.T @ c / len(x))
    want = c @ u[:, ::-1][:, :5] / np.sqrt(e[::-1][:5])
    w = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.abs(w) - np.abs(want)).max() < 1e-9
    n, total = len(x), x.sum(0)
    exact = [sum(int(n * a - s) ** 2 for a, s in zip(row, total)) for row in x]
    assert [int(d) for d in got[got.component == 1].sort_values("vec_id").deviation] == exact
    assert np.allclose(got[got.vec_id == 0].sort_values("component").explained, e[::-1][:5] / e.sum(), rtol=1e-10)
    assert set(got.n) == {400} and got.identity_error.max() < 1e-10


def test_very_large_components_stay_exact(spark):
    rows = [(0, [2**50, 1]), (1, [-(2**50), 3]), (2, [5, 2])]
    got = {r.vec_id: int(r.deviation) for r in whiten(spark.createDataFrame(rows, ROWS), 1).collect()}
    s = [5, 6]
    assert got == {i: sum((3 * a - b) ** 2 for a, b in zip(v, s)) for i, v in rows}


def test_odd_rows(spark):
    raw = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (None, [0.0]), (1, [0.0, 2.0]), (2, None), (3, [1.0, None]),
           (4, [float("nan"), 0.0]), (5, [float("-inf"), 0.0]), (6, [1e300, 0.0])]
    table = spark.createDataFrame(raw, "vec_id bigint, embedding array<double>").withColumn("n", F.lit("x")).withColumn("vector", F.lit(0))
    got = whiten(fixed_point(table, 4)).toPandas()
    assert sorted(got.vec_id.fillna(-1)) == [-1, -1, 0, 0, 0, 0, 1, 1] and set(got.n) == {4}


@pytest.mark.parametrize("rows", [[], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])], [(1, [])]])
def test_nothing_to_whiten(spark, rows):
    got = whiten(spark.createDataFrame(rows, ROWS))
    assert got.count() == 0 and "identity_error" in got.columns
