"""Whitening against numpy's own decomposition, and odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from clickmart.llm import whitening


@pytest.mark.parametrize("width,rank", [(1, 1), (5, 3), (40, 40), (33, 20)])
def test_decomposition_equals_numpy(width, rank):
    part = np.random.default_rng(width).normal(size=(width, rank)) * np.logspace(0, -4, rank)
    matrix = part @ part.T
    values, directions = whitening.jacobi(whitening.pivoted_cholesky(matrix))
    assert np.allclose(values[:rank], np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-6, atol=1e-14 * values[0])
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ directions, directions * values, atol=1e-13 * values[0])


def test_whitened_vectors_equal_a_plain_computation(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) * [5, 3, 2, 1, 1, 0.5]).tolist()
    rows = [(i, v, 1) for i, v in enumerate([*vectors, vectors[0], vectors[0]])]
    odd = [(900, None, 1), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (902, [math.nan] * 6, 1), (903, [math.inf] * 6, 1),
           (904, [], 1), (905, [1.0, 2.0], 1)]
    table = spark.createDataFrame([*rows, *odd], "id int, embedding array<double>, n int")
    found = sorted(whitening.whiten(table).collect(), key=lambda r: (r["id"], r["component"]))
    x = np.floor(np.array([v for _, v, _ in rows]) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = np.abs((x - total / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    assert [(r["id"], r["component"]) for r in found] == [(i, c) for i, _, _ in rows for c in range(1, 5)]
    assert np.allclose(np.abs([r["whitened"] for r in found]), expected.ravel(), atol=1e-9)
    assert [r["deviation"] for r in found[::4]] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert {r["n"] for r in found} == {n} and max(r["identity_error"] for r in found) < 1e-9
    assert np.allclose([r["explained"] for r in found[:4]], values[::-1][:4] / values.sum())


def test_few_directions_and_empty_tables(spark):
    def run(rows):
        return whitening.whiten(spark.createDataFrame(rows, "id int, embedding array<float>")).collect()

    line = run([(1, [0.0, 0.0]), (2, [1.0, 1.0]), (3, [2.0, 2.0])])
    assert [r["component"] for r in line] == [1, 1, 1] and line[0]["explained"] == pytest.approx(1)
    assert run([]) == [] and run([(1, [1.0, 2.0]), (1, [1.0, 2.0])]) == [] and run([(1, None)]) == []
    huge = run([(1, [3e15]), (2, [0.0]), (3, [1.0])])
    assert {r["deviation"] for r in huge if r["id"] == 1} == {None}
