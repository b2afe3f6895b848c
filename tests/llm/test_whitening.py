"""Whitened vectors against a direct decomposition.  All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kiln.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component int, n int"


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(90, 1, 40),
        [5.0, 5, 5, 2, 2, 1, 0],
        [*(50 + 1e-7 * np.arange(9)), *(3 + 1e-5 * np.arange(9)), 1, 0.5],
        [0.0, 0, 0],
        [2.0],
    ],
    ids=["apart", "equal", "clustered", "none", "single"],
)
def test_refined_vectors_are_right_to_double_precision(values):
    values = np.sort(np.array(values))[::-1]
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    got, vectors = whitening.refined_eigenvectors(matrix)
    size = max(values.max(), 1)
    assert np.abs(got - values).max() < 2e-14 * size * len(values)
    assert np.abs(matrix @ vectors - vectors * got).max() < 2e-15 * size * len(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 5e-15


def test_whitening_equals_a_direct_decomposition(spark):
    draw = np.random.default_rng(5)
    data = (draw.normal(size=(400, 12)) @ draw.normal(size=(12, 12)) / 10).astype(np.float32)
    data[50:90] = data[50]
    rows = [(k, [float(c) for c in v], 1, 1) for k, v in enumerate(data)]
    odd = [
        (900, None),
        (901, [None] + [0.1] * 11),
        (902, [math.nan] * 12),
        (903, [math.inf] * 12),
        (904, []),
        (905, [0.5] * 3),
        (906, [3e38] * 12),
    ]
    rows += [(k, v, 1, 1) for k, v in odd] + [rows[7], (None, rows[8][1], 1, 1)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()

    kept = np.vstack([data, data[7], data[8]])
    ids = [*range(400), 7, None]
    steps = np.floor(kept.astype(float) * 1024).astype(np.int64) + 100_000
    n, sums = len(steps), steps.sum(axis=0)
    centred = steps - sums / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    white = centred @ vectors / np.sqrt(values)

    assert len(found) == n * 8
    assert {r["n"] for r in found} == {n}
    assert {r["identity_error"] for r in found} != {None} and max(r["identity_error"] for r in found) < 1e-9
    at = {v: k for k, v in enumerate(ids)}
    signs = {r["component"]: np.sign(r["whitened"] * white[0, r["component"] - 1]) for r in found if r["vec_id"] == 0}
    for r in found:
        k, c = at[r["vec_id"]], r["component"]
        assert r["deviation"] == sum((n * int(x) - int(s)) ** 2 for x, s in zip(steps[k], sums, strict=True))
        assert abs(r["whitened"] * signs[c] - white[k, c - 1]) < 1e-9
        assert abs(r["explained"] - values[c - 1] / np.trace(covariance)) < 1e-12


def test_few_and_equal_vectors(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(k, [0.5, 0.25], 1, 1) for k in range(4)], SCHEMA)).collect()
    assert len(same) == 8
    assert {(r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in same} == {(0, None, 0.0, None)}
    line = whitening.whiten(spark.createDataFrame([(0, [0.0, 0.0], 1, 1), (1, [1.0, 1.0], 1, 1)], SCHEMA)).collect()
    assert sorted(abs(r["whitened"]) for r in line if r["component"] == 1) == pytest.approx([1, 1])
    assert all(r["whitened"] is None for r in line if r["component"] == 2)
