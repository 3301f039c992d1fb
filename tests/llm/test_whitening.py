"""Whitening against plain covariances in Python's whole numbers. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from millrace.llm.whitening import exact_sums, whitened


@pytest.mark.parametrize("low, high", [(-3000, 200_000), (0, 2 ** 60), (5, 6)])
def test_sums_from_bit_planes_are_exact(low, high):
    x = np.random.default_rng(1).integers(low, high, (131, 5))
    plain = x.astype(object)
    total, products = exact_sums(x)
    assert (total == plain.sum(axis=0)).all() and (products == plain.T @ plain).all()


def test_whitened_vectors(spark):
    random = np.random.default_rng(2)
    vectors = [(i, v.tolist(), 1) for i, v in enumerate((random.normal(size=(300, 10)) * np.arange(1, 11)).astype(np.float32))]
    unusable = [(901, None, 1), (902, [float("nan")] * 10, 1), (903, [math.inf] * 10, 1), (904, [None] + [1.0] * 9, 1), (905, [], 1)]
    repeated = [vectors[3], (None, vectors[4][1], 1)]
    found = whitened(spark.createDataFrame(vectors + unusable + repeated, "vec_id long, embedding array<float>, n int").repartition(4)).collect()
    x = [[math.floor(1024 * c) + 100_000 for c in v] for _, v, _ in vectors + repeated]
    n, total = len(x), [sum(column) for column in zip(*x)]
    apart = np.array([[n * a - s for a, s in zip(row, total)] for row in x], object)
    covariance = (apart.T @ apart / n ** 3).astype(float)
    values, components = np.linalg.eigh(covariance)
    assert len(found) == 8 * n and {r["component"] for r in found} == set(range(1, 9)) and {r["n"] for r in found} == {n}
    ids = [i for i, _, _ in vectors + repeated]
    for r in found:
        at, k = ids.index(r["vec_id"]), 10 - r["component"]
        assert r["deviation"] == sum(a * a for a in apart[at])
        assert abs(r["whitened"]) == pytest.approx(abs(float(apart[at].astype(float) @ components[:, k])) / n / math.sqrt(values[k]), abs=1e-9)
        assert r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert 0 <= r["identity_error"] < 1e-9
    assert sum(r["vec_id"] == 3 for r in found) == 16


def test_vectors_without_variance_and_other_lengths(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.5]), (3, [5.0])]
    found = {(r["vec_id"], r["component"]): r for r in whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found.keys() == {(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)}
    assert abs(found[1, 1]["whitened"]) == pytest.approx(1) and found[1, 2]["whitened"] is None and found[1, 2]["explained"] == 0
    assert found[3, 1]["whitened"] is None and found[3, 1]["n"] == 1 and found[3, 1]["deviation"] == 0
    assert whitened(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
