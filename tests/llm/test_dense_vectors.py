"""Near vectors in dense groups against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from millrace.llm import vectors as module
from millrace.llm.vectors import near_vectors, thinned, unit


def test_no_pivot_is_near_an_earlier_one():
    random = np.random.default_rng(3)
    pivots = unit(list(np.vstack([random.normal(size=(40, 8)), random.normal(size=8) + 0.05 * random.normal(size=(1500, 8))])))
    kept = thinned(pivots, 0.93)
    assert (np.triu(kept @ kept.T, 1) < 0.93).all()
    assert ((pivots @ kept.T).max(axis=1) >= 0.93 - 1e-12).all()


@pytest.mark.parametrize("spread, chunk", [(0.1, 20_000), (0.25, 300)])
def test_links_of_a_dense_group_are_found(spark, monkeypatch, spread, chunk):
    monkeypatch.setattr(module, "CHUNK", chunk)
    random, size = np.random.default_rng(4), 64
    centre = random.normal(size=size)
    dense = centre + spread * random.normal(size=(1500, size))
    rows = np.vstack([dense, random.normal(size=(2500, size))]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r["n_links"] for r in near_vectors(table).collect()}
    plain = unit(list(rows))
    expected = (plain @ plain.T >= 0.93).sum(axis=1) - 1
    assert all(found[i] <= n for i, n in enumerate(expected))
    assert sum(found.values()) >= 0.98 * expected.sum() > 10_000
