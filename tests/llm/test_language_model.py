"""The class-based language model against plain versions, on words made up for the tests."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.language_model import DISCOUNT, ClassModel, exchange_classes, scored

KINDS = [[f"{kind}{i}" for i in range(12)] for kind in ("ba", "ko", "ti")]


def likelihood(counts: np.ndarray, placed: np.ndarray, classes: int) -> float:
    table = np.zeros((classes, classes))
    np.add.at(table, (placed[:, None], placed[None, :]), counts)
    pairs, follows, leads = ((n * np.log(np.maximum(n, 1))).sum() for n in (table, table.sum(axis=0), table.sum(axis=1)))
    return pairs - follows - leads


def test_exchange_equals_trying_every_class():
    counts = np.random.default_rng(5).integers(0, 30, (14, 14))
    placed = np.arange(14) % 4
    for _ in range(3):
        for word in np.argsort(-counts.sum(axis=1), kind="stable"):
            tried = [likelihood(counts, np.where(np.arange(14) == word, c, placed), 4) for c in range(4)]
            if max(tried) > tried[placed[word]] + 1e-6:
                placed[word] = int(np.argmax(tried))
    assert exchange_classes(counts, classes=4, sweeps=3).tolist() == placed.tolist()


def test_probabilities_add_up_to_one():
    make = np.random.default_rng(6)
    path = make.integers(0, 40, 2000)
    placed, times = np.arange(40) % 5, np.bincount(path, minlength=40)
    table = np.zeros((5, 5))
    np.add.at(table, (placed[np.roll(path, 1)], placed[path]), 1)
    steps = ClassModel(table, np.bincount(placed[times > 0], minlength=5)).steps()
    for before in range(6):
        seen = sum((times[w] - DISCOUNT) * 10 ** steps[before, placed[w]] for w in range(40) if times[w])
        assert seen + 10 ** steps[before, 5] == pytest.approx(1)


@pytest.fixture(scope="module")
def texts():
    """Kinds of words take turns; one word in ten occurs once or twice."""
    pick = random.Random(7)
    return [" ".join(f"{'bakoti'[i % 3 * 2:i % 3 * 2 + 2]}-{pick.randrange(3000)}" if pick.random() < 0.1 else pick.choice(KINDS[i % 3])
                     for i in range(pick.randrange(60))) for _ in range(300)]


@pytest.mark.parametrize("common", [10, 100_000])
def test_each_word_depends_on_the_one_before(spark, texts, common):
    rare = next(w for t in texts for w in t.split() if "-" in w)
    words = ["ba1", "ko2", rare, "unseen"]
    asked = [" ".join(w) for n in (1, 2, 3) for w in product(words, repeat=n)]
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(i + 1000, t, False) for i, t in enumerate(asked)]
    found = scored(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn"), common).collect()
    score = {asked[r["doc_id"] - 1000]: r["score"] for r in found if r["doc_id"] >= 1000}
    for x, y, z in product(words, repeat=3):
        assert score[f"{x} {y} {z}"] + score[y] == pytest.approx(score[f"{x} {y}"] + score[f"{y} {z}"])
    assert score["ba1 ko2"] > score["ko2 ba1"] + 0.5
    learned = [r for r in found if r["doc_id"] < 1000]
    assert sum(r["score"] for r in learned) > sum(r["base_score"] for r in learned)
