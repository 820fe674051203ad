"""Hard negatives against scoring every pair of random rows."""

from __future__ import annotations

import numpy as np
import pytest

from spendlens.llm import hard_negatives
from spendlens.llm.storage import ship_package

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def expected(rows, positives, negatives):
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    vectors = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(int)
    found = set()
    for i in np.flatnonzero(ids % 5 == 0):
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        same = [j for j in order if labels[j] == labels[i] and j != i][:positives]
        other = [j for j in order if labels[j] != labels[i]]
        for p in same:
            hard = [j for j in other if 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]][:negatives]
            found |= {(ids[i], ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(hard)}
    return {tuple(map(int, row)) for row in found}


@pytest.mark.parametrize(("size", "labels"), [(3, 2), (64, 4), (70, 1)])
def test_equals_scoring_every_pair(spark, monkeypatch, size, labels):
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 50)
    ship_package(spark)
    draw = np.random.default_rng(size)
    vectors = draw.standard_normal((300, size)).round(1 if size == 3 else 6)
    rows = [(i, v.tolist(), int(draw.integers(labels)), "x") for i, v in enumerate(vectors)]
    rows += [(300 + i, rows[0][1], 0, None) for i in range(20)]  # equal vectors tie
    odd = [(900, None, 1, "x"), (905, [1.0] * size, None, "x"), (910, [float("nan")] * size, 1, "x"), (915, [None] * size, 1, "x"), (920, [float("inf")] * size, 0, "x")]
    table = hard_negatives.whole_vectors(spark.createDataFrame(rows + odd + rows[:3], SCHEMA), 256)
    found = hard_negatives.hard_negatives(table, "id % 5 = 0", positives=4, negatives=3).collect()
    assert {tuple(r) for r in found} == expected(rows, 4, 3)
    assert len(found) == len(set(found))


def test_empty_table(spark):
    table = hard_negatives.whole_vectors(spark.createDataFrame([], SCHEMA), 256)
    assert hard_negatives.hard_negatives(table, "id % 5 = 0").count() == 0


def test_codes_bound_every_score_closely():
    draw = np.random.default_rng(1)
    vectors = np.floor(draw.standard_normal((500, 64)) * 32)
    low, high = hard_negatives.CodedVectors(vectors, hard_negatives.rotations(64)).bounds(vectors[:40], slice(0, 500))
    exact = vectors[:40] @ vectors.T
    assert (low <= exact).all() and (exact <= high).all()
    # So few rows can be among an anchor's five best that most are skipped.
    assert (high >= np.sort(low, axis=1)[:, -5:-4]).mean() < 0.15
