"""Boosted trees against a plain calculation, on numbers made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from courierlens.ml import boosted_trees, eta


def plain_tree(bins, residual, depth):
    """The mean residual of each row's leaf, with every cut tried in turn."""
    best = None
    for i in range(bins.shape[1] if depth else 0):
        for cut in np.unique(bins[:, i])[:-1]:
            left = bins[:, i] <= cut
            error = sum(((side - side.mean()) ** 2).sum() for side in (residual[left], residual[~left]))
            if best is None or error < best[0]:
                best = error, left
    if best is None:
        return np.full(len(residual), residual.mean())
    found = np.empty(len(residual))
    for side in (best[1], ~best[1]):
        found[side] = plain_tree(bins[side], residual[side], depth - 1)
    return found


def test_trees_equal_a_plain_calculation(spark, monkeypatch):
    monkeypatch.setattr(boosted_trees, "ROWS_IN_PARTITION", 100)
    rng = np.random.default_rng(3)
    bins = np.column_stack([rng.integers(0, 256, 400), rng.integers(0, 9, 400), rng.integers(0, 2, 400)])
    label = bins[:, 0] / 20 + bins[:, 1] * bins[:, 2] + rng.random(400)
    rows = spark.createDataFrame([(i, *map(int, b), float(y)) for i, (b, y) in enumerate(zip(bins, label))],
                                 "id long, a int, b int, c int, label double")
    model = boosted_trees.fit(rows, 400, {"a": 256, "b": 9, "c": 2}, "label", 5.0, 7, 3, 0.3, "found")
    want = np.full(400, 5.0)
    for _ in range(7):
        want += 0.3 * plain_tree(bins, label - want, 3)
    got = {row.id: row.found for row in model.transform(rows).collect()}
    assert [got[i] for i in range(400)] == pytest.approx(list(want), abs=1e-4)


def test_the_first_tree_moves_by_the_learning_rate(spark):
    rows = spark.range(40).selectExpr(
        "id as order_id", "double(1 + id % 2) as distance_km", "20.0D as avg_speed_kmph",
        "50L as loyalty_score", "300.0D as order_value", "'low' as traffic_level",
        "10.0D * (1 + id % 2) as delivery_time_minutes")
    model, _ = eta.fit(rows, 40, max_iter=1)
    found = {(row.distance_km, round(row.eta_minutes, 6)) for row in eta.predict(model, rows).collect()}
    assert found == {(1.0, 14.5), (2.0, 15.5)}
