"""K-means over blocks of points, on numbers made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from courierlens.ml import k_means


def fit(points, counts):
    return k_means.fit(points, points.count(), ["x", "y"], "id", counts, 300, 1, 0.0, 4)


def test_models_fitted_together_equal_those_fitted_alone(spark, monkeypatch):
    monkeypatch.setattr(k_means, "POINTS_IN_PARTITION", 50)
    rng = np.random.default_rng(4)
    spots = np.array([[0, 0], [9, 0], [0, 9], [30, 30]])
    made_up = [(i, *map(float, spots[i % 4] + rng.normal(size=2))) for i in range(400)]
    rows = spark.createDataFrame(made_up, "id long, x double, y double").persist()
    points = np.array(made_up)[:, 1:]
    together = fit(rows, [2, 3, 4])
    for count, found in zip((2, 3, 4), together):
        centres = np.array(found.centres)
        nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        assert len(centres) == count and found.iterations < 300
        assert np.array([points[nearest == n].mean(axis=0) for n in range(count)]) == pytest.approx(centres)
        assert np.array(fit(rows, [count])[0].centres) == pytest.approx(centres)
    assert np.abs(np.array(together[2].centres) - np.array(sorted(spots.tolist()))).max() < 1


def test_equal_points_share_a_centre(spark):
    rows = spark.range(20).selectExpr("id", "double(id % 2) as x", "1.0D as y")
    assert [model.centres for model in fit(rows, [1, 5])] == [[[0.5, 1.0]], [[0.0, 1.0], [1.0, 1.0]]]


def test_passes_do_not_multiply_with_the_number_of_models(spark):
    rows = spark.range(300).selectExpr("id", "double(id * id % 101) as x", "double(id % 37) as y")
    spark.sparkContext.setJobGroup("k-means", "k-means")
    try:
        found = fit(rows, [2, 3, 4, 5, 6])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("k-means"))
    assert jobs <= max(model.iterations for model in found) + 2 * 6 + 5


def test_few_points_are_one_task_whatever_their_partitions(spark):
    rows = spark.range(300).selectExpr("id", "double(id % 41) as x", "double(id % 37) as y").repartition(9)
    rows = rows.persist()
    rows.count()
    spark.sparkContext.setJobGroup("few", "few")
    try:
        k_means.fit(rows, 300, ["x", "y"], "id", [4], 300, 1, 0.0, 4)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        rows.unpersist()
    tracker = spark.sparkContext.statusTracker()
    last = max(tracker.getJobIdsForGroup("few"))
    assert [tracker.getStageInfo(stage).numTasks for stage in tracker.getJobInfo(last).stageIds][-1] == 1
