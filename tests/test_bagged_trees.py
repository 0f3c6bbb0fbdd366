"""Trees grown in parts, on numbers made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from courierlens.ml import bagged_trees, forests
from courierlens.ml.common import load_model, save_model
from courierlens.session import shared_dir


@pytest.fixture(scope="module")
def made_up(spark):
    rng = np.random.default_rng(5)
    rows = [(i, *map(int, rng.integers(0, 200, 3)), float(rng.random())) for i in range(600)]
    return spark.createDataFrame(rows, "id long, a int, b int, c int, label double").persist()


def trees(rows, **options):
    given = dict(num_trees=3, n_tried=3, max_depth=float("inf"), min_instances=1, seed=1,
                 prediction="mean") | options
    return bagged_trees.fit(rows, rows.count(), ["a", "b", "c"], "id", "label", **given)


def scores(model, rows):
    return {row.id: row["mean"] for row in model.transform(rows).collect()}


def test_trees_grown_in_parts_equal_those_grown_at_once(spark, made_up):
    # Nodes of two rows can be cut equally well by several features, so none gets so small.
    whole, parts = (trees(made_up, min_instances=10, rows_at_once=n) for n in (1000, 60))
    assert whole.trees.count() == 3 and parts.trees.count() > 30
    found = scores(parts, made_up)
    assert found == pytest.approx(scores(whole, made_up)) and len(found) == 600
    assert parts.importances() == pytest.approx(whole.importances())
    path = f"{shared_dir(spark)}/tests/parts"
    save_model(parts, path)
    assert scores(bagged_trees.TreesModel.load(path), made_up) == found


def test_a_tree_without_limits_fits_every_row_of_its_sample(made_up):
    found = scores(trees(made_up, num_trees=1), made_up)
    rows = made_up.selectExpr("id", "label", "xxhash64(1, id) as hash").toPandas()
    drawn = rows[bagged_trees.times_drawn(rows.hash.to_numpy(), 0) > 0]
    assert 330 < len(drawn) < 430
    assert [found[i] for i in drawn.id] == pytest.approx(list(drawn.label), abs=1e-9)


def test_trees_grow_deeper_than_thirty_cuts(spark):
    rows = spark.range(60).selectExpr(
        "id as rider_id", "id as avg_speed_kmph", "0 as experience_months",
        "0 as rider_order_count", "0 as rider_avg_delivery", "pow(3.0D, id) as rating")
    model = forests.train_rider(rows, num_trees=1).model
    path = f"{shared_dir(spark)}/tests/deep"
    save_model(model, path)
    tree = load_model(path).stages[-1].trees.first()
    child, depth = np.frombuffer(tree.child, "<i4"), {0: 0}
    for node, left in enumerate(child):
        if left:
            depth[left] = depth[left + 1] = depth[node] + 1
    assert max(depth.values()) > 30
