"""Model properties on the small tables and on reviews written for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from courierlens.ml import eta, forests, segments, sentiment
from courierlens.ml.common import ModelMissing, load_model, save_model
from courierlens.operators import features as feat
from courierlens.plans.models import score_orders
from courierlens.session import shared_dir
from courierlens.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables(spark, small_dir)


@pytest.fixture(scope="module")
def eta_run(tables):
    features = feat.eta_features(tables.orders, tables.riders, tables.users).persist()
    return features, eta.train(features)


def test_eta_learns_and_splits_exactly(eta_run):
    features, run = eta_run
    eligible = eta.eligible_orders(features).count()
    assert run.metrics["n_test"] == math.ceil(eligible / 5)
    assert run.metrics["n_train"] + run.metrics["n_test"] == eligible
    assert run.metrics["r2"] > 0.5 and run.metrics["mae"] >= 0
    assert run.holdout.count() == run.metrics["n_test"]


def test_eta_scores_every_row_and_survives_save_load(spark, eta_run):
    features, run = eta_run
    path = f"{shared_dir(spark)}/tests/eta_model"
    save_model(run.model, path)
    a = {r[0]: r[1] for r in score_orders(run.model, features).select("order_id", "eta_minutes").collect()}
    b = score_orders(load_model(path), features).collect()
    assert len(b) == features.count() == len(a)
    for r in b:
        assert (a[r["order_id"]] is None and r["eta_minutes"] is None) or \
            a[r["order_id"]] == pytest.approx(r["eta_minutes"])
        assert (r["eta_minutes"] is None) == (r["invalid_reason"] is not None)


def test_missing_model_fails(spark):
    with pytest.raises(ModelMissing):
        load_model(f"{shared_dir(spark)}/tests/no_such_model")


@pytest.fixture(scope="module")
def user_rows(tables):
    return feat.user_features(tables.users, tables.orders).persist()


def test_high_value_probabilities_and_importances(spark, user_rows):
    run = forests.train_high_value(user_rows)
    scored = forests.predict_high_value(run.model, user_rows).collect()
    assert len(scored) == user_rows.count()
    for r in scored:
        assert 0.0 <= r["high_value_probability"] <= 1.0
        assert r["high_value"] == int(r["high_value_probability"] > 0.5)
    imp = forests.importances(spark, run.model, forests.HIGH_VALUE_FEATURES).collect()
    assert [r["feature"] for r in imp] == forests.HIGH_VALUE_FEATURES
    assert all(r["importance"] >= 0 for r in imp)
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert 0 <= run.metrics["accuracy"] <= 1 and 0 <= run.metrics["f1"] <= 1


def test_rider_predictions_stay_within_training_range(spark, tables):
    rows = feat.rider_features(tables.riders, tables.orders).persist()
    run = forests.train_rider(rows)
    ratings = [r[0] for r in rows.where(F.col("rating").isNotNull()).select("rating").collect()]
    for r in forests.predict_rider(run.model, rows).collect():
        assert min(ratings) - 1e-9 <= r["predicted_rating"] <= max(ratings) + 1e-9
    imp = forests.importances(spark, run.model, forests.RIDER_FEATURES).collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-9)


def test_segments_obey_k_means_laws(user_rows):
    run = segments.train_segments(user_rows)
    scaling, centres = run.extras["scaling"], np.array(run.extras["centres"])
    z = segments.standardized(user_rows, scaling)
    got = segments.assign(run.model, user_rows).join(z, "user_id").collect()
    pts = np.array([[r[c] for c in segments.Z_COLUMNS] for r in got])
    lab = np.array([r["cluster"] for r in got])
    assert sum(run.extras["sizes"].values()) == len(got)
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (lab == d.argmin(axis=1)).all()
    for k in range(len(centres)):
        if (lab == k).any():
            assert np.allclose(pts[lab == k].mean(axis=0), centres[k], atol=1e-6)
    assert list(centres[:, 0]) == sorted(centres[:, 0])
    assert run.metrics["inertia"] == pytest.approx(float(d.min(axis=1).sum()), rel=1e-9)


def test_existing_cluster_column_is_kept(user_rows):
    run = segments.train_segments(user_rows)
    pre = user_rows.withColumn("cluster", F.lit(9).cast("long"))
    assert {r[0] for r in segments.assign(run.model, pre).select("cluster").collect()} == {9}


def test_projection_matches_numpy(user_rows):
    z = segments.standardized(user_rows).persist()
    got = {r["user_id"]: (r["pc1"], r["pc2"]) for r in segments.project(z).collect()}
    rows = z.collect()
    x = np.array([[r[c] for c in segments.Z_COLUMNS] for r in rows])
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False, bias=True))
    for i, idx in enumerate(np.argsort(vals)[::-1][:2]):
        v = vecs[:, idx]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        proj = xc @ v
        for r, p in zip(rows, proj):
            assert got[r["user_id"]][i] == pytest.approx(p, abs=1e-9)
    pc1 = np.array([got[r["user_id"]][0] for r in rows])
    assert pc1.var() == pytest.approx(vals.max(), rel=1e-9)


# Reviews made up for this test: clearly worded, with a noisy minority.
GOOD = ["great fast delivery", "excellent packaging and polite rider", "loved it great service",
        "fast and fresh", "excellent quick delivery"]
BAD = ["late and cold food", "terrible rude rider", "damaged package very late",
       "worst service ever", "cold and late again"]


def made_up_reviews(spark, n=200):
    rows = []
    for i in range(n):
        good = i % 2 == 0
        words = (GOOD if good else BAD)[i % 5]
        rows.append((i + 1, words.upper() if i % 7 == 0 else words, 1 if good else 0))
    return spark.createDataFrame(rows, "feedback_id long, review string, sentiment long")


def test_sentiment_learns_clear_reviews(spark):
    run = sentiment.train(made_up_reviews(spark))
    assert run.metrics["accuracy"] >= 0.95
    scored = sentiment.predict(run.model, spark.createDataFrame(
        [(1, "GREAT FAST DELIVERY"), (2, "great fast delivery"), (3, ""), (4, "zzz qqq")],
        "feedback_id long, review string")).collect()
    assert scored[0]["confidence"] == pytest.approx(scored[1]["confidence"])
    assert scored[0]["sentiment_name"] == "Positive"
    assert scored[2]["confidence"] == pytest.approx(scored[3]["confidence"])
    assert all(0.5 <= r["confidence"] <= 1.0 for r in scored)


def test_sentiment_solution_matches_newton_on_the_c1_objective(spark):
    labels = made_up_reviews(spark, 120)
    run = sentiment.train(labels)
    model = run.model
    split = sentiment.sentiment_split(labels).where(~F.col("is_test"))
    feats = model.transform(split).select(vector_to_array("_sent_features").alias("x"),
                                          F.col("sentiment").cast("double").alias("y")).collect()
    x = np.array([r["x"] for r in feats])
    y = np.array([r["y"] for r in feats])
    xa = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xa.shape[1])
    penalty = np.ones(xa.shape[1])
    penalty[-1] = 0.0  # intercept not penalized
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ w))
        grad = xa.T @ (p - y) + penalty * w
        hess = (xa * (p * (1 - p))[:, None]).T @ xa + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    lr = model.stages[-1]
    assert np.allclose(lr.coefficients.toArray(), w[:-1], atol=1e-4)
    assert lr.intercept == pytest.approx(w[-1], abs=1e-4)


def test_eta_error_by_traffic_covers_the_test_orders(spark, small_dir, eta_run):
    from courierlens.plans.models import eta_error_by_traffic
    from courierlens.session import model_path
    _, run = eta_run
    save_model(run.model, model_path(spark, small_dir, "eta"))
    rows = eta_error_by_traffic(spark, small_dir).collect()
    n = run.metrics["n_test"]
    assert sum(r["n"] for r in rows) == n
    assert sum(r["mae"] * r["n"] for r in rows) / n == pytest.approx(run.metrics["mae"], rel=1e-9)
    assert all(r["rmse"] >= r["mae"] - 1e-12 for r in rows)


def test_segment_profile_counts_every_user(spark, small_dir, user_rows):
    from courierlens.plans.models import segment_profile
    from courierlens.session import model_path
    run = segments.train_segments(user_rows)
    save_model(run.model, model_path(spark, small_dir, "segments"))
    rows = segment_profile(spark, small_dir).collect()
    assert sum(r["users"] for r in rows) == user_rows.count()
    assert all(0.0 <= r["high_value_share"] <= 1.0 for r in rows)


def test_forests_share_the_trees_and_average_them(spark):
    rows = spark.range(300).selectExpr(
        "id as rider_id", "id % 17 as avg_speed_kmph", "id % 5 as experience_months",
        "id % 7 as rider_order_count", "id % 3 as rider_avg_delivery",
        "cast(id % 11 as double) as rating")
    model = forests.train_rider(rows, num_trees=15, max_depth=3).model
    grown = model.stages[2:]
    assert len(grown) == forests.FORESTS and sum(f.getNumTrees for f in grown) == 15
    assert len({f.toDebugString.split("\n", 1)[1] for f in grown}) == len(grown)
    for row in forests.predict_rider(model, rows.limit(5)).join(
            model.transform(rows), "rider_id").collect():
        votes = sum(f.getNumTrees * row[f.getPredictionCol()] for f in grown)
        assert row.predicted_rating == pytest.approx(votes / 15)


def test_partitions_of_segment_training_follow_the_cores(spark):
    most = segments.PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    users = spark.range(400).selectExpr(
        "id as user_id", "id % 50 as age", "id % 90 as avg_monthly_spend",
        "id % 7 as loyalty_score", "id % 13 as order_count").repartition(3 * most).persist()
    users.count()
    spark.sparkContext.setJobGroup("segments", "segments")
    try:
        segments.train_segments(users)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        users.unpersist()
    tracker = spark.sparkContext.statusTracker()
    tasks = [tracker.getStageInfo(stage).numTasks
             for job in tracker.getJobIdsForGroup("segments")
             for stage in tracker.getJobInfo(job).stageIds if tracker.getStageInfo(stage)]
    assert sorted(tasks)[len(tasks) // 2] <= most
