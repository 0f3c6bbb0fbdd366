"""CSV import, input drift, retraining and the scan of segment counts."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from courierlens.ml import segments
from courierlens.ml.common import load_model
from courierlens.operators import features as feat
from courierlens.plans import features, ingest, monitoring
from courierlens.session import model_path
from courierlens.sources.schemas import FEEDBACK
from courierlens.sources.tables import Tables

HEADER = "feedback_id,rating,review,submitted_at\n"


def test_csv_files_load_value_by_value_and_bad_ones_replace_nothing(spark, tmp_path):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    Path(source).mkdir()
    file = Path(source) / "part.csv"
    file.write_text(HEADER + '1,4.0,"a ""b"", c\nd\r\n e ",2025-01-02T03:04:05.123456Z\n'
                    '2,NaN,"",2025-01-02T03:04:05Z\n3,,,2025-01-02T03:04:05Z\n'
                    '3,5.5, NA ,2025-01-02T03:04:05Z\n', encoding="utf-8", newline="")

    def load():
        return ingest.import_csv(spark, {"feedback": source}, {"feedback": target})

    report = {row.column_name: tuple(row)[2:] for row in load().collect()}
    assert report == {"feedback_id": (4, 0, None, 9.0), "rating": (4, 1, None, 9.5),
                      "review": (4, 1, 19, None), "submitted_at": (4, 0, None, None)}
    loaded = spark.read.schema(FEEDBACK).parquet(target)
    assert sorted((row.feedback_id, row.review) for row in loaded.collect() if row.review
                  is not None) == [(1, 'a "b", c\nd\r\n e '), (2, ""), (3, " NA ")]
    assert loaded.selectExpr("max(unix_micros(submitted_at)) % 1000000").first()[0] == 123456
    for bad in ("feedback_id,rating,submitted_at\n1,2,2025-01-02T03:04:05Z\n",
                HEADER.strip() + ",more\n1,2,x,2025-01-02T03:04:05Z,y\n",
                "feedback_id,review,rating,submitted_at\n1,3,4,2025-01-02T03:04:05Z\n",
                HEADER + "1,many,x,2025-01-02T03:04:05Z\n"):
        file.write_text(bad, encoding="utf-8")
        with pytest.raises(Exception, match="(?i)header|malformed"):
            load()
        assert spark.read.schema(FEEDBACK).parquet(target).count() == 4


def test_largest_gaps_match_sorted_samples(spark):
    generator = random.Random(1)
    samples = {"a": ([1, 2, 3, 4], [3, 4]), "b": ([1.0], []), "c": ([0.0, float("nan")], [-0.0]),
               "d": ([round(generator.gauss(0, 9), 1) for _ in range(3000)],
                     [round(generator.gauss(1, 9), 2) for _ in range(2000)])}
    rows = [(name, None if value is None else float(value), 1 - side, side)
            for name, sides in samples.items() for side in (0, 1) for value in [*sides[side], None]]
    found = {row.feature: tuple(row)[1:] for row in monitoring.largest_gaps(spark.createDataFrame(
        rows, "feature string, value double, orders int, requests int")).collect()}
    one, two = (np.array(side) for side in samples["d"])
    exact = max(abs((one <= x).mean() - (two <= x).mean()) for x in {*one, *two})
    assert found["a"] == (4, 2, 0.5) and found["b"] == (1, 0, None) and found["c"] == (1, 1, 0.0)
    assert found["d"] == (3000, 2000, pytest.approx(exact))


def test_ranking_of_scores_matches_all_pairs(spark):
    generator = random.Random(2)
    rows = [(1, 3.0, 1.0), (1, 5.0, 1.0), (0, 1.0, float("nan")), (0, 3.0, None), (0, 3.0, None)]
    table = spark.createDataFrame(rows, "label long, a double, b double")
    found = {row.score: tuple(row)[1:] for row in
             monitoring.rank_scores(table, "label", ["a", "b"]).collect()}
    assert found == {"a": (2, 3, pytest.approx(5 / 6)), "b": (2, 0, None)}
    rows = [(label, round(generator.gauss(label, 2), 1))
            for label in generator.choices((0, 1), k=1500)]
    ones, others = (np.array([x for label, x in rows if label == side]) for side in (1, 0))
    wins = ((ones[:, None] > others) + (ones[:, None] == others) / 2).mean()
    table = spark.createDataFrame(rows, "label long, a double")
    for factor in (1, 2):
        row = monitoring.rank_scores(table.withColumn("a", F.col("a") * factor), "label", ["a"]).first()
        assert tuple(row) == ("a", len(ones), len(others), pytest.approx(wins))
    assert tuple(monitoring.rank_scores(table.limit(0), "label", ["a"]).first()) == ("a", 0, 0, None)


def test_drift_of_eta_inputs(spark, odd_dir):
    found = {row.feature: row for row in monitoring.eta_input_drift(spark, odd_dir).collect()}
    assert set(found) == {"distance_km", "avg_speed_kmph", "loyalty_score", "order_value",
                          "traffic_level"}
    valid = features.validate_eta_requests(spark, odd_dir).where("is_valid").count()
    assert {row.requests for row in found.values()} == {valid}
    assert found["traffic_level"].orders == features.holdout_split_orders(spark, odd_dir).count()
    orders = features.eta_features(spark, odd_dir)
    usual = orders.limit(4).withColumn("traffic_level", F.lit(" LOW "))
    other = orders.limit(4).withColumn("traffic_level", F.lit("jam"))
    traffic = {row.feature: row.distance for row in monitoring.input_drift(
        usual, usual.limit(1).union(other.limit(3))).collect()}["traffic_level"]
    assert traffic == 0.75
    assert all(row.distance == 0 for row in monitoring.input_drift(orders, orders).collect())
    empty = monitoring.input_drift(orders.limit(0), orders).collect()
    assert len(empty) == 5 and all((row.orders, row.distance) == (0, None) for row in empty)


def test_silhouettes_match_all_pairs(spark, small_dir):
    t = Tables(spark, small_dir)
    users = feat.user_features(t.users, t.orders).where("user_id % 2 = 0").persist()
    for row in monitoring.scan_segment_counts(users, range(2, 5)).collect():
        model = segments.train_segments(users, k=row.segments).model
        placed = segments.standardized(users).join(
            segments.assign(model, users).select("user_id", "cluster"), "user_id").toPandas()
        points, cluster = placed[segments.Z_COLUMNS].to_numpy(), placed.cluster.to_numpy()
        squares = ((points[:, None] - points[None]) ** 2).sum(axis=2)
        total = 0.0
        for place, own in enumerate(cluster):
            mates = (cluster == own).sum() - 1
            if mates:
                a = squares[place, cluster == own].sum() / mates
                b = min(squares[place, cluster == other].mean() for other in set(cluster) - {own})
                total += (b - a) / max(a, b)
        assert row.silhouette == pytest.approx(total / len(points), abs=1e-6)
        inertia = sum(((points[cluster == own] - points[cluster == own].mean(axis=0)) ** 2).sum()
                      for own in set(cluster))
        assert row.inertia == pytest.approx(inertia, rel=1e-6)
    users.unpersist()


def test_retrained_model_is_used_only_if_it_is_better(spark, small_dir):
    found = {row.model: row for row in monitoring.eta_retrain_gate(spark, small_dir).collect()}
    current, candidate = found["current"], found["candidate"]
    assert candidate.n_train > current.n_train and candidate.n_test == current.n_test
    assert candidate.in_use == (candidate.mae < current.mae) == (not current.in_use)
    assert min(current.r2, candidate.r2) > 0.5
    assert load_model(model_path(spark, small_dir, "eta_in_use")).stages
