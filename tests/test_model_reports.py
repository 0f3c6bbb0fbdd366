"""Tables made from the saved models, worked out again with numpy from their rows."""

from __future__ import annotations

import numpy as np
import pytest

from courierlens.ml import forests, segments
from courierlens.operators import features as feat
from courierlens.plans import features, jobs, models
from courierlens.session import table_path
from courierlens.sources.tables import Tables


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    """All five models, retrained on the small tables."""
    jobs.retrain_all(spark, small_dir)
    return small_dir


@pytest.fixture(scope="module")
def clustered(spark, trained):
    """Users with their features and segment, and the segments' centres."""
    t = Tables(spark, trained)
    users = feat.user_features(t.users, t.orders).toPandas().sort_values("user_id")
    found = {r.user_id: r.cluster for r in models.segment_assign(spark, trained).collect()}
    users["cluster"] = [found[x] for x in users.user_id]
    values = users[segments.FEATURES].astype(float)
    mean, spread = values.mean(), values.std(ddof=0)
    return users, mean, spread, ((values - mean) / spread).groupby(users.cluster).mean()


def nearest(values, mean, spread, centres):
    z = ((values.astype(float) - mean) / spread).to_numpy()
    distance = ((z[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    return centres.index.to_numpy()[distance.argmin(axis=1)]


def rows(table):
    return sorted(map(tuple, table.collect()), key=repr)


def test_segment_tables(spark, trained, clustered):
    users, mean, spread, centres = clustered
    assert (nearest(users[segments.FEATURES], mean, spread, centres) == users.cluster).all()
    sizes = sorted(users.groupby("cluster").size().items())
    assert [tuple(r) for r in models.segment_sizes(spark, trained).collect()] == sizes
    first = [(cluster, rank, user) for cluster, group in users.groupby("cluster")
             for rank, user in enumerate(group.user_id.head(20), 1)]
    members = models.segment_members(spark, trained)
    assert rows(members.select("cluster", "rank", "user_id")) == sorted(first, key=repr)
    profiles = members.drop("cluster", "rank")
    assert profiles.exceptAll(Tables(spark, trained).users.distinct()).isEmpty()
    jobs.dashboard_refresh(spark, trained)
    for name, job in (("segment_sizes", models.segment_sizes),
                      ("segment_members", models.segment_members)):
        stored = spark.read.parquet(table_path(spark, trained, f"dashboard/{name}"))
        assert rows(stored) == rows(job(spark, trained))


def test_segments_as_if_nobody_had_ordered(spark, trained, clustered):
    users, mean, spread, centres = clustered
    want = nearest(users[segments.FEATURES].assign(order_count=0), mean, spread, centres)
    found = {r.user_id: r.cluster
             for r in models.segment_assign_zero_orders(spark, trained).collect()}
    assert found == dict(zip(users.user_id, want))


def test_segment_map_joins_segments_and_projection(spark, trained, clustered):
    cluster = dict(zip(clustered[0].user_id, clustered[0].cluster))
    places = {r.user_id: (r.pc1, r.pc2)
              for r in features.segment_projection(spark, trained).collect()}
    stored = spark.read.parquet(table_path(spark, trained, "reports/segment_map"))
    for table in (models.segment_map(spark, trained), stored):
        found = table.collect()
        assert {r.user_id: r.cluster for r in found} == cluster and len(found) == len(cluster)
        assert np.allclose([(r.pc1, r.pc2) for r in found], [places[r.user_id] for r in found])


def test_class_report_of_the_test_users(spark, trained):
    t = Tables(spark, trained)
    test = forests.high_value_split(feat.user_features(t.users, t.orders)).where("is_test")
    scores = {r.user_id: r.high_value for r in models.high_value_scores(spark, trained).collect()}
    pairs = np.array([(r[1], scores[r[0]])
                      for r in test.select("user_id", forests.HIGH_VALUE_LABEL).collect()])
    report = models.high_value_class_report(spark, trained)
    found = {r.label: r for r in report.collect()}
    for label in (0, 1):
        right = (pairs == label).all(axis=1).sum()
        actual, predicted = (pairs == label).sum(axis=0)
        row = found[str(label)]
        assert row.support == actual
        assert row.recall == pytest.approx(right / actual)
        assert row.precision == pytest.approx(right / predicted)
    assert found["accuracy"].f1 == pytest.approx((pairs[:, 0] == pairs[:, 1]).mean())
    stored = spark.read.parquet(table_path(spark, trained, "reports/high_value_class_report"))
    assert rows(stored) == rows(report)


def test_invalid_quotes_are_set_aside(spark, trained):
    scores = models.eta_quote_scores(spark, trained)
    aside = spark.read.parquet(table_path(spark, trained, "eta_quote_quarantine"))
    checked = features.validate_eta_requests(spark, trained)
    reason = checked.columns[-1]
    want = {r.request_id: r[reason] for r in checked.collect() if r[reason] is not None}
    assert {r.request_id: r.invalid_reason for r in aside.collect()} == want
    assert scores.where("eta_minutes is null").count() == aside.count() == len(want)


def test_eta_report_equals_the_holdout_of_the_saved_model(spark, trained):
    stored = spark.read.parquet(table_path(spark, trained, "reports/eta_holdout"))
    found = {r.order_id: (r.actual, r.predicted) for r in stored.collect()}
    want = {r.order_id: (r.actual, r.predicted)
            for r in models.eta_holdout(spark, trained).collect()}
    assert found.keys() == want.keys()
    assert np.allclose([found[x] for x in want], list(want.values()))
