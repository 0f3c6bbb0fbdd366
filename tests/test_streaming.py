"""Streams over files that arrive in two waves equal the batch jobs.

The first wave holds the newer order versions and the second the older ones
plus repeated rows, so merging must keep the latest version whatever arrives
last. Each stream runs once per wave from the same checkpoint, which also
checks that a restarted stream neither loses nor repeats rows.
"""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courierlens.ml import eta, sentiment
from courierlens.ml.common import save_model
from courierlens.operators import features as feat
from courierlens.operators.dedupe import latest_version, unique_requests
from courierlens.plans.models import score_orders, score_requests
from courierlens.session import model_path
from courierlens.sources.tables import Tables
from courierlens.streaming import jobs as streams


def _write_parts(table, folder, parts):
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def stream_data(small_dir, tmp_path_factory):
    """A data folder whose streamed tables are folders of part files."""
    root = tmp_path_factory.mktemp("arriving")
    for name in ("app_users", "riders", "products"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), root / f"{name}.parquet")
    orders = pq.read_table(os.path.join(small_dir, "delivery_orders.parquet"))
    cut = pc.quantile(orders["updated_at"].cast("int64"), q=0.5)[0].as_py()
    newer = orders.filter(pc.greater(orders["updated_at"].cast("int64"), cut))
    older = orders.filter(pc.less_equal(orders["updated_at"].cast("int64"), cut))
    waves = {"delivery_orders": ([newer.slice(0, newer.num_rows // 2), newer.slice(newer.num_rows // 2)],
                                 [older, orders.slice(0, 50)])}
    for name in ("feedback", "eta_requests"):
        t = pq.read_table(os.path.join(small_dir, f"{name}.parquet"))
        half = t.num_rows // 2
        waves[name] = ([t.slice(half)], [t.slice(0, half), t.slice(half, 20)])
    return str(root), waves


def _wave(root, waves, index):
    for name, parts in waves.items():
        folder = os.path.join(root, f"{name}.parquet")
        existing = len(os.listdir(folder)) if os.path.isdir(folder) else 0
        os.makedirs(folder, exist_ok=True)
        for i, part in enumerate(parts[index]):
            pq.write_table(part, os.path.join(folder, f"part-{existing + i:03d}.parquet"))


@pytest.fixture(scope="module")
def streamed(spark, stream_data, tmp_path_factory):
    """Run every stream over both waves; return the final outputs."""
    root, waves = stream_data
    state = tmp_path_factory.mktemp("stream-state")
    _wave(root, waves, 0)
    t = Tables(spark, root)
    eta_model = eta.train(feat.eta_features(t.orders, t.riders, t.users), max_iter=5).model
    save_model(eta_model, model_path(spark, root, "eta"))
    labels = feat.sentiment_labels(t.feedback)
    save_model(sentiment.train(labels, max_iter=20).model, model_path(spark, root, "sentiment"))
    jobs = {"upsert": streams.orders_stream_upsert, "kpi": streams.kpi_overview_stream,
            "daily": streams.order_kpis_daily_stream, "eta": streams.eta_stream_scores,
            "sentiment": streams.sentiment_stream_scores, "quotes": streams.eta_quote_stream}
    for name, job in jobs.items():
        job(spark, root, state_dir=str(state / name))
    _wave(root, waves, 1)
    out = {name: job(spark, root, state_dir=str(state / name)).collect() for name, job in jobs.items()}
    return root, eta_model, out


def _rows(rows, key):
    return {tuple(r[k] for k in key): r.asDict() for r in rows}


def test_upsert_stream_keeps_latest_versions(spark, streamed):
    root, _, out = streamed
    want = _rows(latest_version(Tables(spark, root).orders).collect(), ["order_id"])
    got = _rows(out["upsert"], ["order_id"])
    assert len(out["upsert"]) == len(got) == len(want)
    assert got == want


def test_eta_stream_scores_each_version_once(spark, streamed):
    root, model, out = streamed
    t = Tables(spark, root)
    versions = t.orders.dropDuplicates(["order_id", "updated_at"])
    speed = t.riders.select(F.col("rider_id").alias("delivery_partner_id"), "avg_speed_kmph")
    loyalty = t.users.select("user_id", "loyalty_score").distinct()
    features = versions.join(speed, "delivery_partner_id", "left").join(loyalty, "user_id", "left")
    batch = score_orders(model, features, keys=("order_id", "updated_at"))
    want = _rows(batch.collect(), ["order_id", "updated_at"])
    got = _rows(out["eta"], ["order_id", "updated_at"])
    assert len(out["eta"]) == len(got) == len(want)
    for k, w in want.items():
        assert got[k]["invalid_reason"] == w["invalid_reason"]
        assert (got[k]["eta_minutes"] is None) == (w["eta_minutes"] is None)
        if w["eta_minutes"] is not None:
            assert got[k]["eta_minutes"] == pytest.approx(w["eta_minutes"], rel=1e-12)


def test_quote_stream_equals_batch_and_drops_repeats(spark, streamed):
    root, model, out = streamed
    requests = unique_requests(Tables(spark, root).eta_requests)
    want = _rows(score_requests(model, requests).collect(), ["request_id"])
    got = _rows(out["quotes"], ["request_id"])
    assert len(out["quotes"]) == len(got) == len(want)
    for k, w in want.items():
        assert got[k]["invalid_reason"] == w["invalid_reason"]
        if w["eta_minutes"] is not None:
            assert got[k]["eta_minutes"] == pytest.approx(w["eta_minutes"], rel=1e-12)


def test_sentiment_stream_scores_each_review_once(spark, streamed):
    root, _, out = streamed
    ids = [r["feedback_id"] for r in out["sentiment"]]
    assert len(ids) == len(set(ids)) == Tables(spark, root).feedback.select("feedback_id").distinct().count()
    assert all(0.5 <= r["confidence"] <= 1.0 for r in out["sentiment"])
