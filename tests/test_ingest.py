"""Ingest and merge jobs: schema checks, quarantine, repeats and reruns."""

from __future__ import annotations

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from courierlens.operators import upsert
from courierlens.operators.dedupe import latest_version
from courierlens.operators.upsert import merge_latest, read_current
from courierlens.plans import ingest
from courierlens.session import workspace
from courierlens.sources.schemas import FEEDBACK, ORDERS, USERS
from courierlens.sources.tables import SchemaMismatch, Tables, read_csv_table

T0, T1, T2 = datetime(2025, 5, 1, 9), datetime(2025, 5, 1, 10), datetime(2025, 5, 2, 8)


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def test_order_history_appends_once_and_quarantines(spark, tmp_path):
    data = tmp_path / "raw"
    data.mkdir()
    rows = [(1, 5, 7, 1.0, "low", 10.0, None, T0, T0),
            (1, 5, 7, 1.0, "low", 10.0, 12.5, T0, T1),
            (1, 5, 7, 1.0, "low", 10.0, 12.5, T0, T1),      # exact repeat
            (None, 5, 7, 1.0, "low", 10.0, 12.5, T0, T1),   # no order id
            (2, None, None, -3.0, "jam", None, None, T0, None)]  # no version time
    _orders(spark, rows).write.parquet(str(data / "delivery_orders.parquet"))
    first = ingest.orders_ingest(spark, str(data)).collect()
    again = ingest.orders_ingest(spark, str(data)).collect()
    assert len(first) == len(again) == 2
    assert {(r["order_id"], r["updated_at"]) for r in again} == {(1, T0), (1, T1)}
    bad = spark.read.parquet(f"{workspace(spark, str(data))}/tables/order_quarantine").collect()
    assert sorted(r["reason"] for r in bad) == ["null order_id", "null updated_at"]


def test_snapshot_ingest_keeps_values_and_fails_on_other_schema(spark, tmp_path):
    data = tmp_path / "raw"
    data.mkdir()
    users = [(1, 7, "MALE", "Riverside ", 1.0, 500, None, 0),
             (1, 7, "MALE", "Riverside ", 1.0, 500, None, 0),
             (None, 30, "Female", "X", 2.0, 50, None, 1)]
    spark.createDataFrame(users, USERS).write.parquet(str(data / "app_users.parquet"))
    out = ingest.users_ingest(spark, str(data)).collect()
    assert len(out) == 1 and out[0]["gender"] == "MALE" and out[0]["location"] == "Riverside "
    assert out[0]["age"] == 7 and out[0]["loyalty_score"] == 500

    other = tmp_path / "other"
    other.mkdir()
    spark.createDataFrame(users, USERS).withColumn("extra", F.lit(1)) \
        .write.parquet(str(other / "app_users.parquet"))
    with pytest.raises(SchemaMismatch):
        ingest.users_ingest(spark, str(other))


def test_reviews_keep_text_and_nan(spark, tmp_path):
    data = tmp_path / "raw"
    data.mkdir()
    rows = [(1, float("nan"), "NA", T0), (2, None, "  two\nlines \"quoted\" ", T0),
            (2, None, "  two\nlines \"quoted\" ", T0), (3, 5.0, None, T0)]
    spark.createDataFrame(rows, FEEDBACK).write.parquet(str(data / "feedback.parquet"))
    got = {r["feedback_id"]: r for r in ingest.feedback_ingest(spark, str(data)).collect()}
    assert len(got) == 3 and got[1]["review"] == "NA" and got[1]["rating"] != got[1]["rating"]
    assert got[2]["review"] == "  two\nlines \"quoted\" " and got[3]["review"] is None


def test_csv_reviews_with_line_breaks_and_quotes(spark, tmp_path):
    path = tmp_path / "feedback.csv"
    # made-up review text for the test
    path.write_text('feedback_id,rating,review,submitted_at\n'
                    '1,5.0,"Great, fast\nand ""fresh""",2025-05-01T09:00:00Z\n'
                    '2,,NA,2025-05-01T10:00:00Z\n', encoding="utf-8")
    rows = {r["feedback_id"]: r for r in read_csv_table(spark, str(path), "feedback").collect()}
    assert rows[1]["review"] == 'Great, fast\nand "fresh"'
    assert rows[2]["review"] == "NA" and rows[2]["rating"] is None


def test_merge_in_any_batches_and_order_gives_the_same_table(spark, tmp_path):
    rows = [(1, 5, None, 1.0, "low", 10.0, None, T0, T0),
            (1, 5, 7, 1.0, "low", 10.0, 12.5, T0, T2),
            (1, 5, 7, 1.0, "low", 10.0, 11.0, T0, T1),
            (2, 6, 8, 2.0, "high", 20.0, 30.0, T0, T1),
            (3, 6, 8, 2.0, "high", 20.0, None, T0, T0)]
    want = {r["order_id"]: r.asDict() for r in latest_version(_orders(spark, rows)).collect()}
    for name, batches in {"one": [rows], "newest_first": [rows[1:2], rows[2:], rows[:1]],
                          "twice": [rows, rows[::-1]]}.items():
        path = str(tmp_path / name)
        for batch in batches:
            merge_latest(spark, _orders(spark, batch), path, width=4)
        merged = read_current(spark, path, ORDERS)
        got = {r["order_id"]: r.asDict() for r in merged.collect()}
        assert got == want, name


def test_current_orders_job_matches_latest_versions(spark, small_dir, tmp_path):
    data = tmp_path / "raw"
    shutil.copytree(small_dir, data, ignore=shutil.ignore_patterns("[!d]*"))
    want = latest_version(Tables(spark, str(data)).orders)
    first = sorted(ingest.orders_upsert(spark, str(data)).collect())
    again = ingest.orders_upsert(spark, str(data))
    assert len(first) == again.count() == want.count()
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0
    assert sorted(again.collect()) == first


def test_a_merge_that_stopped_while_replacing_buckets_is_finished(spark, tmp_path, small_dir,
                                                                  monkeypatch):
    path = str(tmp_path / "orders")
    orders = Tables(spark, small_dir).orders
    older, newer = orders.where("order_id % 3 <> 0"), orders.where("order_id % 3 = 0")
    merge_latest(spark, older, path)

    def stop(*args):
        shutil.rmtree(next((tmp_path / "orders").glob("_bucket=*")))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(upsert, "_replace_buckets", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_latest(spark, newer, path)
    want = latest_version(orders.dropna(subset=["order_id"]))
    before = sorted(file.stat().st_mtime_ns for file in tmp_path.rglob("*"))
    found = read_current(spark, path, orders.schema)
    assert found.count() == want.count() and found.exceptAll(want).isEmpty()
    assert before == sorted(file.stat().st_mtime_ns for file in tmp_path.rglob("*"))
    merge_latest(spark, newer, path)
    assert read_current(spark, path, orders.schema).exceptAll(want).isEmpty()
