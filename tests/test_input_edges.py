"""Inputs that jobs must refuse, accept or survive: odd files, no rows, white space."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from courierlens.functions.expressions import traffic_level
from courierlens.ml.common import ModelMissing, load_model
from courierlens.ml.forests import train_high_value
from courierlens.operators.features import user_features
from courierlens.operators.upsert import merge_latest, read_current
from courierlens.plans import ingest
from courierlens.sources.schemas import TABLES
from courierlens.sources.tables import SchemaMismatch, Tables, read_csv_table
from courierlens.streaming import jobs as streams


@pytest.fixture
def empty_orders(spark, small_dir, tmp_path):
    """A data folder whose order table has no rows."""
    for name in TABLES:
        table = spark.read.schema(TABLES[name]).parquet(f"{small_dir}/{name}.parquet")
        if name == "delivery_orders":
            table = table.limit(0)
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_one_odd_file_in_a_folder_is_refused(spark, small_dir, tmp_path):
    orders = spark.read.parquet(f"{small_dir}/delivery_orders.parquet")
    path = str(tmp_path / "delivery_orders.parquet")
    orders.limit(50).coalesce(1).write.parquet(path)
    assert ingest.read_raw(spark, path, "delivery_orders").count() == 50
    (orders.limit(5).withColumnRenamed("order_value", "other").coalesce(1)
     .write.mode("append").parquet(path))
    with pytest.raises(SchemaMismatch):
        ingest.read_raw(spark, path, "delivery_orders")


def test_csv_columns_must_be_in_order(spark, small_dir, tmp_path):
    riders = spark.read.parquet(f"{small_dir}/riders.parquet")
    riders.write.option("header", True).csv(str(tmp_path / "riders.csv"))
    found = ingest.riders_ingest(spark, str(tmp_path), fmt="csv")
    assert sorted(map(str, found.collect())) == sorted(map(str, riders.collect()))
    path = str(tmp_path / "moved.csv")
    riders.select(*reversed(riders.columns)).write.option("header", True).csv(path)
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_table(spark, path, "riders").collect()


def test_order_jobs_without_orders(spark, empty_orders, tmp_path):
    assert ingest.orders_upsert(spark, empty_orders).collect() == []
    assert ingest.orders_ingest(spark, empty_orders).collect() == []
    assert ingest.orders_ingest(spark, empty_orders).collect() == []
    for job, expected in ((streams.orders_stream_upsert, []),
                          (streams.order_kpis_daily_stream, []),
                          (streams.kpi_overview_stream, [(0, None, 0.0)])):
        assert job(spark, empty_orders, str(tmp_path / job.__name__)).collect() == expected


def test_recent_orders_leave_other_buckets_alone(spark, small_dir, tmp_path):
    orders = spark.read.parquet(f"{small_dir}/delivery_orders.parquet")
    path = str(tmp_path / "current")
    low, top = orders.agg(F.min("order_id"), F.max("order_id")).first()
    width = (top - low) // 10

    def files():
        return {name: sorted(os.listdir(f"{path}/{name}")) for name in os.listdir(path)
                if name.startswith("_bucket=")}

    merge_latest(spark, orders, path, width=width)
    before = files()
    merge_latest(spark, orders.where(F.col("order_id") > top - 20), path, width=width)
    changed = {name for name, own in files().items() if own != before[name]}
    assert len(before) > 5 and 0 < len(changed) <= 2
    assert (read_current(spark, path, orders.schema).count()
            == orders.select("order_id").distinct().count())


def test_traffic_level_ignores_any_white_space(spark):
    table = spark.createDataFrame([("High\t",), ("\n low \r",), ("lo w",)], "level string")
    assert [row[0] for row in table.select(traffic_level("level")).collect()] == [
        "high", "low", "unknown"]


def test_damaged_model_is_not_taken_for_a_missing_one(spark, tmp_path):
    with pytest.raises(ModelMissing):
        load_model(str(tmp_path / "none"))
    os.makedirs(tmp_path / "broken" / "metadata")
    with pytest.raises(Exception) as caught:
        load_model(str(tmp_path / "broken"))
    assert not isinstance(caught.value, ModelMissing)


def test_classifier_keeps_to_its_bound_of_rows(spark, small_dir):
    tables = Tables(spark, small_dir)
    features = user_features(tables.users, tables.orders)
    every = train_high_value(features, num_trees=2, max_depth=3).metrics
    some = train_high_value(features, num_trees=2, max_depth=3, max_rows=50).metrics
    assert every["n_train"] + every["n_test"] == features.count()
    assert some["n_train"] == 50 and some["n_test"] == every["n_test"]
