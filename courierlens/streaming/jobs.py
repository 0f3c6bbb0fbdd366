"""Streaming jobs: scoring, quote scoring and current-order upkeep.

Every job reads its table as a stream of files, keeps its progress in a
checkpoint under the data folder's workspace and writes exactly once:

* scoring streams score each micro-batch with the saved model and insert its
  rows into a sink partitioned by event date only where their key is absent, so
  repeated or replayed rows are written once and no lateness bound is needed;
* order streams merge each micro-batch into a bucketed current-orders table by
  latest version (idempotent), recompute per-bucket aggregates for the buckets
  the batch touched, and rebuild the small KPI tables from those aggregates.

``files_per_trigger`` bounds the input files of a batch when a backlog has built up.
Run as ``availableNow`` jobs they process what has arrived and stop; started with
another trigger they keep running. After a stop they resume from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.functions.expressions import utc_date
from courierlens.ml import sentiment
from courierlens.ml.common import load_model
from courierlens.operators.dedupe import unique_users
from courierlens.operators.upsert import (BUCKET, insert_absent, merge_latest, read_current,
                                         read_existing, read_inserted)
from courierlens.plans.models import score_orders, score_requests
from courierlens.session import model_path, stream_path
from courierlens.sources.schemas import TABLES
from courierlens.sources.tables import Tables
from courierlens.streaming.sources import run_to_end, table_stream

def _base(spark: SparkSession, data_dir: str, name: str, state_dir: str | None) -> str:
    """Folder of a stream's checkpoint and sinks (``state_dir`` overrides it)."""
    return state_dir.rstrip("/") if state_dir else stream_path(spark, data_dir, name)


def _paths(spark: SparkSession, data_dir: str, name: str,
           state_dir: str | None = None) -> tuple[str, str]:
    base = _base(spark, data_dir, name, state_dir)
    return f"{base}/checkpoint", f"{base}/sink"


# ------------------------------------------------------------ scoring streams

def _insert_stream(scored: DataFrame, checkpoint: str, targets) -> None:
    """Run ``scored`` to the end, inserting each batch into every (path, keys,
    partition, filter) target with insert-if-absent semantics."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for path, keys, partition, keep in targets:
            rows = batch if keep is None else batch.where(keep)
            insert_absent(batch.sparkSession, rows, path, keys, partition)
        batch.unpersist()

    query = (scored.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)


def eta_stream_scores(spark: SparkSession, data_dir: str,
                      state_dir: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Score each arriving order version once with the saved ETA model.

    Riders and users are static lookups joined to every micro-batch. Versions
    may arrive in any order and any number of times; the sink keeps one row per
    (order_id, updated_at). The lookups are read as they are when the stream
    starts.
    """
    model = load_model(model_path(spark, data_dir, "eta"))
    checkpoint, sink = _paths(spark, data_dir, "eta_stream_scores", state_dir)
    t = Tables(spark, data_dir)
    versions = table_stream(spark, data_dir, "delivery_orders", files_per_trigger).where(
        F.col("order_id").isNotNull() & F.col("updated_at").isNotNull())
    # Static lookups are deduped once and kept for the life of the stream instead
    # of being re-read and re-deduped by every micro-batch.
    speed = (t.riders.select(F.col("rider_id").alias("delivery_partner_id"), "avg_speed_kmph")
             .persist())
    loyalty = unique_users(t.users, ["loyalty_score"]).persist()
    try:
        features = (versions.join(speed, "delivery_partner_id", "left")
                    .join(loyalty, "user_id", "left"))
        scored = score_orders(model, features, keys=("order_id", "updated_at"))
        _insert_stream(scored, checkpoint,
                       [(sink, ["order_id", "updated_at"], utc_date("updated_at"), None)])
    finally:
        speed.unpersist()
        loyalty.unpersist()
    return read_inserted(spark, sink, scored.schema)


def sentiment_stream_scores(spark: SparkSession, data_dir: str,
                            state_dir: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Score each arriving review once with the saved sentiment model."""
    model = load_model(model_path(spark, data_dir, "sentiment"))
    checkpoint, sink = _paths(spark, data_dir, "sentiment_stream_scores", state_dir)
    reviews = (table_stream(spark, data_dir, "feedback", files_per_trigger)
               .where(F.col("feedback_id").isNotNull())
               .select("feedback_id", "submitted_at",
                       F.coalesce(F.col("review"), F.lit("")).alias("review")))
    scored = sentiment.predict(model, reviews).select(
        "feedback_id", F.col("predicted_sentiment").alias("sentiment"), "confidence",
        "sentiment_name", "submitted_at")
    _insert_stream(scored, checkpoint,
                   [(sink, ["feedback_id"], utc_date("submitted_at"), None)])
    return read_inserted(spark, sink, scored.schema).drop("submitted_at")


def eta_quote_stream(spark: SparkSession, data_dir: str,
                     state_dir: str | None = None,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Validate and score arriving quote requests; invalid ones also go to quarantine.

    A request is written once, however late or often it arrives.
    """
    model = load_model(model_path(spark, data_dir, "eta"))
    checkpoint, sink = _paths(spark, data_dir, "eta_quote_stream", state_dir)
    quarantine = f"{_base(spark, data_dir, 'eta_quote_stream', state_dir)}/quarantine"
    requests = table_stream(spark, data_dir, "eta_requests", files_per_trigger).where(
        F.col("request_id").isNotNull())
    scored = score_requests(model, requests)
    day = utc_date("requested_at")
    _insert_stream(scored, checkpoint,
                   [(sink, ["request_id"], day, None),
                    (quarantine, ["request_id"], day, F.col("invalid_reason").isNotNull())])
    return read_inserted(spark, sink, scored.schema)


# ------------------------------------------------------------ order upkeep streams

def _order_stream(spark: SparkSession, data_dir: str,
                  files_per_trigger: int | None) -> DataFrame:
    return table_stream(spark, data_dir, "delivery_orders", files_per_trigger).where(
        F.col("order_id").isNotNull() & F.col("updated_at").isNotNull())


def _bucket_aggregates(merged: DataFrame, daily: bool) -> DataFrame:
    keys = [BUCKET, utc_date("placed_at").alias("order_date")] if daily else [BUCKET]
    return merged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("delivery_time_minutes").alias("delivered"),
        F.sum("delivery_time_minutes").alias("minutes"),
        F.sum("order_value").alias("revenue"))


def _replace_buckets(df: DataFrame, path: str) -> None:
    (df.hint("rebalance", BUCKET).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path))


def orders_stream_upsert(spark: SparkSession, data_dir: str,
                         state_dir: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Keep a current-orders table up to date from the order stream."""
    base = _base(spark, data_dir, "orders_stream_upsert", state_dir)
    table = f"{base}/current_orders"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, batch, table)

    query = (_order_stream(spark, data_dir, files_per_trigger).writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return read_current(spark, table, TABLES["delivery_orders"])


def _overview_from(agg: DataFrame) -> DataFrame:
    return agg.agg(F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("total_orders"),
                   F.try_divide(F.sum("minutes"), F.sum("delivered")).alias("avg_delivery_minutes"),
                   F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def _daily_from(agg: DataFrame) -> DataFrame:
    return (agg.groupBy("order_date")
            .agg(F.sum("orders").cast("long").alias("orders"),
                 F.sum("delivered").cast("long").alias("delivered"),
                 F.try_divide(F.sum("minutes"), F.sum("delivered")).alias("avg_delivery_minutes"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))


def _maintain_kpis(spark: SparkSession, data_dir: str, name: str, daily: bool,
                   state_dir: str | None, files_per_trigger: int | None) -> str:
    """Run the order stream; after each batch rewrite the KPI table in the sink.

    Returns the sink path. The KPI table is recomputed from the per-bucket
    aggregates (one row per bucket, or per bucket and day), never from the
    orders, so each batch costs the buckets it touched plus a small table.
    """
    base = _base(spark, data_dir, name, state_dir)
    table, aggregates, sink = (f"{base}/current_orders", f"{base}/bucket_aggregates",
                               f"{base}/sink")
    summarize = _daily_from if daily else _overview_from

    def merge(batch: DataFrame, batch_id: int) -> None:
        merged = merge_latest(spark, batch, table)
        touched = _bucket_aggregates(merged, daily)
        _replace_buckets(touched, aggregates)
        summarize(spark.read.schema(touched.schema).parquet(aggregates)).write.mode("overwrite").parquet(sink)

    query = (_order_stream(spark, data_dir, files_per_trigger).writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return sink


def kpi_overview_stream(spark: SparkSession, data_dir: str,
                        state_dir: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Order KPIs over the stream, each order counted once in its latest version."""
    sink = _maintain_kpis(spark, data_dir, "kpi_overview_stream", False, state_dir,
                          files_per_trigger)
    schema = "total_orders long, avg_delivery_minutes double, revenue double"
    found = read_existing(spark, sink, schema)
    return spark.createDataFrame([(0, None, 0.0)], schema) if found is None else found


def order_kpis_daily_stream(spark: SparkSession, data_dir: str,
                            state_dir: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Daily order KPIs over the stream; late orders count on their placing day."""
    sink = _maintain_kpis(spark, data_dir, "order_kpis_daily_stream", True, state_dir,
                          files_per_trigger)
    schema = ("order_date date, orders long, delivered long, avg_delivery_minutes double,"
              " revenue double")
    found = read_existing(spark, sink, schema)
    return spark.createDataFrame([], schema) if found is None else found
