"""End-to-end jobs: retrain everything, score everything, refresh the dashboard.

Each job dedupes the raw tables once and reuses the result (persisted for the
job's lifetime, then released) for all the feature tables it builds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.ml import eta, forests, segments, sentiment
from courierlens.ml.common import load_model, save_model
from courierlens.operators import features as feat
from courierlens.operators.dedupe import current_orders, unique_users
from courierlens.operators.metrics import classification_report
from courierlens.plans import kpis
from courierlens.plans.models import (MODEL_NAMES, score_orders, score_reviews, score_riders,
                                      segment_members_of, segment_sizes_of, write_table)
from courierlens.session import model_path, table_path
from courierlens.sources.tables import Tables

ORDER_COLUMNS = ["order_id", "user_id", "delivery_partner_id", "distance_km", "traffic_level",
                 "order_value", "delivery_time_minutes"]


class _Held:
    """Persist frames for the length of a job and release them after."""

    def __init__(self):
        self.frames: list[DataFrame] = []

    def __call__(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.frames.append(df)
        return df

    def release(self) -> None:
        for df in self.frames:
            df.unpersist()


def _feature_tables(t: Tables, hold: _Held) -> dict[str, DataFrame]:
    cur = hold(current_orders(t.orders, ORDER_COLUMNS))
    users = hold(unique_users(t.users))
    return {
        "eta": hold(feat.eta_features(cur, t.riders, users, current=True)),
        "users": hold(feat.user_features(users, cur, current=True)),
        "riders": hold(feat.rider_features(t.riders, cur, current=True)),
        "reviews": hold(feat.sentiment_labels(t.feedback)),
        "user_profiles": users,
    }


def retrain_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild features, retrain and save the five models, write metrics and reports.

    Returns the metrics table: one row per (model, metric).
    """
    t = Tables(spark, data_dir)
    hold = _Held()
    def report(name: str) -> str:
        return table_path(spark, data_dir, f"reports/{name}")

    rows: list[tuple[str, str, float]] = []
    try:
        f = _feature_tables(t, hold)
        n_orders = f["eta"].count()

        r = eta.train(f["eta"])
        save_model(r.model, model_path(spark, data_dir, "eta"))
        r.metrics["n_excluded"] = n_orders - r.metrics["n_train"] - r.metrics["n_test"]
        r.holdout.write.mode("overwrite").parquet(report("eta_holdout"))
        rows += [("eta", k, r.metrics[k]) for k in ("n_train", "n_test", "n_excluded", "mae", "r2")]

        r = forests.train_high_value(f["users"])
        save_model(r.model, model_path(spark, data_dir, "high_value"))
        forests.importances(spark, r.model, forests.HIGH_VALUE_FEATURES) \
            .write.mode("overwrite").parquet(report("high_value_importances"))
        classification_report(r.holdout, forests.HIGH_VALUE_LABEL, "high_value") \
            .write.mode("overwrite").parquet(report("high_value_class_report"))
        rows += [("high_value", k, r.metrics[k]) for k in ("n_train", "n_test", "accuracy", "f1")]

        r = segments.train_segments(f["users"])
        save_model(r.model, model_path(spark, data_dir, "segments"))
        scaling = r.extras["scaling"]
        both = f["users"].select(*f["users"].columns, *scaling.z_columns("_z"))
        means, comps, _ = segments.principal_components(both)
        segments.assign(r.model, both).select(
            "user_id", "cluster", *segments.projection_columns(means, comps)) \
            .write.mode("overwrite").parquet(report("segment_map"))
        rows += [("segments", k, r.metrics[k]) for k in ("n_train", "n_test", "inertia")]

        r = forests.train_rider(f["riders"])
        save_model(r.model, model_path(spark, data_dir, "rider_rating"))
        forests.importances(spark, r.model, forests.RIDER_FEATURES) \
            .write.mode("overwrite").parquet(report("rider_importances"))
        rows += [("rider_rating", k, r.metrics[k]) for k in ("n_train", "n_test", "mae", "r2")]

        r = sentiment.train(f["reviews"])
        save_model(r.model, model_path(spark, data_dir, "sentiment"))
        kpis.sentiment_distribution_of(t.feedback) \
            .write.mode("overwrite").parquet(report("sentiment_distribution"))
        rows += [("sentiment", k, r.metrics[k]) for k in ("n_train", "n_test", "accuracy", "f1")]
    finally:
        hold.release()
    metrics = spark.createDataFrame(
        [(m, k, None if v is None else float(v)) for m, k, v in rows],
        "model string, metric string, value double")
    return write_table(spark, metrics, table_path(spark, data_dir, "retrain_metrics"))


def batch_score_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current order, user, rider and review with the saved models.

    Fails before any work if one of the five models is missing. Writes one score
    table per model and returns (score_table, rows, null_scores).
    """
    loaded = {name: load_model(model_path(spark, data_dir, name)) for name in MODEL_NAMES}
    t = Tables(spark, data_dir)
    hold = _Held()
    out = {}
    try:
        f = _feature_tables(t, hold)
        tables = {
            "eta": score_orders(loaded["eta"], f["eta"]),
            "high_value": forests.predict_high_value(loaded["high_value"], f["users"])
            .select("user_id", "high_value", "high_value_probability"),
            "segments": segments.assign(loaded["segments"], f["users"]).select("user_id", "cluster"),
            "rider_rating": score_riders(loaded["rider_rating"], f["riders"]),
            "sentiment": score_reviews(loaded["sentiment"], f["reviews"]),
        }
        prediction = {"eta": "eta_minutes", "high_value": "high_value_probability",
                      "segments": "cluster", "rider_rating": "predicted_rating",
                      "sentiment": "sentiment"}
        for name, df in tables.items():
            written = write_table(spark, df, table_path(spark, data_dir, f"scores/{name}"))
            stats = written.agg(F.count(F.lit(1)).alias("rows"),
                                F.count_if(F.col(prediction[name]).isNull()).alias("nulls")).first()
            out[name] = (int(stats["rows"]), int(stats["nulls"]))
    finally:
        hold.release()
    return spark.createDataFrame([(k, v[0], v[1]) for k, v in out.items()],
                                 "score_table string, rows long, null_scores long")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the dashboard tables with the saved segment model (never trained here).

    Writes the formatted KPIs, the users preview, segment sizes and the first 20
    users of each segment; returns the formatted KPI table.
    """
    model = load_model(model_path(spark, data_dir, "segments"))
    t = Tables(spark, data_dir)
    def base(name: str) -> str:
        return table_path(spark, data_dir, f"dashboard/{name}")

    kpi = write_table(spark, kpis.kpi_formatted_of(kpis.kpi_overview_of(t.orders, t.feedback)),
                      base("kpis"))
    kpis.users_preview_of(t.users).write.mode("overwrite").parquet(base("users_preview"))
    hold = _Held()
    try:
        users = hold(feat.user_features(t.users, t.orders))
        assigned = hold(segments.assign(model, users).select("user_id", "cluster"))
        segment_sizes_of(assigned).write.mode("overwrite").parquet(base("segment_sizes"))
        segment_members_of(assigned, t.users).write.mode("overwrite") \
            .parquet(base("segment_members"))
    finally:
        hold.release()
    return kpi
