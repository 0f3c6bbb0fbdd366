"""Training and scoring jobs for the five models.

Training jobs fit on their split, save the fitted PipelineModel under the data
folder's workspace (replacing the older one) and return their holdout report.
Scoring jobs load the saved model and fail if it is missing; they never retrain.
Scoring is a projection over the rows (no shuffle beyond building the feature
table), so a row's score does not depend on other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlens.ml import eta, forests, segments, sentiment
from courierlens.ml.common import load_model, metrics_frame, save_model
from courierlens.operators import features as feat
from courierlens.operators.dedupe import unique_requests, unique_users
from courierlens.operators.preprocess import eta_input_checks, fit_scaling, rider_input_checks
from courierlens.functions.expressions import first_failed_check, traffic_level
from courierlens.session import model_path, table_path
from courierlens.sources.tables import Tables

MODEL_NAMES = ("eta", "high_value", "segments", "rider_rating", "sentiment")


def write_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing the older table, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ ETA

def eta_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the delivery-time model, save it and report holdout error."""
    t = Tables(spark, data_dir)
    features = feat.eta_features(t.orders, t.riders, t.users).persist()
    try:
        result = eta.train(features)
        save_model(result.model, model_path(spark, data_dir, "eta"))
        n_orders = features.count()
    finally:
        features.unpersist()
    m = dict(result.metrics)
    m["n_excluded"] = n_orders - m["n_train"] - m["n_test"]
    return metrics_frame(spark, m, "n_train long, n_test long, n_excluded long, "
                                   "mae double, r2 double")


def eta_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """True against predicted minutes on the ETA test orders, from the saved model."""
    model = load_model(model_path(spark, data_dir, "eta"))
    t = Tables(spark, data_dir)
    split = eta.eta_split(feat.eta_features(t.orders, t.riders, t.users))
    return eta.holdout_predictions(model, split)


def score_orders(model, features: DataFrame, keys=("order_id",)) -> DataFrame:
    """(keys..., eta_minutes, invalid_reason) for ETA feature rows."""
    reason = first_failed_check(eta_input_checks())
    checked = features.withColumn("invalid_reason", reason)
    scored = eta.predict(model, checked)
    return scored.select(*keys,
                         F.when(F.col("invalid_reason").isNull(), F.col("eta_minutes"))
                         .alias("eta_minutes"), "invalid_reason")


def eta_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted minutes for every current order; invalid inputs give null."""
    model = load_model(model_path(spark, data_dir, "eta"))
    t = Tables(spark, data_dir)
    scores = score_orders(model, feat.eta_features(t.orders, t.riders, t.users))
    return write_table(spark, scores, table_path(spark, data_dir, "eta_scores"))


def score_requests(model, requests: DataFrame) -> DataFrame:
    """(request_id, requested_at, eta_minutes, invalid_reason) for quote requests."""
    reason = first_failed_check(eta_input_checks())
    checked = requests.withColumn("invalid_reason", reason)
    scored = eta.predict(model, checked)
    return scored.select("request_id", "requested_at",
                         F.when(F.col("invalid_reason").isNull(), F.col("eta_minutes"))
                         .alias("eta_minutes"), "invalid_reason")


def eta_quote_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score every distinct quote request; quarantine invalid ones."""
    model = load_model(model_path(spark, data_dir, "eta"))
    requests = unique_requests(Tables(spark, data_dir).eta_requests)
    scores = write_table(spark, score_requests(model, requests),
                         table_path(spark, data_dir, "eta_quote_scores"))
    (scores.where(F.col("invalid_reason").isNotNull())
     .write.mode("overwrite").parquet(table_path(spark, data_dir, "eta_quote_quarantine")))
    return scores


# ------------------------------------------------------------ high value

def high_value_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    features = feat.user_features(t.users, t.orders).persist()
    try:
        result = forests.train_high_value(features)
        save_model(result.model, model_path(spark, data_dir, "high_value"))
    finally:
        features.unpersist()
    return metrics_frame(spark, result.metrics,
                         "n_train long, n_test long, accuracy double, f1 double")


def high_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_model(model_path(spark, data_dir, "high_value"))
    t = Tables(spark, data_dir)
    scored = forests.predict_high_value(model, feat.user_features(t.users, t.orders))
    return scored.select("user_id", "high_value", "high_value_probability")


def high_value_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class report of the saved classifier on its test users."""
    from courierlens.operators.metrics import classification_report
    model = load_model(model_path(spark, data_dir, "high_value"))
    t = Tables(spark, data_dir)
    split = forests.high_value_split(feat.user_features(t.users, t.orders))
    test = forests.predict_high_value(model, split.where(F.col("is_test")))
    return classification_report(test, forests.HIGH_VALUE_LABEL, "high_value")


def high_value_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_model(model_path(spark, data_dir, "high_value"))
    return forests.importances(spark, model, forests.HIGH_VALUE_FEATURES)


# ------------------------------------------------------------ rider rating

def rider_rating_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    features = feat.rider_features(t.riders, t.orders).persist()
    try:
        result = forests.train_rider(features)
        save_model(result.model, model_path(spark, data_dir, "rider_rating"))
    finally:
        features.unpersist()
    return metrics_frame(spark, result.metrics, "n_train long, n_test long, mae double, r2 double")


def score_riders(model, features: DataFrame) -> DataFrame:
    scored = forests.predict_rider(model, features)
    return scored.select("rider_id", "predicted_rating",
                         first_failed_check(rider_input_checks()).alias("invalid_reason"))


def rider_rating_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_model(model_path(spark, data_dir, "rider_rating"))
    t = Tables(spark, data_dir)
    return score_riders(model, feat.rider_features(t.riders, t.orders))


def rider_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_model(model_path(spark, data_dir, "rider_rating"))
    return forests.importances(spark, model, forests.RIDER_FEATURES)


# ------------------------------------------------------------ segments

def segment_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four segments on all users, save the model, report sizes and centres."""
    t = Tables(spark, data_dir)
    features = feat.user_features(t.users, t.orders).persist()
    try:
        result = segments.train_segments(features)
        save_model(result.model, model_path(spark, data_dir, "segments"))
    finally:
        features.unpersist()
    return segments.centres_frame(spark, result.extras["centres"], result.extras["sizes"])


def segment_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment of every user from the saved model, with real order counts."""
    model = load_model(model_path(spark, data_dir, "segments"))
    t = Tables(spark, data_dir)
    return segments.assign(model, feat.user_features(t.users, t.orders)).select("user_id", "cluster")


def segment_assign_zero_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment of every user scored as if nobody had ordered."""
    model = load_model(model_path(spark, data_dir, "segments"))
    users = unique_users(Tables(spark, data_dir).users,
                         ["age", "avg_monthly_spend", "loyalty_score"])
    return segments.assign(model, segments.zero_order_users(users)).select("user_id", "cluster")


def segment_sizes_of(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size")).orderBy("cluster")


def segment_members_of(assigned: DataFrame, users: DataFrame, k: int = 20) -> DataFrame:
    """First ``k`` users of each cluster by user_id, with their stored columns.

    The ``rank <= k`` filter lets Spark keep only the top ``k`` per cluster on
    each task before the shuffle, so a cluster never lands whole in one task.
    """
    profile = unique_users(users)
    w = Window.partitionBy("cluster").orderBy("user_id")
    ranked = (assigned.select("user_id", "cluster")
              .withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= k))
    return (ranked.join(profile, "user_id")
            .select("cluster", F.col("rank").cast("long").alias("rank"), *profile.columns))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_sizes_of(segment_assign(spark, data_dir))


def segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_members_of(segment_assign(spark, data_dir), Tables(spark, data_dir).users)


def segment_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's segment and principal-component coordinates, in one projection."""
    model = load_model(model_path(spark, data_dir, "segments"))
    t = Tables(spark, data_dir)
    features = feat.user_features(t.users, t.orders).persist()
    try:
        scaling = fit_scaling(features, segments.FEATURES)
        both = features.select(*features.columns, *scaling.z_columns("_z"))
        means, comps, _ = segments.principal_components(both)
    finally:
        features.unpersist()
    return segments.assign(model, both).select(
        "user_id", "cluster", *segments.projection_columns(means, comps))


# ------------------------------------------------------------ sentiment

def sentiment_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = feat.sentiment_labels(Tables(spark, data_dir).feedback).persist()
    try:
        result = sentiment.train(labels)
        save_model(result.model, model_path(spark, data_dir, "sentiment"))
    finally:
        labels.unpersist()
    return metrics_frame(spark, result.metrics, "n_train long, n_test long, "
                         "vocabulary_size long, accuracy double, f1 double")


def score_reviews(model, labels: DataFrame) -> DataFrame:
    scored = sentiment.predict(model, labels.select("feedback_id", "review"))
    return scored.select("feedback_id", F.col("predicted_sentiment").alias("sentiment"),
                         "confidence", "sentiment_name")


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_model(model_path(spark, data_dir, "sentiment"))
    return score_reviews(model, feat.sentiment_labels(Tables(spark, data_dir).feedback))


# ------------------------------------------------------------ model diagnostics

def eta_error_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of the saved ETA model per traffic level.

    Over the test orders of the ETA split: n, mean absolute error, bias (mean of
    predicted minus actual) and root mean squared error per normalized traffic
    level, to show where quotes miss.
    """
    model = load_model(model_path(spark, data_dir, "eta"))
    t = Tables(spark, data_dir)
    split = eta.eta_split(feat.eta_features(t.orders, t.riders, t.users))
    scored = eta.predict(model, split.where(F.col("is_test")))
    err = F.col("eta_minutes") - F.col(eta.LABEL)
    return (scored.groupBy(traffic_level("traffic_level").alias("traffic_level"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                 F.avg(err).alias("bias"), F.sqrt(F.avg(err * err)).alias("rmse")))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment of the saved model: size and mean profile of its users."""
    model = load_model(model_path(spark, data_dir, "segments"))
    t = Tables(spark, data_dir)
    assigned = segments.assign(model, feat.user_features(t.users, t.orders))
    return (assigned.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("users"), F.avg("age").alias("avg_age"),
                 F.avg("avg_monthly_spend").alias("avg_monthly_spend"),
                 F.avg("loyalty_score").alias("avg_loyalty_score"),
                 F.avg("order_count").alias("avg_order_count"),
                 F.avg(F.col("high_value_flag").cast("double")).alias("high_value_share")))
