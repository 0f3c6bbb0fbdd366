"""Feature tables, splits, input checks, metrics and text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.ml.eta import eta_split
from courierlens.ml.forests import high_value_split, rider_split
from courierlens.ml.segments import project, standardized
from courierlens.ml.sentiment import sentiment_split
from courierlens.operators import features as feat
from courierlens.operators import metrics, text
from courierlens.operators.dedupe import current_orders, unique_requests
from courierlens.operators.preprocess import (eta_input_checks, high_value_input_checks,
                                              rider_input_checks, traffic_one_hot as one_hot,
                                              validate)
from courierlens.sources.tables import Tables


# ------------------------------------------------------------ feature tables

def eta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current order with its rider's speed and its customer's loyalty score."""
    t = Tables(spark, data_dir)
    return feat.eta_features(t.orders, t.riders, t.users)


def user_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.user_order_stats(Tables(spark, data_dir).orders)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return feat.user_features(t.users, t.orders)


def rider_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rider_order_stats(Tables(spark, data_dir).orders)


def rider_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return feat.rider_features(t.riders, t.orders)


def sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.sentiment_labels(Tables(spark, data_dir).feedback)


def traffic_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic indicators (high, low, moderate) of each current order."""
    cur = current_orders(Tables(spark, data_dir).orders, ["order_id", "traffic_level"])
    return one_hot(cur)


def standardize_segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z scores of the four segment features over all users."""
    return standardized(user_features(spark, data_dir))


def segment_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's coordinates on the two leading principal components."""
    return project(standardize_segment_features(spark, data_dir))


def eta_unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders that cannot be used for ETA training, by missing input."""
    f = eta_features(spark, data_dir)
    missing = {"no_rider_speed": "avg_speed_kmph", "no_loyalty": "loyalty_score",
               "no_distance": "distance_km", "no_value": "order_value",
               "no_label": "delivery_time_minutes"}
    any_missing = None
    for c in missing.values():
        any_missing = F.col(c).isNull() if any_missing is None else any_missing | F.col(c).isNull()
    return f.agg(F.count(F.lit(1)).alias("orders"),
                 *[F.count_if(F.col(c).isNull()).alias(name) for name, c in missing.items()],
                 F.count_if(any_missing).alias("excluded"))


# ------------------------------------------------------------ splits

def holdout_split_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return eta_split(eta_features(spark, data_dir)).select("order_id", "is_test")


def holdout_split_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return rider_split(rider_features(spark, data_dir)).select("rider_id", "is_test")


def stratified_split_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_value_split(user_features(spark, data_dir)).select("user_id", "is_test")


def stratified_split_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_split(sentiment_labels(spark, data_dir)).select("feedback_id", "is_test")


# ------------------------------------------------------------ input checks

def validate_eta_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = unique_requests(Tables(spark, data_dir).eta_requests)
    return validate(requests, "request_id", eta_input_checks())


def validate_highvalue_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(user_features(spark, data_dir), "user_id", high_value_input_checks())


def validate_rider_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(rider_features(spark, data_dir), "rider_id", rider_input_checks())


# ------------------------------------------------------------ metrics with fixed rules

def travel_time_rule(df: DataFrame) -> DataFrame:
    """Stand-in ETA: 5 minutes plus travel at the rider's speed."""
    usable = df.where(F.col("distance_km").isNotNull() & F.col("delivery_time_minutes").isNotNull()
                      & (F.col("avg_speed_kmph") > 0))
    return usable.select(F.col("delivery_time_minutes").alias("y"),
                         (F.lit(5.0) + F.lit(60.0) * F.col("distance_km")
                          / F.col("avg_speed_kmph")).alias("p"))


def loyalty_rule(df: DataFrame) -> DataFrame:
    """Stand-in high-value prediction: loyalty score of 80 or more."""
    return df.select(F.col("high_value_flag").alias("y"),
                     (F.col("loyalty_score") >= 80).cast("long").alias("p"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.regression_metrics(travel_time_rule(eta_features(spark, data_dir)), "y", "p")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binary_metrics(loyalty_rule(user_features(spark, data_dir)), "y", "p")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(loyalty_rule(user_features(spark, data_dir)), "y", "p")


# ------------------------------------------------------------ text

def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.review_tokens(sentiment_labels(spark, data_dir))


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.vocabulary(sentiment_labels(spark, data_dir))


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every review over the vocabulary of all reviews."""
    labels = sentiment_labels(spark, data_dir)
    n = labels.count()
    vocab = text.vocabulary(labels)
    return text.tfidf(labels, vocab, n)
