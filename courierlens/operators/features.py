"""Feature tables built from the raw tables.

All joins are many-to-one left joins onto a dimension keyed by its id. No side is
forced to broadcast: with AQE on, Spark broadcasts a side only when its runtime
size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and otherwise
sort-merge joins, splitting the partition of a hot customer (who can hold a
tenth of all orders) when skew-join handling sees it. Aggregations run partial
aggregation before their shuffle, so a hot key costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.functions.expressions import sentiment_label
from courierlens.operators.dedupe import current_orders, unique_reviews, unique_users

ETA_COLUMNS = ["order_id", "user_id", "delivery_partner_id", "distance_km",
               "traffic_level", "avg_speed_kmph", "loyalty_score", "order_value",
               "delivery_time_minutes"]

USER_FEATURE_COLUMNS = ["user_id", "age", "avg_monthly_spend", "loyalty_score",
                        "order_count", "avg_order_value", "avg_delivery_time",
                        "high_value_flag"]

RIDER_FEATURE_COLUMNS = ["rider_id", "avg_speed_kmph", "experience_months",
                         "rider_order_count", "rider_avg_delivery", "rating"]


def eta_features(orders: DataFrame, riders: DataFrame, users: DataFrame,
                 current: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """Each current order with its rider's speed and its customer's loyalty.

    ``orders`` is the raw order table unless ``current`` says it already holds
    one row per order. Unmatched or null keys leave the added column null; the
    order is kept and nothing is filled. ``extra`` names order columns to add.
    """
    base = orders.select("order_id", "user_id", "delivery_partner_id", "distance_km",
                         "traffic_level", "order_value", "delivery_time_minutes", *extra,
                         *([] if current else ["updated_at"]))
    if not current:
        base = current_orders(base, [c for c in base.columns if c != "updated_at"])
    speed = riders.select(F.col("rider_id").alias("delivery_partner_id"), "avg_speed_kmph")
    loyalty = unique_users(users, ["loyalty_score"])
    return (base.join(speed, "delivery_partner_id", "left")
            .join(loyalty, "user_id", "left")
            .select(*ETA_COLUMNS, *extra))


def user_order_stats(orders: DataFrame, current: bool = False) -> DataFrame:
    """Per customer in current orders: order count, mean value, mean minutes."""
    cur = orders if current else current_orders(
        orders, ["order_id", "user_id", "order_value", "delivery_time_minutes"])
    return (cur.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count("order_id").alias("order_count"),
                 F.avg("order_value").alias("avg_order_value"),
                 F.avg("delivery_time_minutes").alias("avg_delivery_time")))


def user_features(users: DataFrame, orders: DataFrame, current: bool = False) -> DataFrame:
    """One row per user: profile numbers and order statistics, nulls as 0."""
    profile = unique_users(users, ["age", "avg_monthly_spend", "loyalty_score",
                                   "high_value_flag"])
    stats = user_order_stats(orders, current)
    joined = profile.join(stats, "user_id", "left")
    zero = F.lit(0.0)
    return joined.select(
        "user_id",
        *[F.coalesce(F.col(c).cast("double"), zero).alias(c)
          for c in ("age", "avg_monthly_spend", "loyalty_score", "order_count",
                    "avg_order_value", "avg_delivery_time")],
        "high_value_flag")


def rider_order_stats(orders: DataFrame, current: bool = False) -> DataFrame:
    """Per rider id in current orders (known rider or not): count, mean minutes."""
    cur = orders if current else current_orders(
        orders, ["order_id", "delivery_partner_id", "delivery_time_minutes"])
    return (cur.where(F.col("delivery_partner_id").isNotNull())
            .groupBy(F.col("delivery_partner_id").alias("rider_id"))
            .agg(F.count("order_id").alias("rider_order_count"),
                 F.avg("delivery_time_minutes").alias("rider_avg_delivery")))


def rider_features(riders: DataFrame, orders: DataFrame, current: bool = False) -> DataFrame:
    """One row per rider: speed, experience, order statistics; features nulls as 0.

    The label ``rating`` stays null when the rider is unrated.
    """
    base = riders.select("rider_id", "avg_speed_kmph", "experience_months", "rating")
    joined = base.join(rider_order_stats(orders, current), "rider_id", "left")
    zero = F.lit(0.0)
    return joined.select(
        "rider_id",
        *[F.coalesce(F.col(c).cast("double"), zero).alias(c)
          for c in ("avg_speed_kmph", "experience_months", "rider_order_count",
                    "rider_avg_delivery")],
        "rating")


def sentiment_labels(feedback: DataFrame) -> DataFrame:
    """One row per review: text (null as empty) and the 0/1 rating label."""
    reviews = unique_reviews(feedback, ["rating", "review"])
    return reviews.select("feedback_id",
                          F.coalesce(F.col("review"), F.lit("")).alias("review"),
                          sentiment_label("rating").alias("sentiment"))
