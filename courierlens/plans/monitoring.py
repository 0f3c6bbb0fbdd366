"""Jobs that check whether the models still fit: drift of inputs, newer training data,
other numbers of segments."""

from __future__ import annotations

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlens.functions.expressions import (TRAFFIC_LEVELS, UNKNOWN_TRAFFIC,
                                               first_failed_check, traffic_level)
from courierlens.ml import eta, forests, segments
from courierlens.ml.common import load_model, save_model
from courierlens.operators import features as feat
from courierlens.operators.dedupe import unique_requests
from courierlens.operators.metrics import regression_metrics
from courierlens.operators.preprocess import eta_input_checks
from courierlens.session import model_path
from courierlens.sources.tables import Tables

RANGES = 256  # value ranges that running counts are worked out in
DAY = 86_400_000_000  # microseconds


def running_counts(values: DataFrame, sides: tuple[str, str]) -> DataFrame:
    """``feature, value`` and for each side how many of its values are equal, at most as
    large (``_through``) and there in all (``_all``).

    ``values`` has ``feature``, ``value`` and the columns ``sides``, how often each side has
    the value; nulls and NaN are left out. Equal values are counted first. Running counts are
    worked out within ranges that hold about equally many different values, and continue from
    the totals of the ranges before, so no task sorts a whole feature.
    """
    counts = (values.where(F.col("value").isNotNull() & ~F.isnan("value"))
              .groupBy("feature", "value").agg(*[F.sum(side).alias(side) for side in sides]))
    bounds = counts.groupBy("feature").agg(F.percentile_approx(
        "value", [n / RANGES for n in range(1, RANGES)], 10 * RANGES).alias("bounds"))
    placed = counts.join(F.broadcast(bounds), "feature").withColumn("place", F.size(
        F.filter("bounds", lambda bound: bound < F.col("value")))).drop("bounds")
    before = Window.partitionBy("feature").orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    ranges = placed.groupBy("feature", "place").agg(*[F.sum(side).alias(side) for side in sides])
    ranges = ranges.select(
        "feature", "place",
        *[F.coalesce(F.sum(side).over(before), F.lit(0)).alias(f"{side}_before") for side in sides],
        *[F.sum(side).over(whole).alias(f"{side}_all") for side in sides])
    within = Window.partitionBy("feature", "place").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return placed.join(ranges, ["feature", "place"]).select(
        "feature", "value", *sides, *[f"{side}_all" for side in sides],
        *[(F.col(f"{side}_before") + F.sum(side).over(within)).alias(f"{side}_through")
          for side in sides])


def largest_gaps(values: DataFrame) -> DataFrame:
    """``feature, orders, requests, distance``: the greatest difference, over all x, between
    the shares of either side's values that are at most x.

    ``values`` is as in ``running_counts``, with the sides ``orders`` and ``requests``.
    """
    sides = ("orders", "requests")
    shares = [F.col(f"{side}_through") / F.nullif(F.col(f"{side}_all"), F.lit(0)) for side in sides]
    return (running_counts(values, sides).groupBy("feature").agg(
        *[F.max(f"{side}_all").cast("long").alias(side) for side in sides],
        F.max(F.abs(shares[0] - shares[1])).alias("distance")))


def rank_scores(rows: DataFrame, label: str, scores: list[str]) -> DataFrame:
    """``score, positives, negatives, auc``: how well each column tells label 1 from the rest.

    ``auc`` is the share of all pairs of a positive and a negative row in which the positive
    one has the greater score; equal scores count one half. It comes from running counts, so
    no pairs are formed. Null if there is no pair. Rows with a null or NaN score are left out.
    """
    positive = F.coalesce((F.col(label) == 1).cast("int"), F.lit(0))
    named = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"),
                                         F.col(name).cast("double").alias("value"))
                                for name in scores]))
    values = rows.select(named.alias("x"), positive.alias("positives"),
                         (1 - positive).alias("negatives"))
    counts = running_counts(values.select("x.*", "positives", "negatives"),
                            ("positives", "negatives"))
    wins = F.col("positives") * (F.col("negatives_through") - F.col("negatives") / 2)
    pairs = F.max("positives_all").cast("double") * F.max("negatives_all")
    found = counts.groupBy("feature").agg(
        F.max("positives_all").alias("positives"), F.max("negatives_all").alias("negatives"),
        (F.sum(wins) / F.nullif(pairs, F.lit(0.0))).alias("auc"))
    names = rows.sparkSession.createDataFrame([(name,) for name in scores], "feature string")
    return names.join(found, "feature", "left").select(
        F.col("feature").alias("score"),
        *[F.coalesce(side, F.lit(0)).cast("long").alias(side)
          for side in ("positives", "negatives")], "auc")


def high_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the saved high-value model ranks its test users better than any single column
    does. A column with an ``auc`` near 1 gives the label away."""
    model = load_model(model_path(spark, data_dir, "high_value"))
    t = Tables(spark, data_dir)
    split = forests.high_value_split(feat.user_features(t.users, t.orders))
    test = forests.predict_high_value(model, split.where("is_test"))
    return rank_scores(test, forests.HIGH_VALUE_LABEL, [
        "age", "avg_monthly_spend", "loyalty_score", "order_count", "avg_order_value",
        "avg_delivery_time", "high_value_probability"])


def input_drift(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """``feature, orders, requests, distance`` for each ETA input.

    Numbers are compared by their largest gap, traffic levels by half the sum of the
    differences between their shares. 0 means equal distributions, 1 disjoint ones; null
    if a side has no values.
    """
    def side(rows: DataFrame, is_order: bool) -> DataFrame:
        return rows.select(
            *[F.col(name).cast("double").alias(name) for name in eta.NUMERIC],
            traffic_level().alias("traffic_level"), F.lit(int(is_order)).alias("orders"),
            F.lit(int(not is_order)).alias("requests"))

    both = side(orders, True).unionByName(side(requests, False))
    named = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("value"))
                                for name in eta.NUMERIC]))
    numbers = largest_gaps(both.select(named.alias("x"), "orders", "requests")
                           .select("x.*", "orders", "requests"))
    levels = [F.col("traffic_level") == level for level in (*TRAFFIC_LEVELS, UNKNOWN_TRAFFIC)]
    shares = [[F.sum(F.when(level, F.col(name))) / F.nullif(F.sum(name), F.lit(0))
               for level in levels] for name in ("orders", "requests")]
    gaps = [F.abs(F.coalesce(one, F.lit(0)) - F.coalesce(two, F.lit(0)))
            for one, two in zip(*shares, strict=True)]
    traffic = both.agg(
        F.sum("orders").alias("orders"), F.sum("requests").alias("requests"),
        F.when((F.sum("orders") > 0) & (F.sum("requests") > 0), sum(gaps) / 2).alias("distance"),
    ).select(F.lit("traffic_level").alias("feature"), "orders", "requests", "distance")
    features = orders.sparkSession.createDataFrame(
        [(name,) for name in eta.INPUTS], "feature string")
    return (features.join(numbers.unionByName(traffic), "feature", "left")
            .select("feature", *[F.coalesce(side, F.lit(0)).cast("long").alias(side)
                                 for side in ("orders", "requests")], "distance"))


def eta_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the inputs of valid ETA quote requests are from those of the orders that
    the ETA model learns from."""
    t = Tables(spark, data_dir)
    orders = eta.eligible_orders(feat.eta_features(t.orders, t.riders, t.users))
    requests = unique_requests(t.eta_requests).where(
        first_failed_check(eta_input_checks()).isNull())
    return input_drift(orders, requests)


def eta_retrain_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the ETA model on orders up to 60 and up to 30 days ago, and put the newer one
    into use only if it has the smaller error on the last 30 days.

    The winner is saved as ``eta_in_use``; the model saved by training stays as it is.
    """
    t = Tables(spark, data_dir)
    orders = eta.eligible_orders(feat.eta_features(t.orders, t.riders, t.users, extra=["placed_at"])
                                 ).withColumn("placed", F.unix_micros("placed_at")).persist()
    try:
        last = orders.agg(F.max("placed")).first()[0] or 0
        test = orders.where(F.col("placed") > last - 30 * DAY)
        n_test, found = test.count(), {}
        for name, days in (("current", 60), ("candidate", 30)):
            rows = orders.where(F.col("placed") <= last - days * DAY)
            n_train = rows.count()
            model, _ = eta.fit(rows, n_train)
            error = regression_metrics(eta.predict(model, test), eta.LABEL, "eta_minutes").first()
            found[name] = (model, n_train, error)
    finally:
        orders.unpersist()
    winner = "candidate" if found["candidate"][2].mae < found["current"][2].mae else "current"
    save_model(found[winner][0], model_path(spark, data_dir, "eta_in_use"))
    return spark.createDataFrame(
        [(name, n_train, n_test, error.mae, error.r2, name == winner)
         for name, (_, n_train, error) in found.items()],
        "model string, n_train long, n_test long, mae double, r2 double, in_use boolean")


def scan_segment_counts(features: DataFrame, counts: range = range(2, 9)) -> DataFrame:
    """``segments, inertia, silhouette`` of a segmentation with each number of segments.

    The silhouette compares every user's mean squared distance to their own segment and to
    the nearest other one. Both follow from each segment's size, mean and mean square, so
    no two users are compared. It is 0 if all users fall into one segment.
    """
    rows = []
    for k, result in zip(counts, segments.train_each(features, list(counts))):
        both = features.select("*", *result.extras["scaling"].z_columns("_z"))
        vectors = VectorAssembler(inputCols=segments.Z_COLUMNS, outputCol="vector").transform(
            segments.assign(result.model, both)).select("vector", "cluster")
        silhouette = ClusteringEvaluator(
            featuresCol="vector", predictionCol="cluster", distanceMeasure="squaredEuclidean"
        ).evaluate(vectors) if len(result.extras["sizes"]) > 1 else 0.0
        rows.append((k, result.metrics["inertia"], float(silhouette)))
    return features.sparkSession.createDataFrame(
        rows, "segments long, inertia double, silhouette double")


def segment_count_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of customer segmentations with two to eight segments."""
    t = Tables(spark, data_dir)
    features = feat.user_features(t.users, t.orders).persist()
    try:
        return scan_segment_counts(features)
    finally:
        features.unpersist()
