"""Random-forest models: high-value customers (classifier) and rider rating
(regressor).

Both standardize their features with training-row means and population standard
deviations (SQL stage with the constants written in), sort them into up to 255 bins, then
grow 200 bootstrap trees without a depth limit (see ``bagged_trees``).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.ml import bagged_trees
from courierlens.ml.common import SEED, TrainResult, bin_edges
from courierlens.operators.metrics import binary_metrics, regression_metrics
from courierlens.operators.preprocess import Scaling, fit_scaling
from courierlens.operators.splits import seeded_split

HIGH_VALUE_FEATURES = ["age", "loyalty_score", "order_count", "avg_order_value",
                       "avg_delivery_time"]
HIGH_VALUE_LABEL = "high_value_flag"

RIDER_FEATURES = ["avg_speed_kmph", "experience_months", "rider_order_count",
                  "rider_avg_delivery"]
RIDER_LABEL = "rating"

FOREST_BINS = bagged_trees.BINS  # of a feature, one of them for NaN
FORESTS = 1  # stages of a model that hold trees


def _scaling_stage(scaling: Scaling, prefix: str) -> SQLTransformer:
    z = [f"{scaling.z_sql(f'CAST(`{c}` AS DOUBLE)', i)} AS `{prefix}{c}`"
         for i, c in enumerate(scaling.columns)]
    return SQLTransformer(statement="SELECT *, " + ", ".join(z) + " FROM __THIS__")


def _grow(rows: DataFrame, n_rows: int, scaling: Scaling, prefix: str, key: str, label: str,
          n_tried: int, num_trees: int, max_depth: float, max_bins: int, min_instances: int,
          seed: int) -> PipelineModel:
    """Scaling, binning and ``num_trees`` trees that try ``n_tried`` features for each cut."""
    scale = _scaling_stage(scaling, prefix)
    scaled = scale.transform(rows).persist()
    names = [f"{prefix}{c}" for c in scaling.columns]
    try:
        bins = Bucketizer(splitsArray=bin_edges(scaled, names, max_bins),
                          inputCols=names, outputCols=[f"{name}_bin" for name in names],
                          handleInvalid="keep")
        trees = bagged_trees.fit(bins.transform(scaled), n_rows, bins.getOutputCols(), key, label,
                                 num_trees, n_tried, max_depth, min_instances, seed,
                                 f"{prefix}prediction")
    finally:
        scaled.unpersist()
    return PipelineModel(stages=[scale, bins, trees])


def importances(spark: SparkSession, model: PipelineModel, features: list[str]) -> DataFrame:
    """(feature, importance): impurity decrease per feature, normalized per tree,
    averaged over trees; the values sum to 1."""
    values = model.stages[-1].importances()
    return spark.createDataFrame(list(zip(features, [float(v) for v in values])),
                                 "feature string, importance double")


# ------------------------------------------------------------ high value

def high_value_split(features: DataFrame, seed: int = SEED) -> DataFrame:
    """User features with ``is_test``, stratified by the high-value flag."""
    return seeded_split(features, "user_id", label=HIGH_VALUE_LABEL, seed=seed)


def train_high_value(features: DataFrame, seed: int = SEED, num_trees: int = 200,
                     max_depth: float = math.inf, max_bins: int = FOREST_BINS,
                     min_instances: int = 1,
                     max_rows: int | None = None) -> TrainResult:
    """Fit on all training users, or on ``max_rows`` of them chosen by seeded hash."""
    split = high_value_split(features, seed).persist()
    train_rows = split.where(~F.col("is_test")).withColumn(
        "_hv_label", F.col(HIGH_VALUE_LABEL).cast("double"))
    counts = split.agg(F.count_if(~F.col("is_test")).alias("a"),
                       F.count_if(F.col("is_test")).alias("b")).first()
    n_train = min(int(counts["a"]), max_rows or int(counts["a"]))
    if n_train < counts["a"]:
        chosen = seeded_split(train_rows.drop("is_test"), "user_id", seed=seed,
                              test_fraction=Fraction(n_train, int(counts["a"])))
        train_rows = chosen.where("is_test")
    scaling = fit_scaling(train_rows, HIGH_VALUE_FEATURES)
    model = _grow(train_rows, n_train, scaling, "_hv_", "user_id", "_hv_label", 2, num_trees,
                  max_depth, max_bins, min_instances, seed)
    test = predict_high_value(model, split.where(F.col("is_test")))
    m = binary_metrics(test, HIGH_VALUE_LABEL, "high_value").first()
    split.unpersist()
    metrics = {"n_train": n_train, "n_test": int(counts["b"]),
               "accuracy": m["accuracy"], "f1": m["f1"]}
    return TrainResult(model, metrics, test)


def predict_high_value(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``high_value_probability`` (class-1 share averaged over trees) and
    ``high_value`` (1 when the probability exceeds 0.5)."""
    keep = df.columns
    scored = model.transform(df).withColumnRenamed("_hv_prediction", "high_value_probability")
    return scored.select(*keep, "high_value_probability",
                         (F.col("high_value_probability") > 0.5).cast("long").alias("high_value"))


# ------------------------------------------------------------ rider rating

def rider_split(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Rated riders with ``is_test``: exactly ceil(n/5) test riders."""
    return seeded_split(features.where(F.col(RIDER_LABEL).isNotNull()), "rider_id", seed=seed)


def train_rider(features: DataFrame, seed: int = SEED, num_trees: int = 200,
                max_depth: float = math.inf, max_bins: int = FOREST_BINS,
                min_instances: int = 1) -> TrainResult:
    split = rider_split(features, seed).persist()
    train_rows = split.where(~F.col("is_test"))
    scaling = fit_scaling(train_rows, RIDER_FEATURES)
    counts = split.agg(F.count_if(~F.col("is_test")).alias("a"),
                       F.count_if(F.col("is_test")).alias("b")).first()
    model = _grow(train_rows, int(counts["a"]), scaling, "_rr_", "rider_id", RIDER_LABEL,
                  len(RIDER_FEATURES), num_trees, max_depth, max_bins, min_instances, seed)
    test = predict_rider(model, split.where(F.col("is_test")))
    m = regression_metrics(test, RIDER_LABEL, "predicted_rating").first()
    split.unpersist()
    metrics = {"n_train": int(counts["a"]), "n_test": int(counts["b"]),
               "mae": m["mae"], "r2": m["r2"]}
    return TrainResult(model, metrics, test)


def predict_rider(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_rating``: the mean of the trees' leaf values."""
    keep = df.columns
    return model.transform(df).select(*keep, F.col("_rr_prediction").alias("predicted_rating"))
