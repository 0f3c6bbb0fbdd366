"""Delivery-time (ETA) regression.

Gradient-boosted regression trees over standardized distance, rider speed,
customer loyalty and order value plus the three traffic indicators. Boosting
starts from the training mean. Numbers are sorted into up to 255 bins first (see
``boosted_trees``).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.functions.expressions import TRAFFIC_LEVELS, WHITE_SPACE
from courierlens.ml import boosted_trees
from courierlens.ml.bagged_trees import BINS
from courierlens.ml.common import SEED, TrainResult, bin_edges
from courierlens.operators.metrics import regression_metrics
from courierlens.operators.preprocess import Scaling, fit_scaling
from courierlens.operators.splits import seeded_split

NUMERIC = ["distance_km", "avg_speed_kmph", "loyalty_score", "order_value"]
LABEL = "delivery_time_minutes"
INPUTS = [*NUMERIC, "traffic_level"]


def eligible_orders(features: DataFrame) -> DataFrame:
    """ETA feature rows usable for training: all numeric inputs and the label present."""
    cond = None
    for c in [*NUMERIC, LABEL]:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return features.where(cond)


def eta_split(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Eligible rows with ``is_test``: exactly ceil(n/5) test orders."""
    return seeded_split(eligible_orders(features), "order_id", seed=seed)


def _prep_statement(scaling: Scaling) -> str:
    z = [f"coalesce({scaling.z_sql(f'CAST(`{c}` AS DOUBLE)', i)}, double('NaN')) AS `_z_{c}`"
         for i, c in enumerate(scaling.columns)]
    spaces = "".join(f"\\u{ord(char):04x}" for char in WHITE_SPACE)
    traffic = [f"CASE WHEN lower(btrim(traffic_level, '{spaces}')) = '{t}' THEN 1 ELSE 0 END "
               f"AS `_traffic_{t}`" for t in TRAFFIC_LEVELS]
    return "SELECT *, " + ", ".join(z + traffic) + " FROM __THIS__"


def fit(rows: DataFrame, n_rows: int, max_iter: int = 100, max_depth: int = 3,
        learning_rate: float = 0.1, max_bins: int = BINS) -> tuple[PipelineModel, dict]:
    """The model of the ``n_rows`` given rows, and its scaling and mean label."""
    scaling = fit_scaling(rows, NUMERIC)
    label_mean = float(rows.agg(F.avg(LABEL)).first()[0] or 0.0)
    prep = SQLTransformer(statement=_prep_statement(scaling))
    prepared = prep.transform(rows)
    names = [f"_z_{c}" for c in NUMERIC]
    edges = bin_edges(prepared, names, max_bins)
    bins = Bucketizer(splitsArray=edges, inputCols=names,
                      outputCols=[f"{name}_bin" for name in names], handleInvalid="keep")
    sizes = dict(zip(bins.getOutputCols(), map(len, edges)))  # one bin is for NaN
    trees = boosted_trees.fit(
        bins.transform(prepared), n_rows, sizes | {f"_traffic_{t}": 2 for t in TRAFFIC_LEVELS},
        LABEL, label_mean, max_iter, max_depth, learning_rate, "eta_minutes")
    return PipelineModel(stages=[prep, bins, trees]), {"scaling": scaling, "label_mean": label_mean}


def train(features: DataFrame, seed: int = SEED, max_iter: int = 100, max_depth: int = 3,
          learning_rate: float = 0.1, max_bins: int = BINS) -> TrainResult:
    """Fit on the training orders of the split and evaluate on its test orders.

    ``features`` is the ETA feature table (one row per current order).
    """
    split = eta_split(features, seed).persist()
    train_rows = split.where(~F.col("is_test"))
    counts = split.agg(F.count_if(~F.col("is_test")).alias("n_train"),
                       F.count_if(F.col("is_test")).alias("n_test")).first()
    model, extras = fit(train_rows, int(counts["n_train"]), max_iter, max_depth,
                        learning_rate, max_bins)
    holdout = holdout_predictions(model, split)
    m = regression_metrics(holdout, "actual", "predicted").first()
    split.unpersist()
    metrics = {"n_train": int(counts["n_train"]), "n_test": int(counts["n_test"]),
               "mae": m["mae"], "r2": m["r2"]}
    return TrainResult(model, metrics, holdout, extras)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``eta_minutes`` (unclamped) to rows holding the five inputs."""
    keep = df.columns
    return model.transform(df).select(*keep, "eta_minutes")


def holdout_predictions(model: PipelineModel, split: DataFrame) -> DataFrame:
    """(order_id, actual, predicted) on the test rows of a split."""
    test = split.where(F.col("is_test"))
    return predict(model, test).select(
        "order_id", F.col(LABEL).alias("actual"), F.col("eta_minutes").alias("predicted"))
