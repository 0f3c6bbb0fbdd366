"""Customer segments: k-means over standardized user features, plus a 2-D
principal-component projection for the segment map.

The saved segment model is a PipelineModel with one SQL stage: the scaling
constants and the renumbered centres written in, assigning each user the
nearest centre by squared Euclidean distance (ties to the lower number). So
scoring any number of users is a projection, with no join or broadcast.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.ml import k_means
from courierlens.ml.common import SEED, TrainResult
from courierlens.operators.preprocess import Scaling, fit_scaling, sql_number

FEATURES = ["age", "avg_monthly_spend", "loyalty_score", "order_count"]
Z_COLUMNS = [f"{c}_z" for c in FEATURES]
# Every partition reports to the driver in each of up to 300 iterations, so their number
# follows the session's cores at most, not the number of users.
PARTITIONS_PER_CORE = 1


def standardized(features: DataFrame, scaling: Scaling | None = None) -> DataFrame:
    """(user_id, age_z, avg_monthly_spend_z, loyalty_score_z, order_count_z)."""
    scaling = scaling or fit_scaling(features, FEATURES)
    return features.select("user_id", *scaling.z_columns("_z"))


def assignment_statement(scaling: Scaling, centres: list[list[float]]) -> str:
    """SQL assigning the nearest centre; centres are in cluster-number order."""
    z = [f"{scaling.z_sql(f'coalesce(CAST(`{c}` AS DOUBLE), 0.0D)', i)} AS `_seg_z{i}`"
         for i, c in enumerate(scaling.columns)]
    dists = []
    for k, centre in enumerate(centres):
        terms = [f"pow(`_seg_z{i}` - {sql_number(v)}, 2)" for i, v in enumerate(centre)]
        dists.append(f"({' + '.join(terms)}) AS `_seg_d{k}`")
    cases = []
    for k in range(len(centres) - 1):
        beats = " AND ".join(f"`_seg_d{k}` <= `_seg_d{j}`" for j in range(k + 1, len(centres)))
        cases.append(f"WHEN {beats} THEN {k}")
    pick = (f"CAST(CASE {' '.join(cases)} ELSE {len(centres) - 1} END AS BIGINT)"
            if cases else "CAST(0 AS BIGINT)")
    nearest = f"least({', '.join(f'`_seg_d{k}`' for k in range(len(centres)))})"
    if len(centres) == 1:
        nearest = "`_seg_d0`"
    return (f"SELECT *, {pick} AS `_seg_cluster`, {nearest} AS `_seg_distance` FROM "
            f"(SELECT *, {', '.join(dists)} FROM "
            f"(SELECT *, {', '.join(z)} FROM __THIS__))")


def train_segments(features: DataFrame, k: int = 4, max_iter: int = 300,
                   seed: int = SEED, tol: float = 0.0) -> TrainResult:
    """Fit k-means on all users; number clusters by ascending centre coordinates.

    ``tol=0`` runs Lloyd iterations until the centres stop moving (or
    ``max_iter``), so at convergence each centre is the mean of its members.
    """
    return train_each(features, [k], max_iter, seed, tol)[0]


def train_each(features: DataFrame, counts: list[int], max_iter: int = 300, seed: int = SEED,
               tol: float = 0.0) -> list[TrainResult]:
    """What ``train_segments`` gives for each number of segments, from the same passes."""
    scaling = fit_scaling(features, FEATURES)
    cores = features.sparkSession.sparkContext.defaultParallelism
    fitted = k_means.fit(standardized(features, scaling), features.count(), Z_COLUMNS, "user_id",
                         counts, max_iter, seed, tol, PARTITIONS_PER_CORE * cores)
    return [_result(features, scaling, *one) for one in fitted]


def _result(features: DataFrame, scaling: Scaling, centres: list[list[float]],
            iterations: int) -> TrainResult:
    model = PipelineModel(stages=[SQLTransformer(statement=assignment_statement(scaling, centres))])
    assigned = model.transform(features)
    summary = (assigned.groupBy("_seg_cluster")
               .agg(F.count(F.lit(1)).alias("size"), F.sum("_seg_distance").alias("sse"))
               .collect())
    sizes = {int(r["_seg_cluster"]): int(r["size"]) for r in summary}
    inertia = float(sum(r["sse"] for r in summary))
    n_users = sum(sizes.values())
    metrics = {"n_train": n_users, "n_test": 0, "inertia": inertia, "iterations": iterations}
    return TrainResult(model, metrics, None,
                       {"centres": centres, "sizes": sizes, "scaling": scaling})


def centres_frame(spark: SparkSession, centres: list[list[float]], sizes: dict) -> DataFrame:
    rows = [(k, sizes.get(k, 0), *c) for k, c in enumerate(centres)]
    return spark.createDataFrame(
        rows, "cluster long, size long, centre_age_z double, centre_avg_monthly_spend_z double, "
              "centre_loyalty_score_z double, centre_order_count_z double")


def assign(model: PipelineModel, users: DataFrame) -> DataFrame:
    """Add ``cluster``; an existing ``cluster`` column is kept as it is."""
    if "cluster" in users.columns:
        return users
    keep = users.columns
    return model.transform(users).select(*keep, F.col("_seg_cluster").alias("cluster"))


def zero_order_users(users: DataFrame) -> DataFrame:
    """Users scored as the dashboard did: nulls as 0 and no orders for anyone."""
    return users.select("user_id",
                        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                          for c in FEATURES[:3]],
                        F.lit(0.0).alias("order_count"))


# ------------------------------------------------------------ projection

def principal_components(z: DataFrame, columns: list[str] = Z_COLUMNS, k: int = 2):
    """Means and the ``k`` leading unit eigenvectors of the population covariance.

    One aggregation gives the means and the covariance entries (a d x d matrix
    with d = 4); the eigen-decomposition of that small matrix runs on the driver.
    Each component is signed so its loading of largest absolute value is positive.
    """
    d = len(columns)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}"))
    row = z.agg(*aggs).first()
    means = np.array([row[f"m{i}"] or 0.0 for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    comps = []
    for idx in order:
        v = vectors[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    return means, np.array(comps), values[order]


def projection_columns(means, comps, columns: list[str] = Z_COLUMNS) -> list[Column]:
    out = []
    for n, comp in enumerate(comps, start=1):
        expr = None
        for i, c in enumerate(columns):
            term = (F.col(c) - F.lit(float(means[i]))) * F.lit(float(comp[i]))
            expr = term if expr is None else expr + term
        out.append(expr.alias(f"pc{n}"))
    return out


def project(z: DataFrame) -> DataFrame:
    """(user_id, pc1, pc2) of standardized segment features."""
    means, comps, _ = principal_components(z)
    return z.select("user_id", *projection_columns(means, comps))
