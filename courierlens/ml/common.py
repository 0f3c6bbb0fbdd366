"""Saving, loading and small helpers shared by the models."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.operators.preprocess import sql_number
from courierlens.session import path_exists

__all__ = ["SEED", "ModelMissing", "TrainResult", "bin_edges", "class1_probability", "load_model",
           "metrics_frame", "right_sized", "save_model", "sql_number"]

SEED = 42


# Iterative learners run one or more Spark jobs per iteration. On small training
# sets the per-task overhead of many near-empty partitions dominates, so the
# training rows are coalesced (a narrow step, no shuffle) to about this many rows
# per partition; large sets keep their partitioning.
ROWS_PER_PARTITION = 50_000


def right_sized(df: DataFrame, n_rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df`` coalesced to ceil(n_rows / rows_per_partition) partitions at most."""
    return df.coalesce(max(1, math.ceil(n_rows / rows_per_partition)))


def bin_edges(rows: DataFrame, columns: list[str], max_bins: int) -> list[list[float]]:
    """For each column, edges between all its different values, or between quantiles if it has
    more values than bins."""
    def few_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.empty(0)] * len(columns)
        for batch in batches:
            for i, values in enumerate(batch.columns):
                if len(found[i]) < max_bins:
                    values = values.to_numpy(zero_copy_only=False).astype(float)
                    found[i] = np.unique(np.append(found[i], values[~np.isnan(values)]))[:max_bins]
        yield pa.RecordBatch.from_pydict({"i": list(range(len(columns))), "found": found})

    numbers = rows.select([F.col(name).cast("double").alias(name) for name in columns])
    values: list[set[float]] = [set() for _ in columns]
    for i, found in numbers.mapInArrow(few_values, "i long, found array<double>").collect():
        values[i].update(found)
    many = [name for name, found in zip(columns, values) if len(found) >= max_bins]
    shares = [n / (max_bins - 1) for n in range(1, max_bins - 1)]
    quantiles = numbers.agg(*[F.percentile_approx(F.nanvl(name, F.lit(None)), shares, 100 * max_bins)
                              .alias(name) for name in many]).first() if many else {}
    edges = []
    for name, found in zip(columns, values):
        known = sorted(found)
        between = quantiles[name] if name in many else [
            middle if a < (middle := (a + b) / 2) else b for a, b in zip(known, known[1:])]
        finite = sorted({edge for edge in between if math.isfinite(edge)})
        edges.append([-math.inf, *(finite or [0.0]), math.inf])
    return edges


class ModelMissing(RuntimeError):
    """No saved model where a scoring job expects one."""


def save_model(model: PipelineModel, path: str) -> None:
    """Save, replacing the model previously saved at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """The model at ``path``; a damaged one raises its own error, not ModelMissing."""
    if not path_exists(SparkSession.active(), path):
        raise ModelMissing(f"no saved model at {path}")
    return PipelineModel.load(path)


def class1_probability(probability: str = "probability") -> Column:
    """Probability of class 1 from a probability vector (0 if the model saw one class)."""
    arr = vector_to_array(F.col(probability))
    return F.when(F.size(arr) > 1, arr[1]).otherwise(F.lit(0.0))


@dataclass
class TrainResult:
    """What a training run gives back: the model and its holdout report."""
    model: PipelineModel
    metrics: dict
    holdout: DataFrame | None = None
    extras: dict = field(default_factory=dict)


def metrics_frame(spark: SparkSession, metrics: dict, schema: str) -> DataFrame:
    """One-row DataFrame of computed metrics, in ``schema`` column order."""
    names = [part.strip().split()[0] for part in schema.split(",")]
    return spark.createDataFrame([tuple(metrics[n] for n in names)], schema)
