"""Gradient-boosted regression trees of a fixed, small depth over binned features.

The rows are kept in blocks of bins and residuals, at most one partition for each core. One pass
over them cuts a whole level of a tree: each task adds up its residuals by node, feature and bin,
and the best cuts follow from these sums, whose size doesn't depend on the number of rows.
Residuals are stored anew after every few trees; until then, tasks work out the newest trees again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens.ml.bagged_trees import BINS, bins_of, code_of

BLOCK = 1 << 16  # rows worked on at once
ROWS_IN_PARTITION = 1 << 18  # at least
TREES_APART = 5  # grown before residuals are stored anew


class Tree(NamedTuple):
    """Nodes come level by level, the root first. Rows whose bin of ``feature`` is above ``cut``
    go right; a node that is not cut sends all rows left. ``value`` is by leaf."""
    feature: list[int]
    cut: list[int]
    value: list[float]


def _places(bins: np.ndarray, tree: Tree, depth: int) -> np.ndarray:
    """Which node of the level ``depth``, counted from the left, each row is in."""
    place = np.zeros(bins.shape[1], np.uint8)
    for level in range(depth):
        right = np.zeros(len(place), bool)
        for node in range(1 << level):
            at = (1 << level) - 1 + node
            right |= (place == node) & (bins[tree.feature[at]] > tree.cut[at])
        place = (place << 1) | right
    return place


def boost(bins: np.ndarray, trees: list[Tree]) -> np.ndarray:
    """The sum of the trees' values; ``bins`` has a row for each feature."""
    total = np.zeros(bins.shape[1])
    for tree in trees:
        total += np.array(tree.value)[_places(bins, tree, len(tree.value).bit_length() - 1)]
    return total


def _best_cuts(sums: np.ndarray) -> np.ndarray:
    """By node: gain, cut, and the mean residual left and right of it. ``sums`` holds the number
    of rows and their residuals by node and bin."""
    n, s = sums.sum(axis=2)
    left, left_sum = sums.cumsum(axis=2)[:, :, :-1]
    right, right_sum = n[:, None] - left, s[:, None] - left_sum
    with np.errstate(divide="ignore", invalid="ignore"):
        means = left_sum / left, right_sum / right
        gain = left_sum * means[0] + right_sum * means[1] - (s * s / n)[:, None]
        whole = np.where(n > 0, s / n, 0.0)
    gain[(left == 0) | (right == 0)] = 0.0
    cut, nodes = gain.argmax(axis=1), np.arange(len(n))
    found = gain[nodes, cut] > 0
    return np.column_stack([np.where(found, gain[nodes, cut], 0.0), np.where(found, cut, BINS - 1),
                            *[np.where(found, mean[nodes, cut], whole) for mean in means]])


def _packed(rows: DataFrame, n_rows: int, columns: list[str], residual: Column) -> RDD:
    """Blocks of the rows' bins (a line for each feature) and residuals, dealt evenly."""
    n_features, cores = len(columns), rows.sparkSession.sparkContext.defaultParallelism

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BLOCK:
                yield block(held)
                held = []
        if held:
            yield block(held)

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        codes, residuals = (np.concatenate([batch[i].to_numpy() for batch in held]) for i in (0, 1))
        return pa.RecordBatch.from_pydict({"bins": [bins_of(codes, n_features).T.tobytes()],
                                           "residuals": [residuals.astype("f4").tobytes()]})

    packed = (rows.select(code_of(columns).alias("code"), residual.alias("residual"))
              .repartition(max(1, min(cores, n_rows // ROWS_IN_PARTITION)))
              .mapInArrow(pack, "bins binary, residuals binary"))
    return packed.rdd.map(lambda row: (np.frombuffer(row.bins, np.uint8).reshape(n_features, -1),
                                       np.frombuffer(row.residuals, "f4")))


def _cut_level(blocks: RDD, sizes: list[int], tree: Tree, depth: int, newest: list[Tree]) -> Tree:
    """``tree`` with the nodes at ``depth`` cut, and the mean residuals below them as values."""
    def count(part: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[list[np.ndarray]]:
        sums = np.zeros((len(sizes), 2, BINS << depth))
        for bins, residuals in part:
            residuals = residuals - boost(bins, newest)
            first = _places(bins, tree, depth).astype(np.intp) * BINS
            for own, feature in zip(sums, bins):
                place = first + feature
                own[0] += np.bincount(place, minlength=BINS << depth)
                own[1] += np.bincount(place, residuals, BINS << depth)
        yield [own.reshape(2, -1, BINS)[:, :, :size] for own, size in zip(sums, sizes)]

    sums = blocks.mapPartitions(count).reduce(lambda one, two: [a + b for a, b in zip(one, two)])
    cuts = np.array([_best_cuts(own) for own in sums])
    feature = cuts[:, :, 0].argmax(axis=0)
    best = cuts[feature, np.arange(1 << depth)]
    return Tree(tree.feature + feature.tolist(), tree.cut + best[:, 1].astype(int).tolist(),
                best[:, 2:].ravel().tolist())


def fit(rows: DataFrame, n_rows: int, columns: dict[str, int], label: str, start: float, num_trees: int,
        max_depth: int, learning_rate: float, prediction: str) -> BoostedTreesModel:
    """Trees of up to eight levels over the ``n_rows`` rows. Each is fitted to what ``start`` and
    the trees before it leave of the label, times ``learning_rate``. ``columns`` hold the bins
    of up to eight features and say how many bins each has."""
    trees: list[Tree] = []
    newest: list[Tree] = []
    blocks = _packed(rows, n_rows, list(columns), F.col(label).cast("double") - F.lit(start)).persist(
        StorageLevel.MEMORY_AND_DISK)
    held = [blocks]
    try:
        for _ in range(num_trees):
            tree = Tree([], [], [])
            for depth in range(max_depth):
                tree = _cut_level(blocks, list(columns.values()), tree, depth, newest)
                while len(held) > 1:
                    held.pop(0).unpersist()
            tree = tree._replace(value=[learning_rate * value for value in tree.value])
            trees.append(tree)
            newest = [*newest, tree]
            if len(newest) == TREES_APART:
                blocks = _after(blocks, newest).persist(StorageLevel.MEMORY_AND_DISK)
                held.append(blocks)
                newest = []
    finally:
        for blocks in held:
            blocks.unpersist()
    return BoostedTreesModel()._set(inputCols=list(columns), predictionCol=prediction, start=start,
                                    trees=[list(tree) for tree in trees])


def _after(blocks: RDD, trees: list[Tree]) -> RDD:
    """The blocks with the residuals that ``trees`` leave."""
    return blocks.map(lambda block: (block[0], (block[1] - boost(block[0], trees)).astype("f4")))


class BoostedTreesModel(Model, HasInputCols, HasPredictionCol, DefaultParamsReadable,
                        DefaultParamsWritable):
    """Adds ``start`` plus the sum of the trees' values."""

    start = Param(Params._dummy(), "start", "prediction before the first tree", TypeConverters.toFloat)
    trees = Param(Params._dummy(), "trees", "features, cuts and values of each tree")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        n_features, start = len(self.getInputCols()), self.getOrDefault(self.start)
        trees = [Tree(*tree) for tree in self.getOrDefault(self.trees)]

        @F.pandas_udf("double")
        def predict(codes: pd.Series) -> pd.Series:
            bins = np.ascontiguousarray(bins_of(codes.to_numpy(), n_features).T)
            return pd.Series(start + boost(bins, trees))

        return dataset.withColumn(self.getPredictionCol(), predict(code_of(self.getInputCols())))
