"""Bootstrap trees without a depth limit, grown by and kept as a table of many parts.

Every feature comes as a bin number from 0 to 255. While a tree's rows are more than one task
should hold, they are cut in two by histograms that all tasks add up. Each part then goes to a
task that grows the rest of its tree. So the driver never holds a tree, and neither does a
task. A part knows the bins it covers (``low`` to ``high``) and needs no other part to score.

A leaf's value is the mean label of its rows, and cuts reduce the labels' variance most. For
labels of 0 and 1 that is the share of class 1, and the cuts are those of Gini impurity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import (DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader,
                             MLWritable, MLWriter)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 256
ROWS_AT_ONCE = 1 << 18  # of one tree's bootstrap sample, that one task grows
CODES_AT_ONCE = 1 << 16  # different inputs scored together
TREE_SCHEMA = ("tree int, low binary, high binary, feature binary, cut binary, child binary, "
               "value binary, gains array<double>")
# Labels and leaf values are multiples of this, so a task's sums are exact in any order.
STEP = 2.0 ** -32
# How often a row is drawn: Poisson with mean 1, by 16 random bits.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(n) for n in range(9)]),
                        (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass(frozen=True)
class Part:
    """The rows of a tree whose bins lie from ``low`` to ``high``; ``gains`` by feature are
    those of cuts above it that no other part counts."""
    tree: int
    low: tuple[int, ...]
    high: tuple[int, ...]
    gains: tuple[float, ...]
    depth: int = 0


def code_of(columns: list[str]) -> Column:
    """The bins of up to eight features in one number, a byte each."""
    return sum((F.shiftleft(F.col(name).cast("long"), 8 * i) for i, name in enumerate(columns)),
               F.lit(0).cast("long"))


def bins_of(codes: np.ndarray, n_features: int) -> np.ndarray:
    """The bins in each code, a column for each feature."""
    return codes.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :n_features]


def random_bits(ids: np.ndarray, draw: int) -> np.ndarray:
    """A 64-bit number for each id, always the same for an id and ``draw``; the high bits are best."""
    x = ids.view(np.uint64) + np.uint64((draw + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)


def times_drawn(ids: np.ndarray, tree: int) -> np.ndarray:
    """How often the bootstrap sample of ``tree`` has each row; always the same for an id."""
    return DRAWS[random_bits(ids, tree) >> np.uint64(48)]


def _drawn(batch: pa.RecordBatch, parts: dict[int, Part]) -> Iterator[tuple[int, np.ndarray]]:
    """The number of each part and its rows of the batch."""
    n_features = len(next(iter(parts.values())).low)
    layout = [("bins", "u1", (n_features,)), ("weight", "u1"), ("label", "f8")]
    bins = bins_of(batch["code"].to_numpy(), n_features)
    ids, labels = batch["id"].to_numpy(), np.round(batch["label"].to_numpy() / STEP) * STEP
    by_tree: dict[int, list[int]] = {}
    for number, part in parts.items():
        by_tree.setdefault(part.tree, []).append(number)
    for tree, numbers in by_tree.items():
        weight = times_drawn(ids, tree)
        used = np.flatnonzero(weight)
        rows = np.empty(len(used), layout)
        rows["bins"], rows["weight"], rows["label"] = bins[used], weight[used], labels[used]
        for number in numbers:
            part = parts[number]
            inside = rows
            if part.depth:
                low, high = (np.array(ends, np.uint8) for ends in (part.low, part.high))
                inside = rows[((rows["bins"] >= low) & (rows["bins"] <= high)).all(axis=1)]
            if len(inside):
                yield number, inside


def _best_cuts(rows: DataFrame, parts: dict[int, Part], n_tried: int, min_instances: int,
               seed: int) -> dict:
    """By part: its best cut (``feature`` is -1 if there is none), the gain, the number of rows
    on either side and the mean label."""
    n_features = len(next(iter(parts.values())).low)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, drawn in _drawn(batch, parts):
                own = sums.setdefault(number, np.zeros((3, n_features, BINS)))
                for power in range(3):
                    values = drawn["weight"] * drawn["label"] ** power
                    for i in range(n_features):
                        own[power, i] += np.bincount(drawn["bins"][:, i], values, BINS)
        for number, own in sums.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([number], pa.int32()),
                                              "sums": [own.tobytes()]})

    def choose(key: tuple, counted: pd.DataFrame) -> pd.DataFrame:
        weight, total, squares = sum(np.frombuffer(x) for x in counted["sums"]).reshape(
            3, n_features, BINS)
        n, s = weight[0].sum(), total[0].sum()
        left, left_sum = weight.cumsum(axis=1)[:, :-1], total.cumsum(axis=1)[:, :-1]
        right, right_sum = n - left, s - left_sum
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left_sum ** 2 / left + right_sum ** 2 / right - s ** 2 / n
        varied = np.flatnonzero((weight > 0).sum(axis=1) > 1)
        tried = np.random.default_rng([seed, int(key[0]), len(parts)]).permutation(varied)[:n_tried]
        allowed = np.zeros(gain.shape, bool)
        allowed[tried] = True
        gain[~allowed | (left < max(min_instances, 1)) | (right < max(min_instances, 1))] = -np.inf
        i, cut = np.unravel_index(gain.argmax(), gain.shape)
        mixed = squares[0].sum() / n - (s / n) ** 2 > 1e-12 * max(squares[0].sum() / n, 1e-300)
        found = mixed and gain[i, cut] > -np.inf
        return pd.DataFrame({"part": [key[0]], "feature": [int(i) if found else -1], "cut": [int(cut)],
                             "gain": [max(float(gain[i, cut]), 0.0)], "left": [float(left[i, cut])],
                             "right": [float(right[i, cut])], "value": [float(s / n)]})

    found = rows.mapInArrow(count, "part int, sums binary").groupBy("part").applyInPandas(
        choose, "part int, feature int, cut int, gain double, left double, right double, value double")
    return {row.part: row for row in found.collect()}


def _by_node(node: np.ndarray, minor: np.ndarray | int, rows: np.ndarray) -> np.ndarray:
    """``node``, an 8-bit ``minor`` and the row number (20 bits) in one number, sorted."""
    keys = ((node.astype(np.int64) << 8 | minor) << 20) | rows
    keys.sort()
    return keys


def grow(bins: np.ndarray, weight: np.ndarray, label: np.ndarray, n_tried: int, max_depth: float,
         min_instances: int, rng: np.random.Generator) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The tree of up to a million rows, and the gain of its cuts by feature.

    All nodes of a level are cut at once. Node 0 is the root; ``feature`` is -1 in leaves; a row
    whose bin is above ``cut`` goes to node ``child + 1``, any other to ``child``. Each node
    tries ``n_tried`` of the features that vary in it.
    """
    n_features, starts, n_nodes, depth = bins.shape[1], np.array([0]), 1, 0
    weight, gains, levels = weight.astype(float), np.zeros(bins.shape[1]), []
    while len(starts):
        k = len(starts)
        node = np.repeat(np.arange(k), np.diff(np.append(starts, len(bins))))
        n, s = np.add.reduceat(weight, starts), np.add.reduceat(weight * label, starts)
        best, feature, cut = np.full(k, -np.inf), np.full(k, -1), np.zeros(k, int)
        varied = np.maximum.reduceat(bins, starts) > np.minimum.reduceat(bins, starts)
        mixed = np.maximum.reduceat(label, starts) > np.minimum.reduceat(label, starts)
        tried = np.argsort(rng.random((k, n_features)) + ~varied, axis=1)[:, :n_tried]
        for f in tried.T if depth < max_depth else ():
            used = mixed & varied[np.arange(k), f]
            rows = np.flatnonzero(used[node])
            if not len(rows):
                continue
            keys = _by_node(node[rows], bins[rows, f[node[rows]]], rows)
            rows, place = keys & 0xFFFFF, keys >> 20
            last = np.flatnonzero((place[1:] != place[:-1]) & (place[1:] >> 8 == place[:-1] >> 8))
            owner = place[last] >> 8
            before = [np.cumsum(np.where(used, x, 0)) - np.where(used, x, 0) for x in (n, s)]
            left = np.cumsum(weight[rows])[last] - before[0][owner]
            left_sum = np.cumsum(weight[rows] * label[rows])[last] - before[1][owner]
            right, right_sum = n[owner] - left, s[owner] - left_sum
            gain = left_sum ** 2 / left + right_sum ** 2 / right - s[owner] ** 2 / n[owner]
            gain[(left < min_instances) | (right < min_instances)] = -np.inf
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            most = np.repeat(np.maximum.reduceat(gain, first), np.diff(np.append(first, len(gain))))
            at = np.flatnonzero((gain == most) & (gain > best[owner]))
            at = at[np.append(True, owner[at][1:] != owner[at][:-1])[:len(at)]]
            best[owner[at]], feature[owner[at]] = gain[at], f[owner[at]]
            cut[owner[at]] = place[last[at]] & 0xFF
        is_cut = feature >= 0
        below = 2 * (np.cumsum(is_cut) - 1)  # its left child's place in the next level
        levels.append((feature, cut, np.where(is_cut, n_nodes + below, 0), s / n))
        gains += np.bincount(feature[is_cut], np.maximum(best[is_cut], 0), n_features)
        rows = np.flatnonzero(is_cut[node])
        node = node[rows]
        keys = _by_node(below[node] + (bins[rows, feature[node]] > cut[node]), 0, rows)
        rows, place = keys & 0xFFFFF, keys >> 28
        bins, weight, label = bins[rows], weight[rows], label[rows]
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
        n_nodes, depth = n_nodes + len(starts), depth + 1
    feature, cut, child, value = map(np.concatenate, zip(*levels))
    return {"feature": feature.astype("i1"), "cut": cut.astype("u1"), "child": child.astype("<i4"),
            "value": np.round(value / STEP) * STEP}, gains


def _stored(part: Part, tree: dict[str, np.ndarray], gains) -> dict:
    return {"tree": part.tree, "low": bytes(part.low), "high": bytes(part.high),
            **{name: values.tobytes() for name, values in tree.items()},
            "gains": [float(a + b) for a, b in zip(part.gains, gains)]}


def fit(rows: DataFrame, n_rows: int, columns: list[str], key: str, label: str, num_trees: int,
        n_tried: int, max_depth: float, min_instances: int, seed: int, prediction: str,
        rows_at_once: int = ROWS_AT_ONCE) -> TreesModel:
    """Trees over bootstrap samples of the ``n_rows`` rows, whose bins are in ``columns``.

    A row's part in the samples follows from its ``key``, so reruns give the same trees.
    """
    spark = rows.sparkSession
    n_features = len(columns)
    coded = rows.select(F.xxhash64(F.lit(seed), F.col(key)).alias("id"), code_of(columns).alias("code"),
                        F.col(label).cast("double").alias("label")).persist()
    none = (0.0,) * n_features
    whole = [Part(tree, (0,) * n_features, (BINS - 1,) * n_features, none)
             for tree in range(num_trees)]
    large, small, leaves = (whole, [], []) if n_rows > rows_at_once else ([], whole, [])
    try:
        while large:
            cuts, next_large = _best_cuts(coded, dict(enumerate(large)), n_tried, min_instances, seed), []
            for number, part in enumerate(large):
                found = cuts[number]
                if found.feature < 0 or part.depth >= max_depth:
                    leaf = {"feature": np.array([-1], "i1"), "cut": np.zeros(1, "u1"),
                            "child": np.zeros(1, "<i4"),
                            "value": np.round(np.array([found.value]) / STEP) * STEP}
                    leaves.append(_stored(part, leaf, none))
                    continue
                i = found.feature
                gains = tuple(g + found.gain * (f == i) for f, g in enumerate(part.gains))
                high = (*part.high[:i], found.cut, *part.high[i + 1:])
                low = (*part.low[:i], found.cut + 1, *part.low[i + 1:])
                for n, child in ((found.left, replace(part, high=high, gains=gains, depth=part.depth + 1)),
                                 (found.right, replace(part, low=low, gains=none, depth=part.depth + 1))):
                    (next_large if n > rows_at_once else small).append(child)
            large = next_large
        parts = dict(enumerate(small))

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, drawn in _drawn(batch, parts):
                    yield pa.RecordBatch.from_pydict({"part": pa.array([number], pa.int32()),
                                                      "rows": [drawn.tobytes()]})

        def grow_part(key: tuple, dealt: pd.DataFrame) -> pd.DataFrame:
            layout = [("bins", "u1", (n_features,)), ("weight", "u1"), ("label", "f8")]
            drawn = np.frombuffer(b"".join(dealt["rows"]), layout)
            part = parts[int(key[0])]
            tree, gains = grow(np.ascontiguousarray(drawn["bins"]), drawn["weight"],
                               np.ascontiguousarray(drawn["label"]), n_tried, max_depth - part.depth,
                               min_instances, np.random.default_rng([seed, part.tree, *part.low]))
            return pd.DataFrame([_stored(part, tree, gains)])

        tasks = min(max(len(parts), 1), 8 * spark.sparkContext.defaultParallelism)
        trees = spark.createDataFrame(leaves, TREE_SCHEMA) if leaves else None
        if parts:
            grown = (coded.mapInArrow(deal, "part int, rows binary").repartition(tasks, "part")
                     .groupBy("part").applyInPandas(grow_part, TREE_SCHEMA))
            trees = grown if trees is None else grown.unionByName(trees)
        trees = trees.checkpoint()
    finally:
        coded.unpersist()
    model = TreesModel()
    model.trees = trees
    return model._set(inputCols=columns, predictionCol=prediction, numTrees=num_trees)


def _leaf_values(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, child: np.ndarray,
                 value: np.ndarray) -> np.ndarray:
    at, moving = np.zeros(len(bins), np.int32), np.arange(len(bins))
    while len(moving):
        node = at[moving]
        inner = feature[node] >= 0
        moving, node = moving[inner], node[inner]
        at[moving] = child[node] + (bins[moving, feature[node]] > cut[node])
    return value[at]


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.trees.write.parquet(f"{path}/trees")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> TreesModel:
        model = super().load(path)
        model.trees = self.sparkSession.read.parquet(f"{path}/trees")
        return model


class TreesModel(Model, HasInputCols, HasPredictionCol, MLReadable, MLWritable):
    """Adds the mean of the trees' leaf values. ``trees`` has a row for each part of a tree."""

    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    trees: DataFrame

    @property
    def getNumTrees(self) -> int:
        return self.getOrDefault(self.numTrees)

    @property
    def toDebugString(self) -> str:
        """The number of trees, then the columns that they read."""
        return f"{self.uid} with {self.getNumTrees} trees\n" + "\n".join(self.getInputCols())

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)

    def importances(self) -> np.ndarray:
        """Each feature's share of a tree's gains, averaged over the trees; the sum is 1."""
        n = len(self.getInputCols())
        by_tree = self.trees.groupBy("tree").agg(*[F.sum(F.col("gains")[i]).alias(f"g{i}")
                                                   for i in range(n)])
        whole = F.nullif(sum(F.col(f"g{i}") for i in range(n)), F.lit(0.0))
        means = by_tree.agg(*[F.coalesce(F.avg(F.col(f"g{i}") / whole), F.lit(0.0))
                              for i in range(n)]).first()
        return np.array(means) / (sum(means) or 1.0)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Rows with equal bins are scored once: each task takes some of the different inputs
        and some of the trees."""
        n_features = len(self.getInputCols())
        names = ("low", "high", "feature", "cut", "child", "value")
        kinds = ("u1", "u1", "i1", "u1", "<i4", "<f8")

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[np.ndarray] = []
            for batch in batches:
                held.append(batch[0].to_numpy())
                if sum(map(len, held)) >= CODES_AT_ONCE:
                    yield pa.RecordBatch.from_pydict({"codes": [np.concatenate(held).tobytes()]})
                    held = []
            if held:
                yield pa.RecordBatch.from_pydict({"codes": [np.concatenate(held).tobytes()]})

        def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            votes: dict[bytes, np.ndarray] = {}
            for batch in batches:
                for row in range(len(batch)):
                    codes = batch["codes"][row].as_py()
                    bins = bins_of(np.frombuffer(codes, "<i8"), n_features)
                    low, high, *tree = (np.frombuffer(batch[name][row].as_buffer(), kind)
                                        for name, kind in zip(names, kinds))
                    inside = np.flatnonzero(((bins >= low) & (bins <= high)).all(axis=1))
                    own = votes.setdefault(codes, np.zeros(len(bins)))
                    own[inside] += _leaf_values(bins[inside], *tree)
            for codes, own in votes.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(codes, "<i8")), pa.array(own)], ["_code", "_votes"])

        coded = dataset.withColumn("_code", code_of(self.getInputCols()))
        codes = coded.select("_code").where("_code is not null").distinct().mapInArrow(
            pack, "codes binary")
        trees = self.trees.select(*names).coalesce(
            2 * dataset.sparkSession.sparkContext.defaultParallelism)
        means = (codes.crossJoin(trees).mapInArrow(vote, "_code long, _votes double")
                 .groupBy("_code").agg((F.sum("_votes") / self.getNumTrees)
                                       .alias(self.getPredictionCol())))
        return coded.join(means, "_code", "left").drop("_code")
