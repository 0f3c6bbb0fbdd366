"""K-means for several numbers of centres at once.

The points are kept in blocks, dealt evenly over the cores. An iteration is one pass over them
that moves the centres of every model, and a task reports only the sums of the points by centre.
So what reaches the driver doesn't depend on the number of points.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.ml.bagged_trees import random_bits

BLOCK = 1 << 14  # points worked on at once
POINTS_IN_PARTITION = 1 << 15  # at least
TRIES = 4  # points drawn for each first centre


class Fitted(NamedTuple):
    """Centres in ascending order, and the passes until none of them moved."""
    centres: list[list[float]]
    iterations: int


def _squared(points: np.ndarray, centre: list[float]) -> np.ndarray:
    """Squared distances to the centre; ``points`` has a row for each coordinate."""
    total = (points[0] - centre[0]) ** 2
    for own, value in zip(points[1:], centre[1:]):
        total += (own - value) ** 2
    return total


def _nearest(points: np.ndarray, centres: list[list[float]]) -> np.ndarray:
    """The number of each point's nearest centre, the lower one if two are equally near."""
    least, nearest = _squared(points, centres[0]), np.zeros(points.shape[1], np.intp)
    for number, centre in enumerate(centres[1:], start=1):
        distance = _squared(points, centre)
        nearest[distance < least] = number
        np.minimum(least, distance, out=least)
    return nearest


def _blocks(rows: DataFrame, columns: list[str], key: str, seed: int, partitions: int) -> RDD:
    """Blocks of the points' coordinates and of a number for each that follows from its key."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                *points, ids = (column.to_numpy(zero_copy_only=False)
                                for column in batch.slice(start, BLOCK).columns)
                points = np.array(points, float)
                if np.isnan(points).any():
                    raise ValueError(f"null or NaN in {columns}")
                yield pa.RecordBatch.from_pydict({"points": [points.tobytes()], "ids": [ids.tobytes()]})

    packed = (rows.select(*columns, F.xxhash64(F.lit(seed), F.col(key)).alias("id"))
              .repartition(partitions).mapInArrow(pack, "points binary, ids binary"))
    return packed.rdd.map(lambda row: (np.frombuffer(row.points).reshape(len(columns), -1),
                                       np.frombuffer(row.ids, "i8")))


def _start(blocks: RDD, count: int) -> list[list[float]]:
    """Up to ``count`` different points (k-means++). Some are drawn each time, with a chance in
    proportion to their squared distance to those before; the one that brings all points nearest
    is kept."""
    centres: list[list[float]] = []

    def left(points: np.ndarray) -> np.ndarray:
        return (np.min([_squared(points, centre) for centre in centres], axis=0) if centres
                else np.ones(points.shape[1]))

    def draw(part: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[list[tuple]]:
        best: list[tuple] = [(-np.inf, [])] * TRIES
        for points, ids in part:
            chance = left(points)
            for n in range(TRIES):
                even = ((random_bits(ids, len(centres) * TRIES + n) >> np.uint64(11)) + 0.5) * 2.0 ** -53
                with np.errstate(divide="ignore"):
                    keys = np.log(even) / chance
                best[n] = max(best[n], (float(keys.max()), points[:, keys.argmax()].tolist()))
        yield best

    def remains(part: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        total = np.zeros(TRIES)
        for points, _ in part:
            before = left(points) if centres else np.inf
            total += [np.minimum(before, _squared(points, point)).sum() for _, point in drawn]
        yield total

    while len(centres) < count:
        drawn = [max(tried) for tried in zip(*blocks.mapPartitions(draw).collect())]
        if drawn[0][0] == -np.inf:
            break
        centres.append(drawn[int(blocks.mapPartitions(remains).sum().argmin())][1])
    return centres


def fit(rows: DataFrame, n_rows: int, columns: list[str], key: str, counts: list[int], max_iter: int,
        seed: int, tol: float, most_partitions: int) -> list[Fitted]:
    """A model of the ``n_rows`` rows for each number of centres in ``counts``.

    Centres move until none moves farther than ``tol``. A model has fewer centres if there are
    fewer different points. A row's part in the random start follows from its ``key``.
    """
    blocks = _blocks(rows, columns, key, seed, max(1, min(most_partitions, n_rows // POINTS_IN_PARTITION))
                     ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = _start(blocks, max(counts))
        if not first:
            raise ValueError("no rows to find centres of")
        found = [Fitted(sorted(first[:count]), 0) for count in counts]
        moving = list(range(len(counts)))
        for iteration in range(1, max_iter + 1):
            sums = _sums(blocks, [found[model].centres for model in moving])
            still = []
            for model, own in zip(moving, sums):
                before = np.array(found[model].centres)
                after = np.where(own[:, :1] > 0, own[:, 1:] / np.maximum(own[:, :1], 1), before)
                found[model] = Fitted(sorted(after.tolist()), iteration)
                if ((after - before) ** 2).sum(axis=1).max() > tol ** 2:
                    still.append(model)
            if not (moving := still):
                break
    finally:
        blocks.unpersist()
    return found


def _sums(blocks: RDD, models: list[list[list[float]]]) -> list[np.ndarray]:
    """For each model and centre the number of its points and the sums of their coordinates."""
    def add_up(part: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[list[np.ndarray]]:
        sums = [np.zeros((len(centres), len(centres[0]) + 1)) for centres in models]
        for points, _ in part:
            for own, centres in zip(sums, models):
                nearest = _nearest(points, centres)
                own[:, 0] += np.bincount(nearest, minlength=len(centres))
                for i, values in enumerate(points, start=1):
                    own[:, i] += np.bincount(nearest, values, len(centres))
        yield sums

    return blocks.mapPartitions(add_up).reduce(lambda one, two: [a + b for a, b in zip(one, two)])
