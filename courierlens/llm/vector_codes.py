"""Short codes for vectors: one entry of a small codebook for each part of a vector.

Codebooks are fitted by Lloyd's rounds on whole numbers. Every vector keeps, for each of
its parts, the entry it is assigned to and the exact distance. If that entry stayed where
it was, only the entries that moved can be nearer, so only they are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.llm.components import cut_lineage

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SLICE_ROWS = 16_384
EXACT = 1 << 25  # lengths below this give distances that doubles hold exactly


def distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows to all entries."""
    largest = max(np.abs(rows).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if largest * max(1, rows.shape[1]) ** 0.5 < EXACT else object
    rows, entries = rows.astype(kind), entries.astype(kind)
    return ((rows * rows).sum(axis=1)[:, None] - 2 * (rows @ entries.T)
            + (entries * entries).sum(axis=1)[None, :]).astype(np.int64)


def reassign(rows: np.ndarray, entries: np.ndarray, moved: np.ndarray, assigned: np.ndarray,
             stored: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every row and its distance; of equal distances the lower index.

    ``assigned`` and ``stored`` are the results for the entries before ``moved`` ones
    changed; an ``assigned`` of -1 was never compared.
    """
    assigned, stored = assigned.copy(), stored.copy()
    whole = (assigned < 0) | moved[assigned]
    if whole.any():
        found = distances(rows[whole], entries)
        assigned[whole] = found.argmin(axis=1)
        stored[whole] = found.min(axis=1)
    active = np.flatnonzero(moved)
    if len(active) and not whole.all():
        found = distances(rows[~whole], entries[active])
        best, least = active[found.argmin(axis=1)], found.min(axis=1)
        own, before = assigned[~whole], stored[~whole]
        nearer = (least < before) | ((least == before) & (best < own))
        assigned[~whole] = np.where(nearer, best, own)
        stored[~whole] = np.where(nearer, least, before)
    return assigned, stored


def _matrix(column: pa.Array, kind) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _assign(codebooks: list[np.ndarray], moved: list[np.ndarray]):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                parts = np.split(_matrix(rows.column("whole"), np.int64), len(codebooks), axis=1)
                found = [reassign(part, entries, active, own, stored)
                         for part, entries, active, own, stored in zip(
                             parts, codebooks, moved, _matrix(rows.column("code"), np.int64).T,
                             _matrix(rows.column("errors"), np.int64).T, strict=True)]
                bounds = np.arange(0, rows.num_rows * len(parts) + 1, len(parts), dtype=np.int32)
                code, errors = (pa.ListArray.from_arrays(
                    bounds, pa.array(np.stack(values, axis=1).ravel()))
                    for values in zip(*found, strict=True))
                names = rows.schema.names
                columns = dict(zip(names, rows.columns, strict=True)) | {
                    "code": code, "errors": errors}
                yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)
    return assign


def _sums(parts: int):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number and component sums of the parts that the task gives to each entry."""
        for batch in batches:
            whole, codes = _matrix(batch.column("whole"), np.int64), _matrix(
                batch.column("code"), np.int64)
            if not len(whole):
                continue
            for number, rows in enumerate(np.split(whole, parts, axis=1)):
                order = np.argsort(codes[:, number], kind="stable")
                used, first, times = np.unique(codes[order, number], return_index=True,
                                               return_counts=True)
                total = np.add.reduceat(rows[order], first, axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), number)), pa.array(used), pa.array(times),
                     pa.ListArray.from_arrays(
                         np.arange(0, total.size + 1, total.shape[1], dtype=np.int32),
                         pa.array(total.ravel()))], ["part", "entry", "n", "total"])
    return sums


def encode_vectors(vectors: DataFrame, scale: int = 1024, parts: int = PARTS,
                   entries: int = ENTRIES,
                   rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """``row, code, errors`` for every vector, and the codebook of each part.

    Components are multiplied by ``scale`` and rounded down. ``row`` holds all columns of
    ``vectors`` but ``embedding``, ``code`` the entry of each part and ``errors`` its
    squared distance, which must fit a long. The first codebook of a part consists of
    that part of the vectors with the smallest ``vec_id`` (of equal ones the smaller
    vector; null last). An entry becomes the mean, rounded down, of the parts given to
    it, and stays if there are none.

    Vectors that are null, empty or hold null or non-finite components take no part, nor
    do those of another length than the first. Repeated rows are coded each. ``parts``
    must divide the length. An empty table gives an empty result without codebooks.

    Each round's assignments stay with the executors; those of a lost one follow again
    from its input and the codebooks. Only codebooks and their sums reach the driver.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    kept = vectors.where((F.size("embedding") > 0) & finite).select(
        F.struct(*[name for name in vectors.columns if name != "embedding"]).alias("row"),
        whole.alias("whole"))
    first = (kept.orderBy(F.col("row.vec_id").asc_nulls_last(), "whole").limit(entries)
             .select("whole").collect())
    width = len(first[0].whole) if first else parts
    if width % parts:
        raise ValueError(f"{parts} parts do not divide vectors of length {width}")
    start = np.array([row.whole for row in first if len(row.whole) == width], np.int64)
    codebooks = np.split(start.reshape(-1, width), parts, axis=1)
    moved = [np.ones(len(book), bool) for book in codebooks]

    def unassigned(value: int):
        return F.array_repeat(F.lit(value).cast("long"), parts)

    state = kept.where(F.size("whole") == width).select(
        "row", "whole", unassigned(-1).alias("code"), unassigned(0).alias("errors"))
    before = None
    for _ in range(rounds if first else 0):
        state = state.mapInArrow(_assign(codebooks, moved), state.schema).persist(
            StorageLevel.MEMORY_AND_DISK)
        totals = (state.select("whole", "code")
                  .mapInArrow(_sums(parts), "part long, entry long, n long, total array<long>")
                  .groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(
                      *[F.sum(F.col("total")[place]) for place in range(width // parts)]
                  ).alias("total")).collect())
        if before is not None:
            before.unpersist()
        before, old = state, codebooks
        codebooks = [book.copy() for book in old]
        for row in totals:
            codebooks[row.part][row.entry] = [total // row.n for total in row.total]
        moved = [np.any(new != book, axis=1) for new, book in zip(codebooks, old, strict=True)]
    coded = cut_lineage(state.mapInArrow(_assign(codebooks, moved), state.schema).drop("whole"))
    if before is not None:
        before.unpersist()
    return coded, codebooks
