"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction, and a vector passes it when it lies in the cap around it.
Directions are sums of one codeword for each half of a randomly turned space, so the
few that a vector passes are listed from two short tables instead of tried one by
one. Vectors that share a filter are compared; alike ones nearly always share some.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.llm.components import connected_components, cut_lineage

SIMILARITY = 0.98
# With these, a pair at exactly 0.98 shares no filter less than once in 10,000 times,
# closer pairs more rarely still; a vector passes about 40 of the 6,912 filters.
TURNS = 12
CODEWORDS = 24
CAP = 2.5  # least product with a direction, in standard deviations of a random vector's
LEAST_SIZE = 64
BLOCK = 2048  # vectors of one filter that are compared at once, twice


@lru_cache(maxsize=4)
def _codebooks(size: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each turn, the products of a vector with both halves' codewords."""
    generator = np.random.default_rng(size)
    books = []
    for _ in range(TURNS):
        turn, _ = np.linalg.qr(generator.normal(size=(size, size)))
        halves = []
        for part in np.array_split(np.arange(size), 2):
            words = generator.normal(size=(len(part), CODEWORDS))
            words /= np.maximum(np.linalg.norm(words, axis=0), 1e-12) * np.sqrt(2)
            halves.append(turn[:, part] @ words)
        books.append(tuple(halves))
    return books


def passed_filters(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and filter number of every cap that a unit vector lies in.

    Short vectors are taken as vectors of ``LEAST_SIZE`` that end in zeros.
    """
    own = vectors.shape[1]
    size = max(LEAST_SIZE, own)
    cap = CAP / np.sqrt(size)
    rows, filters = [], []
    for number, (one, two) in enumerate(_codebooks(size)):
        left, right = vectors @ one[:own], vectors @ two[:own]
        row, first = np.nonzero(left + right.max(axis=1, keepdims=True) >= cap)
        place, second = np.nonzero(left[row, first][:, None] + right[row] >= cap)
        rows.append(row[place])
        filters.append((number * CODEWORDS + first[place]) * CODEWORDS + second)
    return np.concatenate(rows), np.concatenate(filters)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths = np.array([len(x) for x in batch.column("embedding")])
    for length in np.unique(lengths):
        yield batch.take(pa.array(np.flatnonzero(lengths == length)))


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in _by_length(whole):
            vectors = _matrix(batch.column("embedding"))
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            for first in range(0, len(vectors), 2000):
                rows, filters = passed_filters(vectors[first:first + 2000])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("first_id").take(pa.array(rows + first)),
                     pa.array(filters.astype(np.int32))], ["first_id", "filter"])


def group_links(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, sides: np.ndarray,
                number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked vectors of one filter: id, links not counted elsewhere, smallest id reached.

    Only pairs of different ``sides`` count if there are two. A pair that shares
    several filters is counted at the first.
    """
    norms = np.linalg.norm(vectors, axis=1)
    linked = (vectors @ vectors.T) / (norms[:, None] * norms) >= SIMILARITY
    np.fill_diagonal(linked, False)
    if sides.any() and not sides.all():
        linked &= sides[:, None] != sides
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return ids[:0], ids[:0], ids[:0]
    linked, ids, copies = linked[np.ix_(some, some)], ids[some], copies[some]
    rows, filters = passed_filters(vectors[some] / norms[some, None])
    rows, filters = rows[filters < number], filters[filters < number]
    kinds, filters = np.unique(filters, return_inverse=True)
    earlier = np.zeros((len(some), len(kinds)), np.float32)
    earlier[rows, filters] = 1
    counts = (linked & (earlier @ earlier.T == 0)) @ copies
    least = ids.copy()
    while True:
        near = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1))
        if np.array_equal(near, least):
            return ids, counts, least
        least = near


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group of a partition that is sorted by group."""
    rest = None
    names = ["first_id", "links", "least"]

    def found(group: pa.RecordBatch) -> pa.RecordBatch:
        result = group_links(
            group.column("first_id").to_numpy(), group.column("copies").to_numpy(),
            _matrix(group.column("embedding")),
            group.column("side").to_numpy(zero_copy_only=False),
            group.column("filter")[0].as_py())
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in result], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        keys = np.stack([batch.column(name).to_numpy() for name in (
            "group_label", "length", "filter", "low", "high")])
        starts = np.flatnonzero(np.any(np.diff(keys, axis=1, prepend=keys[:, :1] - 1), axis=0))
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            if end - start > 1:
                yield found(batch.slice(start, end - start))
        rest = batch.slice(starts[-1])
    if rest is not None and rest.num_rows > 1:
        yield found(rest)


def link_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Two vectors are linked if they have the same label and length and a cosine of at
    least ``SIMILARITY``. ``n_links`` counts the vectors linked directly,
    ``component_id`` is the smallest vec_id reachable by links, itself included, and
    ``kept`` marks that vector. Vectors that are null, empty, zero, or hold a null or
    non-finite component are linked to nothing, nor are those without a label.

    Equal vectors are folded into one that carries their number. The vectors of a
    crowded filter are compared block by block.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite
                        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    vectors = embeddings.select("vec_id", "label", "embedding", usable.alias("usable"))
    firsts = cut_lineage(
        vectors.where("usable").groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    passed = firsts.select("first_id", "embedding").mapInArrow(
        _filters, "first_id long, filter int")
    keyed = firsts.select("first_id", "copies", "embedding", F.size("embedding").alias("length"),
                          F.col("label").cast("long").alias("group_label"))
    places = passed.join(keyed.drop("embedding", "copies"), "first_id")
    crowds = (places.groupBy("group_label", "length", "filter")
              .agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
                   F.count("*").alias("members")).where("members > 1").drop("members"))
    block = F.pmod(F.xxhash64("first_id"), "blocks").cast("int")
    grouped = (places.join(crowds, ["group_label", "length", "filter"])
               .withColumn("block", block)
               .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
               .select("first_id", "group_label", "length", "filter",
                       F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high"),
                       (F.col("block") > F.col("other")).alias("side"))
               .join(keyed.select("first_id", "copies", "embedding"), "first_id"))
    keys = ["group_label", "length", "filter", "low", "high"]
    links = cut_lineage(grouped.repartition(*keys).sortWithinPartitions(*keys)
                        .mapInArrow(_links, "first_id long, links long, least long"))
    components = connected_components(links.select(F.col("first_id").alias("a"),
                                                   F.col("least").alias("b")))
    classes = (firsts.join(links.groupBy("first_id").agg(F.sum("links").alias("links")),
                           "first_id", "left")
               .join(components, F.col("first_id") == F.col("node"), "left")
               .select("label", "embedding", F.coalesce("component", "first_id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    linked = vectors.where("usable").join(classes, ["label", "embedding"]).select(
        "vec_id", F.col("links").alias("n_links"), F.col("class_id").alias("component_id"))
    alone = vectors.where("not usable").select(
        "vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
