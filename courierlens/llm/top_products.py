"""Exact search for the largest inner products, by buckets of vector length.

Candidates are grouped into buckets of similar length. What a query must reach is
known from a first look at the longest vectors, so a bucket whose longest vector is
too short is skipped, and in any other the least cosine that suffices follows. From
it, either the candidates that are long enough or those whose value in the query's
strongest coordinate is close enough remain, and their products are computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlens.llm.components import cut_lineage

BUCKET = 4096  # candidates in a bucket, about
QUERY_BLOCK = 2048  # queries that meet a bucket at once, about
FIRST_LOOK = 2000  # longest vectors that every query sees first
LENGTH_STEP = 1.1  # lengths in a bucket differ by this factor at most


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def search_bucket(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                  queries: np.ndarray, floors: np.ndarray, k: int):
    """Query, candidate and product of each query's best ``k`` that reach its floor.

    Every candidate that reaches the floor is among those whose product is computed.
    """
    lengths = np.linalg.norm(vectors.astype(float), axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    units = vectors / np.maximum(lengths, 1e-12)[:, None]
    sorted_columns: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    result = [], [], []
    for query_id, query, floor in zip(query_ids, queries, floors, strict=True):
        length = float(np.linalg.norm(query.astype(float)))
        chosen = slice(None)
        if floor > 0:
            if length * lengths[0] * (1 + 1e-9) < floor:
                continue
            long_enough = int(np.searchsorted(-lengths, -floor / length * (1 - 1e-9), "right"))
            focus = int(np.argmax(np.abs(query)))
            if focus not in sorted_columns:
                place = np.argsort(units[:, focus])
                sorted_columns[focus] = place, units[place, focus]
            place, values = sorted_columns[focus]
            angle = np.arccos(min(1.0, floor / (length * lengths[0]))) + 1e-7
            own = np.arccos(np.clip(query[focus] / length, -1, 1))
            low = np.searchsorted(values, np.cos(min(np.pi, own + angle)) - 1e-9)
            high = np.searchsorted(values, np.cos(max(0.0, own - angle)) + 1e-9, "right")
            chosen = place[low:high] if high - low < long_enough else slice(0, long_enough)
        found = ids[chosen]
        products = vectors[chosen] @ query
        fits = (products >= floor) & (found != query_id)
        found, products = found[fits], products[fits]
        best = np.lexsort((found, -products))[:k]
        result[0].extend([query_id] * len(best))
        result[1].extend(found[best])
        result[2].extend(products[best])
    return result


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` largest inner products.

    Both tables have ``vec_id`` and ``vector`` (array of long). A query never finds
    the row with its own vec_id, nor vectors of another length. Equal scores go to
    the smaller vec_id. A query with fewer candidates gets all of them; vectors that
    are null, empty or hold a null take no part. Products must fit a long.
    """
    spark = candidates.sparkSession

    def sized(table: DataFrame) -> DataFrame:
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: (
            total + x.cast("double") * x.cast("double"))))
        return (table.where("size(vector) > 0 and forall(vector, x -> x is not null)")
                .select("vec_id", "vector", F.size("vector").alias("size"),
                        length.alias("length"))
                .withColumn("step", F.when(F.col("length") > 0, F.floor(
                    F.log("length") / float(np.log(LENGTH_STEP)))).otherwise(-1).cast("int")))

    rows = cut_lineage(sized(candidates))
    asked = sized(queries)
    by_size = Window.partitionBy("size").orderBy(F.desc("length"), "vec_id")
    longest = {size: (np.array(table.vec_id, np.int64), np.array(table.vector.tolist(), np.int64))
               for size, table in rows.withColumn("place", F.row_number().over(by_size))
               .where(F.col("place") <= FIRST_LOOK).select("size", "vec_id", "vector")
               .toPandas().groupby("size")}
    first = spark.sparkContext.broadcast(longest)

    def floors(batches):
        for batch in batches:
            found = []
            for query_id, query in zip(batch.column("vec_id").to_pylist(),
                                       batch.column("vector").to_pylist(), strict=True):
                ids, vectors = first.value.get(len(query), (np.zeros(0, int), None))
                scores = (vectors @ np.array(query, np.int64))[ids != query_id] if len(ids) else ids
                found.append(float(np.partition(scores, -k)[-k]) if len(scores) >= k
                             else float("-inf"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())],
                                             [*batch.schema.names, "floor"])

    asked = cut_lineage(asked.drop("step").mapInArrow(
        floors, "vec_id long, vector array<long>, size int, length double, floor double"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    # One row for each length step and vector size that occurs: a few hundred at most.
    buckets = F.broadcast(rows.groupBy("size", "step").agg(
        F.max("length").alias("longest"),
        F.ceil(F.count("*") / BUCKET).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("vec_id"), "parts").cast("int")
    left = (asked.join(buckets, "size")
            .where("floor <= 0 or length * longest * 1.000001 >= floor")
            .select("size", "step", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"),
                    F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                    "vec_id", "vector", "floor")
            .toDF("asked_size", "asked_step", "asked_part", "asked_block", "vec_id", "vector",
                  "floor"))
    right = (rows.join(buckets, ["size", "step"])
             .select("size", "step", part.alias("part"),
                     F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                     "vec_id", "vector"))
    keys = ["size", "step", "part", "block"]

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        found = [], [], []
        if asked.num_rows and stored.num_rows:
            found = search_bucket(
                stored["vec_id"].to_numpy(), _matrix(stored["vector"]), asked["vec_id"].to_numpy(),
                _matrix(asked["vector"]), asked["floor"].to_numpy(), k)
        return pa.table([pa.array(x, pa.int64()) for x in found],
                        names=["query_id", "vec_id", "score"])

    found = (left.groupBy(*[f"asked_{key}" for key in keys]).cogroup(right.groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
