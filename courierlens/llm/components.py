"""Connected components of a large graph, as DataFrame joins, and other steps that several jobs share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.session import shared_dir

LINKS_AT_ONCE = 1_000_000  # that one task joins in memory


def stars_of(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node but the smallest of each component, and that smallest node."""
    nodes, places = np.unique(np.concatenate([one, two]), return_inverse=True)
    one, two = places[:len(one)], places[len(one):]
    least = np.arange(len(nodes))
    while (apart := least[one] != least[two]).any():
        one, two = one[apart], two[apart]
        low = np.minimum(least[one], least[two])
        np.minimum.at(least, np.maximum(least[one], least[two]), low)
        while (least[least] != least).any():
            least = least[least]
    moved = least != np.arange(len(nodes))
    return nodes[moved], nodes[least[moved]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same components with fewer links, each slice of links by itself."""
    def contracted() -> pa.RecordBatch:
        links = pa.Table.from_batches(held)
        return pa.RecordBatch.from_arrays(
            [pa.array(ends) for ends in stars_of(links["high"].to_numpy(), links["low"].to_numpy())],
            ["high", "low"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= LINKS_AT_ONCE:
            yield contracted()
            held = []
    if held:
        yield contracted()


def cut_lineage(table: DataFrame) -> DataFrame:
    """The table written to the session's shared folder and read back."""
    spark = table.sparkSession
    path = f"{shared_dir(spark)}/steps/{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def used_slots(keys: DataFrame, slots: int) -> np.ndarray:
    """Which of the ``slots`` any ``key`` falls into; a bitmap of that size is collected."""
    place = F.col("key").bitwiseAND(F.lit(slots - 1)) + 1
    parts = (keys.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    found = np.zeros(slots, bool)
    for part in parts:
        bits = np.unpackbits(np.frombuffer(part.bits, np.uint8), bitorder="little").view(bool)
        start = (part.bucket - 1) * len(bits)
        found[start:start + len(bits)] = bits[:slots - start]
    return found


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``: long).

    ``component`` is the smallest node that can be reached. Each task first joins the
    links that it reads. Then nodes are moved to ever smaller neighbours (alternating
    large-star and small-star steps) until each component is a star around its smallest
    node; the number of passes grows with the logarithm of the longest path. Self-links
    and nulls are ignored.
    """
    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
                               ).first())

    links = cut_lineage(ordered(edges))
    stars = cut_lineage(links.mapInArrow(_contract, links.schema))
    before = state(stars)
    while before[0]:
        both = stars.union(stars.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        large = (both.join(least, "node").where("near > node")
                 .select(F.col("near").alias("high"), F.least("node", "least").alias("low")))
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(
            F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("least").alias("b")),
                              F.struct(F.col("high").alias("a"), F.col("least").alias("b")))))
        stars = cut_lineage(ordered(small.select("col.a", "col.b")).distinct())
        after = state(stars)
        if after == before:
            break
        before = after
    return (stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(stars.select("low", "low").distinct()))
