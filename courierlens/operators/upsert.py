"""Latest-version merge of order rows into a current-orders table.

The current table is Parquet partitioned by ranges of ``order_id``. Ids grow with
time, so a batch of recent orders touches few ranges. A merge rewrites only the
buckets its rows touch: it reads those buckets, keeps per order the version with the
greatest ``updated_at`` across old and new rows, writes the result to a folder beside
the table, and then replaces the buckets from there. While buckets are replaced, and after
a merge that stopped meanwhile, readers take those buckets from that folder; only the next
merge finishes the replacement.

Latest-wins is idempotent and order-free: merging the same rows again, or in any
batching or order, gives the same table, so a replayed stream batch is harmless.
Without a transactional table format this is copy-on-write per bucket; choose
``width`` so a bucket stays a few hundred MB at the table's size. Writes are
rebalanced on the partition column, so each bucket or date gets few files and
AQE still splits one that holds most of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from courierlens.operators.dedupe import latest_version
from courierlens.session import create_file, path_exists

BUCKET = "_bucket"
BUCKET_WIDTH = 1_000_000  # consecutive order ids in a bucket


def bucket_of(key: str, width: int) -> Column:
    return F.floor(F.col(key) / width).cast("int")


def read_existing(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path`` under its schema, or None if there is no such path.

    A table that was written without rows has no files, and reads as empty.
    """
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


def _with(schema: StructType, name: str, kind) -> StructType:
    return StructType([*schema.fields, StructField(name, kind)])


def _replace_buckets(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Put the merged rows that wait beside the table in place of its buckets."""
    merged = spark.read.schema(schema).parquet(f"{path}_merged")
    (merged.hint("rebalance", BUCKET)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))
    create_file(spark, f"{path}_merged/_REPLACED")
    return merged


def _replacing(spark: SparkSession, path: str) -> bool:
    """Whether merged rows wait beside the table for their buckets to be replaced."""
    return (path_exists(spark, f"{path}_merged/_SUCCESS")
            and not path_exists(spark, f"{path}_merged/_REPLACED"))


def merge_latest(spark: SparkSession, updates: DataFrame, path: str,
                 key: str = "order_id", version: str = "updated_at",
                 width: int = BUCKET_WIDTH) -> DataFrame:
    """Merge ``updates`` into the table at ``path``; return the merged touched buckets.

    The returned frame (with the ``_bucket`` column) holds the new content of every
    bucket the update touched, for callers that maintain per-bucket aggregates next
    to the table. It can be read until the next merge.
    """
    columns = updates.columns
    schema = _with(updates.schema, BUCKET, IntegerType())
    if _replacing(spark, path):
        _replace_buckets(spark, path, schema)
    merged = latest_version(updates.where(F.col(key).isNotNull()), key, version)
    merged = merged.withColumn(BUCKET, bucket_of(key, width))
    existing = read_existing(spark, path, schema)
    if existing is not None:
        touched = merged.select(BUCKET).distinct()
        old = existing.join(touched, BUCKET, "left_semi").select(*columns, BUCKET)
        merged = latest_version(old.unionByName(merged), key, version)
    merged.write.mode("overwrite").parquet(f"{path}_merged")
    return _replace_buckets(spark, path, schema)


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current table without its bucket column; empty if nothing was merged yet.

    Reading changes no file, so it can go on beside a merge that replaces buckets.
    """
    stored = _with(schema, BUCKET, IntegerType())
    found = read_existing(spark, path, stored)
    if _replacing(spark, path):
        merged = spark.read.schema(stored).parquet(f"{path}_merged")
        if found is not None:
            replaced = [row[0] for row in merged.select(BUCKET).distinct().collect()]
            merged = merged.unionByName(found.where(~F.col(BUCKET).isin(replaced)))
        found = merged
    return spark.createDataFrame([], schema) if found is None else found.drop(BUCKET)


def insert_absent(spark: SparkSession, rows: DataFrame, path: str, keys: list[str],
                  partition: Column, partition_name: str = "event_date") -> None:
    """Append the rows whose ``keys`` are not yet in the table at ``path``.

    The table is partitioned by ``partition``, which must be a function of the
    key (here the UTC date of an event time that is part of the key or equal on
    all copies). Only the partitions present in ``rows`` are read, and only
    their key columns, to find what is already there. Re-inserting the same rows
    adds nothing, so a replayed stream batch is written once; no lateness bound
    is assumed. The distinct partition values of one batch (event dates) are
    few, so they are collected and used as a partition filter.
    """
    fresh = rows.dropDuplicates(keys).withColumn(partition_name, partition)
    existing = read_existing(spark, path, fresh.schema)
    if existing is not None:
        dates = [r[0] for r in fresh.select(partition_name).distinct().collect()]
        seen = (existing.where(F.col(partition_name).isin(dates))
                .select(*keys))
        fresh = fresh.join(seen, keys, "left_anti")
    fresh.hint("rebalance", partition_name).write.mode("append") \
        .partitionBy(partition_name).parquet(path)


def read_inserted(spark: SparkSession, path: str, schema: StructType,
                  partition_name: str = "event_date") -> DataFrame:
    """The inserted rows; empty if there were none yet."""
    found = read_existing(spark, path, _with(schema, partition_name, DateType()))
    return spark.createDataFrame([], schema) if found is None else found.drop(partition_name)
