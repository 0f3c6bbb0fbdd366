"""Ingest jobs: load raw files under the declared schemas into clean tables.

Each job checks the files' own schema against the declared one (a footer read)
and fails on any difference, sends rows without a key to a quarantine table with
the reason, and drops exact repeated rows. Users, riders, products and reviews
are rewritten as a whole; orders are appended to a history table, skipping
versions already loaded, so a rerun adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType

from courierlens.functions.expressions import utc_date
from courierlens.operators.upsert import (insert_absent, merge_latest, read_current,
                                         read_inserted)
from courierlens.session import table_path
from courierlens.sources.schemas import KEYS, TABLES
from courierlens.sources.tables import check_files, read_csv_table, table_location


def read_raw(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Raw rows of table ``name`` from Parquet or CSV files, every file's schema checked."""
    if fmt == "csv":
        return read_csv_table(spark, path, name)
    check_files(spark, path, name)
    return spark.read.schema(TABLES[name]).parquet(path)


def missing_reason(required: Sequence[str]):
    """Name of the first required column that is null, or null."""
    expr = None
    for c in required:
        cond = F.col(c).isNull()
        expr = (F.when(cond, F.lit(f"null {c}")) if expr is None
                else expr.when(cond, F.lit(f"null {c}")))
    return expr.otherwise(F.lit(None).cast("string"))


def split_usable(raw: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows with a ``reason`` column)."""
    tagged = raw.withColumn("_reason", missing_reason(required))
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def ingest_snapshot(spark: SparkSession, source: str, name: str, out: str, quarantine: str,
                    fmt: str = "parquet") -> DataFrame:
    """Replace table ``out`` with the distinct usable rows of ``source``."""
    raw = read_raw(spark, source, name, fmt)
    key = KEYS[name][0]
    good, bad = split_usable(raw, [key])
    bad.write.mode("overwrite").parquet(quarantine)
    good.repartition(key).distinct().write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ingest_history(spark: SparkSession, source: str, out: str, quarantine: str,
                   fmt: str = "parquet") -> DataFrame:
    """Append new distinct order versions of ``source`` to the history table.

    Rows equal in (order_id, updated_at) are copies, so a version already in the
    history is recognized by those two columns alone. The history is partitioned by
    the UTC date of ``updated_at``, and only the dates in ``source`` are read.
    """
    raw = read_raw(spark, source, "delivery_orders", fmt)
    good, bad = split_usable(raw, ["order_id", "placed_at", "updated_at"])
    bad.write.mode("overwrite").parquet(quarantine)
    columns = TABLES["delivery_orders"].fieldNames()
    insert_absent(spark, good.select(*columns), out, ["order_id", "updated_at"],
                  utc_date("updated_at"), "updated_date")
    return read_inserted(spark, out, TABLES["delivery_orders"], "updated_date")


def control_totals(table: DataFrame, name: str) -> DataFrame:
    """One row per column: ``table_name, column_name, rows, nulls, text_length, total``.

    ``text_length`` is the number of characters of a text column, ``total`` the sum of a
    numeric one without NaN; each is null for other columns. One pass over the table.
    """
    def totals(field):
        column = F.col(field.name)
        text = F.coalesce(F.sum(F.length(column)), F.lit(0))
        if isinstance(field.dataType, IntegralType):
            number = F.coalesce(F.sum(column.cast("decimal(20)")).cast("double"), F.lit(0.0))
        else:
            number = F.coalesce(F.sum(F.when(~F.isnan(column), column)), F.lit(0.0))
        is_text = isinstance(field.dataType, StringType)
        is_number = isinstance(field.dataType, NumericType)
        return F.struct(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
            F.count("*").alias("rows"), F.count_if(column.isNull()).alias("nulls"),
            (text if is_text else F.lit(None)).cast("long").alias("text_length"),
            (number if is_number else F.lit(None)).cast("double").alias("total"))

    return table.agg(F.array(*map(totals, table.schema)).alias("totals")).select(
        F.inline("totals"))


def import_csv(spark: SparkSession, sources: dict[str, str], targets: dict[str, str]) -> DataFrame:
    """Load raw tables from CSV files into typed tables; report control totals.

    ``sources`` and ``targets`` map table names to the CSV files and to the Parquet tables
    that they replace. All rows are kept as they are. Every table is read in full before
    the first older one is replaced, so a file with a missing, extra or misplaced column,
    or a value of another type, fails the job and leaves all tables as they were.
    """
    for name, path in sources.items():
        read_csv_table(spark, path, name).write.mode("overwrite").parquet(
            f"{targets[name]}_loading")
    reports = []
    for name in sources:
        loaded = spark.read.schema(TABLES[name]).parquet(f"{targets[name]}_loading")
        loaded.write.mode("overwrite").parquet(targets[name])
        reports.append(control_totals(
            spark.read.schema(TABLES[name]).parquet(targets[name]), name))
    return reduce(DataFrame.unionAll, reports)


# ------------------------------------------------------------ jobs

def _snapshot(spark: SparkSession, data_dir: str, name: str, table: str,
              fmt: str) -> DataFrame:
    return ingest_snapshot(spark, table_location(data_dir, name, fmt), name,
                           table_path(spark, data_dir, table),
                           table_path(spark, data_dir, f"{table}_quarantine"), fmt)


def users_ingest(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Customers table: one row per user_id, values as stored."""
    return _snapshot(spark, data_dir, "app_users", "users", fmt)


def riders_ingest(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Riders table: one row per rider_id."""
    return _snapshot(spark, data_dir, "riders", "riders", fmt)


def products_ingest(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Product catalogue: one row per product_id."""
    return _snapshot(spark, data_dir, "products", "products", fmt)


def feedback_ingest(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Reviews table: one row per feedback_id, text kept byte for byte."""
    return _snapshot(spark, data_dir, "feedback", "reviews", fmt)


def orders_ingest(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Order history: every distinct usable order version, appended once."""
    return ingest_history(spark, table_location(data_dir, "delivery_orders", fmt),
                          table_path(spark, data_dir, "order_history"),
                          table_path(spark, data_dir, "order_quarantine"), fmt)


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-orders table: per order_id the latest recorded version."""
    path = table_path(spark, data_dir, "current_orders")
    raw = read_raw(spark, table_location(data_dir, "delivery_orders"), "delivery_orders")
    usable = raw.where(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull())
    merge_latest(spark, usable, path)
    return read_current(spark, path, TABLES["delivery_orders"])
