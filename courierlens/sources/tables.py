"""Readers for the raw tables, in Parquet or CSV, under the declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from courierlens.sources.schemas import TABLES

_EMPTY = "\x00"  # what a quoted empty field reads as, to tell it from a missing one


class SchemaMismatch(ValueError):
    """A file's own columns or types differ from the declared schema."""


def table_location(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def check_schema(found, name: str) -> None:
    """Fail unless ``found`` has exactly the declared column names and types."""
    declared = TABLES[name]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    if want != got:
        raise SchemaMismatch(f"{name}: expected {want}, found {got}")


def check_files(spark: SparkSession, path: str, name: str) -> None:
    """Fail unless every Parquet file under ``path`` has exactly the declared schema.

    Only footers are read, a few files at a time.
    """
    files = spark.read.schema(TABLES[name]).parquet(path).inputFiles()
    with ThreadPoolExecutor(8) as pool:
        for schema in pool.map(lambda file: spark.read.parquet(file).schema, files):
            check_schema(schema, name)


def read_table(spark: SparkSession, data_dir: str, name: str,
               validate: bool = False) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema.

    With ``validate`` the schema in every file's footer is compared first (no
    data scan) and a mismatch raises ``SchemaMismatch``.
    """
    path = table_location(data_dir, name)
    if validate:
        check_files(spark, path, name)
    return spark.read.schema(TABLES[name]).parquet(path)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV files with a header under the declared schema.

    Quoted fields may span lines (reviews contain line breaks) and a doubled
    quote inside a quoted field is an escaped quote. An unquoted empty field is null, a
    quoted one the empty string. The literal text ``NA`` is kept as text, not read as
    missing. A file whose header differs, or a value of another type, fails the read.
    """
    rows = (spark.read.schema(TABLES[name])
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)  # the header must name the columns in order
            .option("emptyValue", _EMPTY)
            .csv(path))
    return rows.select(*[
        F.when(F.col(field.name) == _EMPTY, "").otherwise(F.col(field.name)).alias(field.name)
        if isinstance(field.dataType, StringType) else field.name for field in TABLES[name]])


class Tables:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        aliases = {"users": "app_users", "orders": "delivery_orders"}
        table = aliases.get(name, name)
        if table not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, table)
