"""File stream sources and exactly-once sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courierlens.sources.schemas import TABLES


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``data_dir`` under its declared schema.

    The table may be one Parquet file or a folder of them; a glob naming exactly
    ``<name>.parquet`` with the folder as base path covers both, and files added
    later under that name are picked up by the next trigger.
    """
    reader = (spark.readStream.schema(TABLES[name])
              .option("basePath", data_dir.rstrip("/")))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
