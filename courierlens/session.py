"""Spark session defaults and the shared folders a job writes to.

Jobs never pick a machine-local folder on their own: every model, table and
stream checkpoint goes under the folder named by ``spark.checkpoint.dir``,
which a cluster points at shared storage. Each input data folder gets its own
workspace below it, so models trained on one data set are never applied to
another by accident.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

# Settings every job relies on. AQE turns sort-merge joins into broadcast joins
# only when the runtime size of a side is under the threshold, splits skewed
# partitions (one customer can hold a tenth of all orders) and coalesces small
# shuffle partitions.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "courierlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach")
    return path.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, in any store that Spark writes."""
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    new.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(new).close()


def workspace(spark: SparkSession, data_dir: str) -> str:
    """Folder for the models, tables and stream state derived from ``data_dir``."""
    absolute = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    digest = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:10]
    label = re.sub(r"[^A-Za-z0-9.]+", "_", absolute.rstrip("/").split("/")[-1])[-40:]
    return f"{shared_dir(spark)}/courierlens/{label}-{digest}"


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{workspace(spark, data_dir)}/models/{name}"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{workspace(spark, data_dir)}/tables/{name}"


def stream_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{workspace(spark, data_dir)}/streams/{name}"

