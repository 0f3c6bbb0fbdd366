"""Reduce raw tables to one row per key.

The raw tables hold exact repeated rows (client retries, double loads) and, for
orders, several versions of one order. These operators give the row sets every
job agrees on:

* current orders: per ``order_id`` the version with the latest ``updated_at``;
* users, reviews, requests: one row per id. Rows sharing an id are exact
  copies, so projecting the wanted columns first and then taking distinct rows
  is exact and lets the scan read only those columns.

Reviews and requests are deduped by one shuffle on the key and stay partitioned
by it, so a later aggregation or window on the key adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str = "order_id",
                   version: str = "updated_at") -> DataFrame:
    """Keep per ``key`` the row with the greatest ``version``.

    Rows tied on (key, version) are identical copies, so which one survives does
    not matter. ``row_number() == 1`` lets Spark insert a partial group limit
    before the shuffle, and column pruning reaches the scan.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def current_orders(orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current version of every order (optionally only some columns)."""
    if columns is not None:
        keep = list(dict.fromkeys(["order_id", "updated_at", *columns]))
        orders = orders.select(*keep)
        out = latest_version(orders)
        return out.select(*columns) if "updated_at" not in columns else out
    return latest_version(orders)


def unique_by_key(df: DataFrame, key: str, columns: Sequence[str] | None = None,
                  colocate: bool = True) -> DataFrame:
    """One row per ``key`` for tables whose same-key rows are exact copies.

    With ``colocate`` the rows are first repartitioned by the key, so a later
    aggregation or window on the key reuses that partitioning. Without it the
    dedupe is a plain ``distinct()``: every shuffle is then Spark's own, which
    AQE may split when the table is joined to a skewed side (it leaves explicit
    repartitions alone).
    """
    cols = list(dict.fromkeys([key, *(columns if columns is not None else df.columns)]))
    projected = df.select(*cols)
    return projected.repartition(key).distinct() if colocate else projected.distinct()


def unique_users(users: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per user. Users are the lookup side of joins with orders, where one
    customer can hold a large share of rows, so the dedupe leaves the join's
    shuffle to Spark and AQE can split that customer's partition."""
    return unique_by_key(users, "user_id", columns, colocate=False)


def unique_reviews(feedback: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return unique_by_key(feedback, "feedback_id", columns)


def unique_requests(requests: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return unique_by_key(requests, "request_id", columns)
