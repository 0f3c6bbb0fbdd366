"""Standardization, one-hot encoding and input validation.

Standardizing constants come from one aggregation (mean and population standard
deviation per column); only those few numbers reach the driver. Applying them is
a projection, so it can also be saved inside a model as SQL with the constants
written in.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens.functions.expressions import (TRAFFIC_LEVELS, finite_at_least,
                                               first_failed_check, traffic_indicator,
                                               traffic_level, within)


def sql_number(x: float) -> str:
    """A double as SQL text that parses back to exactly the same value."""
    return f"({float(x)!r}D)"


@dataclass(frozen=True)
class Scaling:
    """Per-column mean and population standard deviation."""
    columns: tuple[str, ...]
    means: tuple[float, ...]
    sds: tuple[float, ...]

    def scale_of(self, i: int) -> float:
        """Divisor for column ``i``: the sd, or 1 when the column is constant."""
        sd = self.sds[i]
        return sd if sd and sd > 0 else 1.0

    def z_columns(self, suffix: str = "_z") -> list[Column]:
        return [((F.col(c) - F.lit(self.means[i])) / F.lit(self.scale_of(i))).alias(c + suffix)
                for i, c in enumerate(self.columns)]

    def z_sql(self, source: str | None = None, i: int = 0) -> str:
        """SQL text of the z value of column ``i`` with the constants written in."""
        src = source or f"`{self.columns[i]}`"
        return f"(({src} - {sql_number(self.means[i])}) / {sql_number(self.scale_of(i))})"

    def as_rows(self) -> list[tuple[str, float, float]]:
        return list(zip(self.columns, self.means, self.sds))


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> Scaling:
    """Mean and population sd of each column in one pass (nulls skipped)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    means = tuple(float(row[f"m_{c}"] or 0.0) for c in columns)
    sds = tuple(float(row[f"s_{c}"] or 0.0) for c in columns)
    return Scaling(tuple(columns), means, sds)


def standardize(df: DataFrame, columns: Sequence[str], keep: Sequence[str],
                scaling: Scaling | None = None, suffix: str = "_z") -> DataFrame:
    """Keep ``keep`` columns and add ``<column>_z`` for each of ``columns``."""
    scaling = scaling or fit_scaling(df, columns)
    return df.select(*keep, *scaling.z_columns(suffix))


def traffic_one_hot(df: DataFrame, column: str = "traffic_level",
                    keep: Sequence[str] = ("order_id",)) -> DataFrame:
    """traffic_high, traffic_low, traffic_moderate indicators; unknown gives zeros."""
    return df.select(*keep, *[traffic_indicator(level, column).alias(f"traffic_{level}")
                              for level in TRAFFIC_LEVELS])


# ------------------------------------------------------------ input checks
# Allowed inputs of the scoring forms, checked in this order.

def eta_input_checks(distance="distance_km", traffic="traffic_level",
                     speed="avg_speed_kmph", loyalty="loyalty_score",
                     value="order_value") -> list[tuple[str, Column]]:
    return [
        ("distance_km", finite_at_least(distance, 0.0)),
        ("traffic_level", F.coalesce(traffic_level(traffic) != F.lit("unknown"), F.lit(False))),
        ("avg_speed_kmph", finite_at_least(speed, 5.0)),
        ("loyalty_score", within(loyalty, 1, 100)),
        ("order_value", finite_at_least(value, 0.0)),
    ]


def high_value_input_checks() -> list[tuple[str, Column]]:
    return [
        ("age", within("age", 18, 100)),
        ("loyalty_score", within("loyalty_score", 1, 100)),
        ("order_count", finite_at_least("order_count", 0.0)),
        ("avg_order_value", finite_at_least("avg_order_value", 0.0)),
        ("avg_delivery_time", finite_at_least("avg_delivery_time", 1.0)),
    ]


def rider_input_checks() -> list[tuple[str, Column]]:
    return [
        ("avg_speed_kmph", finite_at_least("avg_speed_kmph", 5.0)),
        ("experience_months", finite_at_least("experience_months", 0.0)),
        ("rider_order_count", finite_at_least("rider_order_count", 0.0)),
        ("rider_avg_delivery", finite_at_least("rider_avg_delivery", 1.0)),
    ]


def validate(df: DataFrame, key: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """(key, is_valid, invalid_reason) naming the first failed check."""
    reason = first_failed_check(checks)
    return (df.select(key, reason.alias("invalid_reason"))
            .select(key, F.col("invalid_reason").isNull().alias("is_valid"), "invalid_reason"))
