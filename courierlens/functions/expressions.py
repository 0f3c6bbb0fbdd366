"""Column expressions shared by the jobs.

Everything here is a plain ``Column`` so it stays inside whole-stage codegen;
there are no Python UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The traffic levels a model knows, in alphabetical order (one-hot slot order).
TRAFFIC_LEVELS = ("high", "low", "moderate")
UNKNOWN_TRAFFIC = "unknown"
WHITE_SPACE = " \t\n\x0b\x0c\r\xa0"

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """The text without white space of any kind at either end."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def traffic_level(c: str | Column = "traffic_level") -> Column:
    """Trimmed, lower-cased traffic level; anything not known becomes 'unknown'."""
    norm = F.lower(trimmed(c))
    return F.when(norm.isin(*TRAFFIC_LEVELS), norm).otherwise(F.lit(UNKNOWN_TRAFFIC))


def traffic_indicator(level: str, c: str | Column = "traffic_level") -> Column:
    """1.0 when the normalized traffic level equals ``level``, else 0.0."""
    return F.when(F.lower(trimmed(c)) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))


def is_positive_rating(c: str | Column = "rating") -> Column:
    """True when the star rating is at least 4; null and NaN are not positive."""
    r = col(c)
    return F.coalesce((r >= 4) & ~F.isnan(r), F.lit(False))


def sentiment_label(c: str | Column = "rating") -> Column:
    """0/1 sentiment label from a star rating (null and NaN give 0)."""
    return is_positive_rating(c).cast("long")


def sentiment_name(c: str | Column, capitalized: bool = True) -> Column:
    pos, neg = ("Positive", "Negative") if capitalized else ("positive", "negative")
    return F.when(col(c) == 1, F.lit(pos)).otherwise(F.lit(neg))


def finite_at_least(c: str | Column, low: float) -> Column:
    """Null-safe: the value is present, not NaN and >= ``low``."""
    x = col(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (x >= low), F.lit(False))


def within(c: str | Column, low: float, high: float) -> Column:
    """Null-safe inclusive range check that also rejects NaN."""
    x = col(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x.cast("double")) & x.between(low, high),
                      F.lit(False))


def first_failed_check(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check whose condition is not true, or null if all pass.

    ``checks`` is an ordered list of (name, condition); conditions must already
    be null-safe booleans.
    """
    expr = None
    for name, ok in checks:
        expr = (F.when(~ok, F.lit(name)) if expr is None
                else expr.when(~ok, F.lit(name)))
    return expr.otherwise(F.lit(None).cast("string"))


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def fixed_places(c: str | Column, places: int) -> Column:
    """Round to ``places`` decimals, half to even on the exact binary value,
    without digit grouping; null becomes 'nan' as Python prints it."""
    x = col(c)
    shown = F.regexp_replace(F.format_number(x, places), ",", "")
    return (F.when(x.isNull() | F.isnan(x), F.lit("nan"))
            .otherwise(shown))


def rupees(c: str | Column) -> Column:
    """Rupee sign, then the amount truncated toward zero with thousands commas."""
    x = col(c)
    whole = F.format_number(x.cast("long"), 0)
    return F.when(x.isNull() | F.isnan(x), F.lit("nan")).otherwise(F.concat(F.lit("₹"), whole))
