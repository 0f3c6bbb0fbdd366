"""Evaluation metrics as single aggregations.

Each metric is one pass that aggregates partially on every task; only a handful
of counters cross the shuffle, whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, truth: str, predicted: str) -> DataFrame:
    """One row: n, mean absolute error and R².

    R² = 1 - SSE / SST with SST from the population variance (a numerically
    stable one-pass moment). When all truths are equal, R² is 1 if every
    prediction is exact, else 0. With no rows both are null.
    """
    y, p = F.col(truth), F.col(predicted)
    stats = df.agg(F.count(F.lit(1)).alias("n"),
                   F.avg(F.abs(y - p)).alias("mae"),
                   F.sum((y - p) * (y - p)).alias("sse"),
                   F.var_pop(y).alias("var_y"))
    sst = F.col("var_y") * F.col("n")
    r2 = (F.when(F.col("n") == 0, F.lit(None).cast("double"))
          .when(F.col("var_y") == 0,
                F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("sse") / sst))
    return stats.select(F.col("n").cast("long").alias("n"), "mae", r2.alias("r2"))


def _confusion(df: DataFrame, truth: str, predicted: str) -> DataFrame:
    y, p = F.col(truth), F.col(predicted)
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.count_if((y == 1) & (p == 1)).alias("tp"),
                  F.count_if((y != 1) & (p == 1)).alias("fp"),
                  F.count_if((y == 1) & (p != 1)).alias("fn"),
                  F.count_if((y != 1) & (p != 1)).alias("tn"))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def binary_metrics(df: DataFrame, truth: str, predicted: str) -> DataFrame:
    """One row: n, accuracy, and precision, recall, F1 of class 1 (0 if undefined)."""
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    return _confusion(df, truth, predicted).select(
        n.alias("n"),
        _ratio(tp + tn, n).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def classification_report(df: DataFrame, truth: str, predicted: str) -> DataFrame:
    """Per-class precision, recall, F1, support; then accuracy, macro and weighted avg.

    Rows: '0', '1', 'accuracy', 'macro avg', 'weighted avg'.
    """
    c = _confusion(df, truth, predicted)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    # class 1 counts are (tp, fp, fn); class 0 counts are (tn, fn, fp)
    per = c.select(
        n.alias("n"),
        _ratio(tn, tn + fn).alias("p0"), _ratio(tn, tn + fp).alias("r0"),
        _ratio(2 * tn, 2 * tn + fn + fp).alias("f0"), (tn + fp).alias("s0"),
        _ratio(tp, tp + fp).alias("p1"), _ratio(tp, tp + fn).alias("r1"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"), (tp + fn).alias("s1"),
        _ratio(tp + tn, n).alias("acc"))
    w0 = F.coalesce(F.try_divide(F.col("s0").cast("double"), F.col("n").cast("double")), F.lit(0.0))
    w1 = F.coalesce(F.try_divide(F.col("s1").cast("double"), F.col("n").cast("double")), F.lit(0.0))
    avg = per.select(
        "*",
        ((F.col("p0") + F.col("p1")) / 2).alias("mp"), ((F.col("r0") + F.col("r1")) / 2).alias("mr"),
        ((F.col("f0") + F.col("f1")) / 2).alias("mf"),
        (F.col("p0") * w0 + F.col("p1") * w1).alias("wp"),
        (F.col("r0") * w0 + F.col("r1") * w1).alias("wr"),
        (F.col("f0") * w0 + F.col("f1") * w1).alias("wf"))
    return avg.select(F.expr(
        "stack(5, "
        "'0', p0, r0, f0, s0, "
        "'1', p1, r1, f1, s1, "
        "'accuracy', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), acc, n, "
        "'macro avg', mp, mr, mf, n, "
        "'weighted avg', wp, wr, wf, n"
        ") AS (label, precision, recall, f1, support)"))
