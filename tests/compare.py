"""Comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb

from courierlens.sources.schemas import TABLES


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _sort_key(row: dict, keys: list[str]):
    return tuple((row[k] is None, row[k] if row[k] is not None else 0) for k in keys)


def assert_same_rows(spark_df, data_dir: str, sql: str, keys: list[str]) -> None:
    cols, rows = duckdb_rows(data_dir, sql)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    got = [r.asDict() for r in spark_df.collect()]
    want = [dict(zip(cols, r)) for r in rows]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=lambda r: _sort_key(r, keys))
    want.sort(key=lambda r: _sort_key(r, keys))
    for g, w in zip(got, want):
        for c in cols:
            assert same_value(g[c], w[c]), (c, g, w)
