"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = (
    "users", "visits", "tasks", "questions", "library_objects", "products", "products_questions",
    "images", "recognitions", "inferences", "automatic_responses", "responses", "stores", "routes",
    "planograms",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, root: str, sql: str) -> int:
    """The Spark result and the SQL result hold the same bag of rows, with the same column names."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, f"columns differ: spark {s_cols} vs sql {d_cols}"
    s_sorted = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_sort_key)
    d_sorted = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_sort_key)
    if len(s_sorted) != len(d_sorted) or not all(_close(x, y) for x, y in zip(s_sorted, d_sorted)):
        s_bag, d_bag = Counter(s_sorted), Counter(d_sorted)
        only_s = list((s_bag - d_bag).items())[:5]
        only_d = list((d_bag - s_bag).items())[:5]
        raise AssertionError(
            f"rows differ ({len(s_rows)} spark vs {len(d_rows)} sql); only in spark: {only_s}; only in sql: {only_d}"
        )
    return len(s_rows)


def _sort_key(row):
    """Exact columns first, then floats rounded coarsely, with NULLs ordered apart from values."""
    exact = tuple((v is None, "" if v is None else str(v)) for v in row if not isinstance(v, float))
    approx = tuple(round(v, 3) for v in row if isinstance(v, float))
    return exact, approx


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True
