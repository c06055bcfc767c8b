"""Comparison of a Spark result with DuckDB running reference SQL on the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLE_NAMES = [
    "movie_catalog",
    "rating_events",
    "lookup_cache",
    "lookup_responses",
    "movie_store",
    "rating_store",
    "genre_store",
    "movie_genre_store",
    "movie_deletions",
    "deletion_log",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6) if abs(value) < 1e12 else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is not None, str(type(v)), v if not isinstance(v, tuple) else str(v)) for v in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same(actual: list[tuple], expected: list[tuple], ordered: bool = False, tol: float = 1e-6):
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), f"row {i}: {a} vs {e}"
            else:
                assert x == y, f"row {i}: {a} vs {e}"
