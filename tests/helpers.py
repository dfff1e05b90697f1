"""Comparing Spark results with rows computed another way."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
from pyspark.sql import DataFrame, Row


def norm(v):
    """A plain, comparable Python value: structs and maps as sorted tuples,
    arrays as tuples, times as UTC epoch microseconds, nulls as None."""
    if v is None:
        return None
    if isinstance(v, Row):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6g}")
        return (1, repr(v))

    return tuple(k(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    b = sorted(expected, key=_sort_key)
    for x, y in zip(a, b):
        assert _close(x, y, rel), f"row {x} != expected {y}"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with a view per table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    cols = ", ".join(f'"{c}"' for c in columns)
    return [tuple(norm(v) for v in r) for r in con.sql(f"SELECT {cols} FROM rel").fetchall()]


def assert_matches_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> None:
    assert_same_rows(spark_rows(df), sql_rows(con, sql, df.columns), rel)
