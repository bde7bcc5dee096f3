"""Comparing Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``root``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in sorted(os.listdir(root)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows(records) -> list[tuple]:
    """Records as hashable, normalized tuples."""
    return [tuple(_norm(v) for v in r) for r in records]


def _coarse(value):
    if isinstance(value, float):
        return f"{value:.5g}"
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same(got: list[tuple], want: list[tuple], ordered: bool = False) -> bool:
    """Equal row lists, floats compared with a relative tolerance of 1e-9."""
    if len(got) != len(want):
        return False
    if not ordered:
        got, want = sorted(got, key=lambda r: repr(_coarse(r))), sorted(want, key=lambda r: repr(_coarse(r)))
    return all(_close(a, b) for a, b in zip(got, want))


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> int:
    """Assert that a DataFrame and a SQL query give the same rows; return their count."""
    got = rows(spark_df.collect())
    want = rows(con.execute(sql).fetchall())
    if not same(got, want, ordered):
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} from SQL\n"
            f"only in Spark: {extra}\nonly in SQL: {missing}"
        )
    return len(got)
