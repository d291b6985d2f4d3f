"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from portolan.schemas import RAW_TABLES


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``root`` registered as a view."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized_rows(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return normalized_rows([tuple(r) for r in df.collect()], digits)


def sql_rows(con, sql: str, digits: int = 6) -> list[tuple]:
    return normalized_rows(con.execute(sql).fetchall(), digits)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"row {a} differs from {e}"
