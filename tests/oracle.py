"""Run reference SQL in DuckDB over the same Parquet tables and compare
results with a Spark DataFrame as multisets, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables: str, sql: str) -> list[tuple]:
    return duck(tables).execute(sql).fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(left: list[tuple], right: list[tuple], digits: int = 9) -> tuple[bool, str]:
    """Multiset equality after rounding floats to ``digits`` significant digits."""
    a = sorted((tuple(_norm(x, digits) for x in r) for r in left), key=_key)
    b = sorted((tuple(_norm(x, digits) for x in r) for r in right), key=_key)
    if a == b:
        return True, ""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: {x} vs {y}"
    return False, "differ"


def assert_matches_sql(df, tables: str, sql: str, digits: int = 9) -> None:
    ok, why = same_rows(rows_of(df), run_sql(tables, sql), digits)
    assert ok, why
