"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import decimal
from pathlib import Path

import duckdb


def norm(value):
    """Comparable form of a cell: decimals and floats rounded, sequences as tuples."""
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows(result) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in result]


def same_rows(got, expected) -> bool:
    return sorted(map(repr, rows(got))) == sorted(map(repr, rows(expected)))


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over views named after the Parquet tables in ``folder``."""
    con = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
