"""Helpers of the tests: the data folder, DuckDB views over it, and rows that compare equal across engines."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np

TABLES = ["sheet", "baseline", "manual_codes", "comments", "crosswalk", "hits", "ratings", "terms", "exemptions"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` registered as a view."""
    if data_dir not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
        _CONNECTIONS[data_dir] = con
    return _CONNECTIONS[data_dir]


def norm(v):
    """A value in a form that compares equal across Spark and DuckDB results."""
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        return None if math.isnan(v) else round(float(v), 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]
