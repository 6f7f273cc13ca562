"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "riders", "routes", "activities", "trip_docs", "margin_cells", "holdings", "census",
    "temperatures", "listings", "movements",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, x) if isinstance(x, str) else (2, x) for x in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return False
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_match(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-9, ordered=False):
    """Multiset (or ordered) equality of rows with float tolerance; returns (ok, message)."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_round_key), sorted(b, key=_round_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, rb)):
            return False, f"first difference: spark {ra} vs duckdb {rb}"
    return True, ""


def _round_key(row):
    return _key(tuple(round(x, 6) if isinstance(x, float) else x for x in row))


def assert_matches(df, sql, data_dir, rel=1e-9, abs_tol=1e-9, ordered=False):
    con = duck(data_dir)
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in df.collect()]
    ok, msg = rows_match(got, expected, rel, abs_tol, ordered)
    assert ok, msg
