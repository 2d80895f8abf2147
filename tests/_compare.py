"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb


def duck_connection(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in sorted(os.listdir(sf_dir)):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, name)}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def duck_rows(sf_dir: str, sql: str, columns: list[str]):
    con = duck_connection(sf_dir)
    cols = ", ".join(f'"{c}"' for c in columns)
    return con.execute(f"SELECT {cols} FROM ({sql}) q").fetchall()


def assert_matches_sql(df, sf_dir: str, sql: str, places: int = 6, rel: float = 1e-9):
    """Same multiset of rows (doubles compared at ``places`` decimals, with a relative fallback)."""
    columns = df.columns
    got = [tuple(r) for r in df.collect()]
    want = duck_rows(sf_dir, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = normalise(got, places), normalise(want, places)
    if g == w:
        return
    # Fall back to a sorted, tolerance-aware comparison for large magnitudes.
    key = lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 3)) for x in r)
    gs, ws = sorted(got, key=key), sorted(want, key=key)
    for a, b in zip(gs, ws):
        for x, y, name in zip(a, b, columns):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                if math.isnan(x) and math.isnan(float(y)):
                    continue
                assert math.isclose(x, float(y), rel_tol=max(rel, 1e-6), abs_tol=10 ** -places), (name, a, b)
            else:
                assert x == y, (name, a, b)
