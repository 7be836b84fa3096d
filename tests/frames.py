"""Comparing a Spark result with an expected table."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["links", "vertex_info", "rank_snapshots", "edge_text", "label_text", "pages", "recrawl_links"]


def duck_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        return str(v)[:10]
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns, and equal rows as multisets; doubles within a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    float_cols = {c for c in cols if pd.api.types.is_float_dtype(actual[c]) or pd.api.types.is_float_dtype(expected[c])}
    key_cols = [c for c in cols if c not in float_cols]
    a = rows_of(actual, cols)
    b = rows_of(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"

    def sort_key(r):
        return tuple((x is None, str(x)) for x, c in zip(r, cols) if c in key_cols) + tuple(
            (x is None, x if x is not None else 0.0) for x, c in zip(r, cols) if c in float_cols
        )

    a.sort(key=sort_key)
    b.sort(key=sort_key)
    for ra, rb in zip(a, b):
        for x, y, c in zip(ra, rb, cols):
            if c in float_cols and x is not None and y is not None:
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
