"""Helpers the tests use to compare a Spark result with a SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["raw_requests", "extract_files", "neighborhoods", "status_labels", "label_renames",
          "category_rules", "agency_fallback", "published_targets"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def diff_frames(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, columns: list[str],
                rel_tol: float = 1e-9) -> list[str]:
    """Differences between two results as multisets of rows (empty when equal)."""
    a = sorted(rows_of(spark_pdf, columns), key=_key)
    b = sorted(rows_of(sql_pdf, columns), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    for ra, rb in zip(a, b):
        for col, x, y in zip(columns, ra, rb):
            if x is None and y is None:
                continue
            if isinstance(x, float) and isinstance(y, (float, int)):
                if not math.isclose(x, float(y), rel_tol=rel_tol, abs_tol=1e-9):
                    problems.append(f"{col}: {x!r} != {y!r} in row {ra[:3]}")
            elif x != y:
                problems.append(f"{col}: {x!r} != {y!r} in row {ra[:3]}")
        if len(problems) > 20:
            break
    return problems
