"""Helpers to compare a Spark result with DuckDB running the SQL statement of the same result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("task_instances", "dag_runs", "task_failures", "dag_config", "run_payloads", "task_payloads",
          "catalog_listing", "catalog_metadata", "job_results", "task_config", "pool_slots")


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def diff_rows(spark_rows, duck_rows, rel=1e-6):
    """Multiset comparison with a relative tolerance on floats; returns a message or ''."""
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    if len(a) != len(b):
        return f"row count {len(a)} (spark) != {len(b)} (duckdb); spark-only e.g. " \
               f"{[r for r in a if r not in b][:3]}; duckdb-only e.g. {[r for r in b if r not in a][:3]}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                if not math.isclose(u, float(v), rel_tol=rel, abs_tol=1e-6):
                    return f"value mismatch {x} vs {y}"
            elif isinstance(v, float) and isinstance(u, int):
                if not math.isclose(float(u), v, rel_tol=rel, abs_tol=1e-6):
                    return f"value mismatch {x} vs {y}"
            elif u != v:
                return f"value mismatch {x} vs {y}"
    return ""
