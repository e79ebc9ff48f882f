"""Order-free comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb
import pandas as pd

TABLES = (
    "pv_sites", "pv_datasets", "pv_hourly", "fetch_log", "yield_payloads", "yield_cache",
    "plant_strings", "comparison_presets", "reference_overrides", "household_load",
)


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6)) if isinstance(x, float) else (1, str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_rows: list, columns: list[str], expected: pd.DataFrame) -> str | None:
    """None when both sides hold the same rows, else a short description."""
    exp_cols = list(expected.columns)
    if exp_cols != columns:
        return f"columns differ: {columns} vs {exp_cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)), key=_key)
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        if not all(_close(x, y) for x, y in zip(g, w)):
            return f"first differing row: {g} vs {w}"
    return None
