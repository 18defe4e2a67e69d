"""Comparing a Spark result with a reference SQL result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["analog_pairs", "fill_rules", "flag_terms", "tuning_space"]


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _when(v: dt.datetime) -> str:
    v = v.replace(tzinfo=None)
    if v.time() == dt.time(0):
        return v.date().isoformat()
    return v.isoformat(sep=" ")


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return _when(v.to_pydatetime())
    if isinstance(v, dt.datetime):
        return _when(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-7):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    return str(a) == str(b)


def compare_frames(spark_df: pd.DataFrame, ref_df: pd.DataFrame, columns: list[str] | None = None) -> list[str]:
    """Differences between two results as unordered multisets of rows (empty when equal)."""
    columns = columns or list(spark_df.columns)
    missing = [c for c in columns if c not in ref_df.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    problems = []
    if len(spark_df) != len(ref_df):
        problems.append(f"row count {len(spark_df)} != reference {len(ref_df)}")
    a = sorted(_rows(spark_df, columns), key=_key)
    b = sorted(_rows(ref_df, columns), key=_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"row {i}: {ra} != {rb}")
            if len(problems) > 5:
                break
    return problems
