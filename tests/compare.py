"""Helpers that compare a Spark query with its reference SQL run in DuckDB."""

from __future__ import annotations

import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("quote_responses", "series_responses", "constituent_files", "hash_ledger", "pipelines",
          "pipeline_objects", "pipeline_runs", "run_events")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, np.generic):
        v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def compare(spark_rows: list[tuple], ref_rows: list[tuple], tol: float = 1e-9) -> list[str]:
    """Differences between two bags of rows (order ignored); empty when they agree."""
    problems = []
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row count {len(spark_rows)} != {len(ref_rows)}")
    a = sorted(spark_rows, key=_key)
    b = sorted(ref_rows, key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, tol) for p, q in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) > 5:
                break
    return problems
