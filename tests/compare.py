"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = [
    "bucket_notices", "txn_lines", "tick_lines", "card_lines", "issuer_flags", "card_type_flags",
    "pan_viewers", "events", "orders",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the folder's tables as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    """Timestamps as naive UTC microseconds, dates as timestamps, arrays as tuples."""
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
            continue
        if s.dtype != object:
            continue
        sample = s.dropna()
        if not len(sample):
            continue
        first = sample.iloc[0]
        if isinstance(first, str):
            continue
        if getattr(first, "tzinfo", None) is not None:
            out[c] = pd.to_datetime(s, utc=True).dt.tz_localize(None)
        elif hasattr(first, "year"):
            out[c] = pd.to_datetime(s)
        elif hasattr(first, "__len__"):
            out[c] = s.map(lambda v: None if v is None else tuple(list(v)))
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    return (1, str(v))


def _same(a, b, tol: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return str(a) == str(b)


def differences(spark_df: DataFrame, sql: str, folder: str, tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Rows that differ between the Spark result and the reference SQL."""
    left = _normalize(spark_df.toPandas())
    right = _normalize(duck(folder).execute(sql).df())
    problems = []
    if list(left.columns) != list(right.columns):
        right = right[[c for c in left.columns if c in right.columns]]
        if list(left.columns) != list(right.columns):
            return [f"columns differ: {list(left.columns)} vs {list(right.columns)}"]
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs reference {len(right)}")
    cols = list(left.columns)
    lrows = sorted((tuple(r) for r in left.itertuples(index=False)), key=lambda r: [_key(v) for v in r])
    rrows = sorted((tuple(r) for r in right.itertuples(index=False)), key=lambda r: [_key(v) for v in r])
    for lr, rr in zip(lrows, rrows):
        bad = [c for c, a, b in zip(cols, lr, rr) if not _same(a, b, tol)]
        if bad:
            problems.append(f"spark {dict(zip(cols, lr))} vs reference {dict(zip(cols, rr))}")
            if len(problems) >= limit:
                break
    return problems
