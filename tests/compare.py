"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("locations", "responses", "weather_raw", "weather_curated", "daily_summary", "events")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return round(float(v), digits) + 0.0
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, list | tuple | np.ndarray):
        items = list(v)
        if items and all(isinstance(i, tuple | list) and len(i) == 2 for i in items) and not isinstance(v, np.ndarray):
            return tuple(sorted((a, _norm(b, digits)) for a, b in items))
        return tuple(_norm(i, digits) for i in items)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _as_date(v):
    if v is None:
        return None
    return v[:10] if isinstance(v, str) else v


def rows(df: pd.DataFrame, columns: list[str], digits: int, dates: set[str]) -> Counter:
    out = Counter()
    for rec in df[columns].itertuples(index=False, name=None):
        out[tuple(_as_date(_norm(v, digits)) if c in dates else _norm(v, digits) for c, v in zip(columns, rec))] += 1
    return out


def compare(spark_df, folder: str, sql: str, digits: int = 6) -> tuple[int, int, list]:
    """(spark rows, reference rows, sample of differing rows)."""
    dates = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    got = spark_df.toPandas()
    want = duckdb_result(folder, sql)
    missing = [c for c in want.columns if c not in got.columns]
    if missing:
        raise AssertionError(f"reference columns not in the result: {missing}")
    cols = [c for c in got.columns if c in want.columns]
    got = got[cols]
    want = want[cols]
    a, b = rows(got, cols, digits, dates), rows(want, cols, digits, dates)
    diff = list((a - b).items())[:3] + list((b - a).items())[:3]
    return sum(a.values()), sum(b.values()), diff
