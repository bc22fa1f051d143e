"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("impression_log", "click_log", "offset_log", "impression_store", "click_store", "title_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(_plain)
    return out


def _plain(v):
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, bytes):
        return v
    return v


def _missing(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def _sort_key(v):
    if _missing(v):
        return (0, "")
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return (1, f"{float(v):+.17e}")
    return (2, repr(v))


def frames_equal(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when equal as multisets of rows, else a short description."""
    a, b = _normalise(spark_df), _normalise(duck_df)
    if list(a.columns) != list(b.columns):
        b = b[[c for c in a.columns if c in b.columns]]
        if list(a.columns) != list(b.columns):
            return f"columns differ: {list(spark_df.columns)} vs {list(duck_df.columns)}"
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    rows_a = sorted((tuple(r) for r in a.itertuples(index=False)), key=lambda r: tuple(_sort_key(x) for x in r))
    rows_b = sorted((tuple(r) for r in b.itertuples(index=False)), key=lambda r: tuple(_sort_key(x) for x in r))
    for ra, rb in zip(rows_a, rows_b):
        for x, y in zip(ra, rb):
            if not _same(x, y, rel):
                return f"first differing rows:\n spark  {ra}\n duckdb {rb}"
    return None


def _same(x, y, rel) -> bool:
    nx, ny = _missing(x), _missing(y)
    if nx or ny:
        return nx and ny
    if isinstance(x, float) or isinstance(y, float):
        try:
            return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12) or float(x) == float(y)
        except (TypeError, ValueError):
            return False
    if hasattr(x, "date") and hasattr(y, "date") and not isinstance(x, type(y)):
        return pd.Timestamp(x) == pd.Timestamp(y)
    try:
        return bool(x == y)
    except Exception:
        return False
