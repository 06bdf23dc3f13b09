"""Helpers for the tests: table folders, DuckDB views and frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["ticks", "trades", "alerts", "articles", "sentiment_points", "forecasts",
          "market_frames", "topic_records", "feed_fetches", "web_pages", "metric_samples", "host_metrics",
          "tracked_symbols", "channel_connections"]


def data_dir(sf: str = "0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, f"sf{sf}")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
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
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return pd.Timestamp(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    return v


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    return (1, repr(v) if not isinstance(v, (int, float)) else f"{float(v):+.6e}")


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame,
                        rel: float = 1e-9, abs_tol: float = 1e-9, ordered: bool = False):
    """Same columns, same rows (as a multiset unless ``ordered``), floats close."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = _normalize(actual), _normalize(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    cols = list(a.columns)
    ar = [tuple(r) for r in a.itertuples(index=False, name=None)]
    er = [tuple(r) for r in e.itertuples(index=False, name=None)]
    if not ordered:
        sort_cols = [i for i, c in enumerate(cols)
                     if not pd.api.types.is_float_dtype(a[c]) and not pd.api.types.is_float_dtype(e[c])]
        ar.sort(key=lambda r: [_key(r[i]) for i in sort_cols])
        er.sort(key=lambda r: [_key(r[i]) for i in sort_cols])
    for i, (x, y) in enumerate(zip(ar, er)):
        for c, u, v in zip(cols, x, y):
            if _isnull(u) and _isnull(v):
                continue
            if isinstance(u, float) or isinstance(v, float):
                assert not _isnull(u) and not _isnull(v), (i, c, u, v, x, y)
                assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol), (i, c, u, v, x, y)
            else:
                assert _eq(u, v), (i, c, u, v, x, y)


def _isnull(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or v is pd.NA


def _eq(u, v) -> bool:
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and all(_eq(a, b) or (
            isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))
            for a, b in zip(u, v))
    if isinstance(u, pd.Timestamp) or isinstance(v, pd.Timestamp):
        return pd.Timestamp(u) == pd.Timestamp(v)
    return u == v


def check_against_sql(spark_df, con, sql: str, **kw):
    actual = spark_df.toPandas()
    expected = con.execute(sql).df()
    assert_frames_match(actual, expected, **kw)
    return len(actual)
