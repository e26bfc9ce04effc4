"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

LANDED_TABLES = ("raw_trades", "raw_news", "raw_headlines", "trade_messages")


def duckdb_result(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, (int, float, bool, str, bytes)):
        return value
    if hasattr(value, "asDict"):
        return value.asDict(recursive=True)
    if hasattr(value, "item") and not isinstance(value, (bytes, str)):
        try:
            return value.item()
        except (ValueError, AttributeError):
            return value
    if isinstance(value, bytearray):
        return bytes(value)
    return value


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_normalise(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, sql: str, base_dir: str) -> None:
    """Spark result and DuckDB result hold the same multiset of rows."""
    columns = spark_df.columns
    want = duckdb_result(sql, base_dir)
    assert list(want.columns) == list(columns), f"columns differ: {list(want.columns)} vs {columns}"
    _assert_same(spark_df.toPandas(), want, columns)


def assert_equal_rows(first, second) -> None:
    """Two Spark results hold the same rows, up to rounding of sums of doubles."""
    assert first.columns == second.columns
    _assert_same(first.toPandas(), second.toPandas(), first.columns)


def _assert_same(got: pd.DataFrame, want: pd.DataFrame, columns) -> None:
    got_rows = sorted(rows_of(got, columns), key=_sort_key)
    want_rows = sorted(rows_of(want, columns), key=_sort_key)
    assert len(got_rows) == len(want_rows), f"row counts differ: {len(got_rows)} vs {len(want_rows)}"
    for g, w in zip(got_rows, want_rows):
        assert all(_close(x, y) for x, y in zip(g, w)), f"rows differ:\n got  {g}\n want {w}"
