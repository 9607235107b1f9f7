"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("raw_customers", "customer_feed", "raw_orders", "raw_order_items", "exchange_rates", "events")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _canon(v):
    """One comparable Python value per cell: naive UTC datetimes, plain numbers, None."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _canon(v.item())
    return v


def _rows(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(_canon(x) for x in rec) for rec in frame.astype(object).itertuples(index=False, name=None)]


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            key.append((1, f"{float(v):+.9e}"))
        else:
            key.append((1, str(v)))
    return key


def _same(x, y, rel: float, abs_tol: float) -> bool:
    if isinstance(x, bool) or isinstance(y, bool):
        return x == y
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
    return x == y


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Compare a Spark DataFrame with a pandas frame as multisets of rows.

    pandas turns NULL numbers into NaN, so NULL and NaN are not told apart here; the
    unit tests pin that difference down.
    """
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = sorted(_rows(got), key=_sort_key)
    b = sorted(_rows(expected), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_same(x, y, rel, abs_tol) for x, y in zip(ra, rb)), (ra, rb)
