"""Order-insensitive comparison of a Spark result with DuckDB's."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("polling", "connectivity", "dispatch_orders", "chat_messages", "order_cities")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _cell(v, digits: int):
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x, digits) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, digits: int = 6) -> Counter:
    out = Counter()
    for rec in df.itertuples(index=False, name=None):
        out[tuple(_cell(None if (not isinstance(x, (list, tuple, np.ndarray)) and pd.isna(x)) else x, digits)
                  for x in rec)] += 1
    return out


def assert_same(got: pd.DataFrame, want: pd.DataFrame, digits: int = 6) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got, digits), rows(want, digits)
    if g != w:
        missing = list((w - g).elements())[:3]
        extra = list((g - w).elements())[:3]
        raise AssertionError(
            f"{sum(g.values())} rows vs {sum(w.values())} expected; "
            f"missing e.g. {missing}; unexpected e.g. {extra}"
        )
