"""Comparison of a Spark result with DuckDB DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

from clickmart.sources.tables import SHOP_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    """Nested values (lists, structs, maps) as plain tuples for comparison."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple((k, _canon(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        items = v.tolist() if hasattr(v, "tolist") else v
        if not isinstance(items, (list, tuple)):
            return items
        return tuple(_canon(x) for x in items)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object and any(isinstance(v, (list, tuple, dict)) or hasattr(v, "tolist") or hasattr(v, "asDict")
                                     for v in s.dropna().head(50)):
            out[c] = s.map(_canon)
            continue
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
    return out


def _cell_equal(a, b) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    try:
        a_null = a_null or bool(pd.isna(a))
    except (TypeError, ValueError):
        pass
    try:
        b_null = b_null or bool(pd.isna(b))
    except (TypeError, ValueError):
        pass
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (datetime.date, pd.Timestamp)) or isinstance(b, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _key(v):
    if v is None:
        return (0, "")
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        return (1, f"{round(v, 6):.6f}")
    if isinstance(v, (datetime.date, pd.Timestamp)):
        return (1, str(pd.Timestamp(v)))
    return (1, str(v))


def assert_same_rows(spark_df, sql: str, root: str, ignore=(), ordered: bool = False):
    """Spark rows equal the SQL rows as multisets (or in order when ``ordered``)."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(duck(root).execute(sql).df())
    cols = [c for c in got.columns if c not in ignore]
    assert list(want.columns[[c not in ignore for c in want.columns]]) == cols, (list(want.columns), cols)
    got_rows = [tuple(r) for r in got[cols].itertuples(index=False)]
    want_rows = [tuple(r) for r in want[cols].itertuples(index=False)]
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    if not ordered:
        got_rows.sort(key=lambda r: tuple(_key(v) for v in r))
        want_rows.sort(key=lambda r: tuple(_key(v) for v in r))
    for g, w in zip(got_rows, want_rows):
        for c, a, b in zip(cols, g, w):
            assert _cell_equal(a, b), (c, a, b, g, w)
