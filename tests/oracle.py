"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "daily_sales",
    "price_policies",
    "product_catalog",
    "recommendation_log",
    "override_requests",
    "actual_reports",
    "feedback_lines",
    "posterior_draws",
    "stock_readings",
]


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def _is_null(x) -> bool:
    if x is None or x is pd.NaT or x is pd.NA:
        return True
    if isinstance(x, (float, np.floating)):
        return math.isnan(x)
    return False


def assert_frames_match(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    key: list[str],
    rel: float = 1e-6,
    abs_tol: float = 1e-9,
) -> None:
    actual = _normalise(actual)
    expected = _normalise(expected)
    assert sorted(actual.columns) == sorted(expected.columns), (
        list(actual.columns),
        list(expected.columns),
    )
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)} expected"
    a = actual.sort_values(key).reset_index(drop=True)
    e = expected[list(actual.columns)].sort_values(key).reset_index(drop=True)
    dup = a.duplicated(subset=key)
    assert not dup.any(), a[dup].head()
    for c in a.columns:
        left, right = a[c], e[c]
        for i, (x, y) in enumerate(zip(left, right)):
            x_null = _is_null(x)
            y_null = _is_null(y)
            if x_null or y_null:
                assert x_null and y_null, (c, i, x, y, a.loc[i, key].tolist())
                continue
            if isinstance(x, (list, np.ndarray)):
                assert list(x) == list(y), (c, i, x, y)
            elif isinstance(x, (float, np.floating)) or isinstance(y, (float, np.floating)):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (
                    c,
                    i,
                    x,
                    y,
                    a.loc[i, key].tolist(),
                )
            else:
                assert x == y or str(x) == str(y), (c, i, x, y, a.loc[i, key].tolist())


def check_against_sql(df, sql: str, tables_dir: str, key: list[str], **tol) -> pd.DataFrame:
    actual = df.toPandas()
    expected = duckdb_frame(sql, tables_dir)
    assert_frames_match(actual, expected, key, **tol)
    return actual
