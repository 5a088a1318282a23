"""Comparison of result tables with tolerance for doubles and arrays of doubles."""

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["datasets", "observations", "csv_lines", "libsvm_lines", "measurements", "models"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ma.MaskedArray):
        return [None if m else _norm(x) for x, m in zip(v.data.tolist(), np.ma.getmaskarray(v).tolist())]
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    return v


def _close(a, b, rtol, atol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= atol + rtol * abs(float(b))
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rtol=1e-9, atol=1e-9):
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got.sort_values(keys).reset_index(drop=True)
    w = want[list(got.columns)].sort_values(keys).reset_index(drop=True)
    bad = []
    for c in got.columns:
        for i, (a, b) in enumerate(zip(g[c], w[c])):
            if not _close(_norm(a), _norm(b), rtol, atol):
                bad.append((c, i, a, b))
                if len(bad) > 5:
                    break
    assert not bad, bad[:5]
