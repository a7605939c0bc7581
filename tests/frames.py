"""Order-insensitive frame comparison with a float tolerance."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["indicator_data", "indicator_meta", "dataset_meta", "cohort", "survey_questions", "survey_responses", "run_log"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None or v is np.ma.masked or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.ma.MaskedArray):
        v = v.tolist()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.floating):
        return None if np.isnan(v) else float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (3, str(v))


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(got: pd.DataFrame, exp: pd.DataFrame, tol: float = 1e-6) -> None:
    assert list(got.columns) == list(exp.columns)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    rows_g = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=lambda r: tuple(_key(x) for x in r))
    rows_e = sorted((tuple(_norm(v) for v in r) for r in exp.itertuples(index=False)), key=lambda r: tuple(_key(x) for x in r))
    for a, b in zip(rows_g, rows_e):
        assert _close(a, b, tol), f"{a} != {b}"
