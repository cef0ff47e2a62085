"""Order-insensitive comparison of result tables from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("disease_rates", "rate_files", "case_reports", "county_population", "diseases")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.floating,)):
        return None if np.isnan(value) else float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    if value is pd.NaT:
        return None
    return value


def _key(value):
    if value is None:
        return (0, 0.0, "")
    if isinstance(value, bool):
        return (1, float(value), "")
    if isinstance(value, (int, float)):
        return (1, float(f"{float(value):.9g}"), "")
    return (2, 0.0, str(value))


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple(_key(v) for v in r))


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-7, atol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            numeric = (int, float)
            if isinstance(va, numeric) and isinstance(ve, numeric) and not isinstance(va, bool):
                va, ve = float(va), float(ve)
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (ra, re_)
                elif math.isinf(va) or math.isinf(ve):
                    assert va == ve, (ra, re_)
                else:
                    assert math.isclose(va, ve, rel_tol=rtol, abs_tol=atol), (ra, re_)
            else:
                assert va == ve, (ra, re_)
