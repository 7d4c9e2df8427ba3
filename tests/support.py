"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["provider_labels", "beneficiaries", "inpatient_claims", "outpatient_claims",
          "vehicle_claims", "vehicle_scores", "provider_scores"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.astype(object).itertuples(index=False)]


def _sort_key(row):
    return tuple((v is None, "" if v is None else str(v) if not isinstance(v, (int, float))
                  else v) for v in row)


def assert_rows_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                      abs_tol: float = 1e-9, check_columns: bool = True) -> None:
    if check_columns:
        assert list(actual.columns) == list(expected.columns), (
            f"columns differ:\n{list(actual.columns)}\n{list(expected.columns)}")
    a = sorted(_rows(actual), key=_sort_key)
    e = sorted(_rows(expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        for col, va, ve in zip(actual.columns, ra, re_):
            numeric = (isinstance(va, (int, float)) and isinstance(ve, (int, float))
                       and not isinstance(va, bool) and not isinstance(ve, bool))
            if numeric or isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None or va is ve, (col, ra, re_)
                if va is None:
                    continue
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), \
                    (col, va, ve, ra)
            else:
                assert va == ve, (col, va, ve, ra, re_)


def assert_matches_sql(spark_df, data_dir: str, sql: str, **kw) -> None:
    expected = duck(data_dir).sql(sql).df()
    actual = spark_df.toPandas()
    assert_rows_match(actual, expected, **kw)
