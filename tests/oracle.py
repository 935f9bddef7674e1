"""Comparing Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["price_bars", "bar_file_lines", "source_files", "processing_ledger", "events"]


def run_duckdb(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """Comparable form: floats rounded, NaN as null, arrays as tuples, and
    dates and timestamps as text (a midnight timestamp reads as its date)."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        text = v.strftime("%Y-%m-%d %H:%M:%S")
        return text[:10] if text.endswith(" 00:00:00") else text
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pd.notnull(pdf[columns]), None)
    return [tuple(_norm(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)]


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False) -> None:
    cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in expected.columns], (cols, list(expected.columns))
    expected = expected.copy()
    expected.columns = cols
    got = rows_of(spark_df.toPandas(), cols)
    want = rows_of(expected, cols)
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
