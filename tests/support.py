"""Helpers for comparing DataFrames with DuckDB reference results and with plain Python."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd


def duckdb_on(tables_dir: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con


def _norm_value(x):
    if x is None or x is pd.NA or x is pd.NaT:
        return None
    if isinstance(x, float):
        return None if math.isnan(x) else round(x, 6)
    if isinstance(x, pd.Timestamp):
        if x.tzinfo is not None:
            x = x.tz_convert("UTC").tz_localize(None)
        return x.date() if x == x.normalize() else x.to_pydatetime()
    if isinstance(x, datetime.datetime):
        return x.replace(tzinfo=None)
    if hasattr(x, "item"):
        return _norm_value(x.item())
    return x


def normalized_rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame):
    assert list(got.columns) == list(expected.columns)
    a, b = normalized_rows(got), normalized_rows(expected)
    if a != b:
        only_got = [r for r in a if r not in b][:5]
        only_exp = [r for r in b if r not in a][:5]
        raise AssertionError(f"rows differ ({len(a)} vs {len(b)}): only ours {only_got}, only expected {only_exp}")
