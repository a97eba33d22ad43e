"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("series_observations", "api_responses", "series_catalog", "entities", "subscriptions", "monitor_settings")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    return v


def rows(df: pd.DataFrame, columns, digits: int = 6):
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        vals = []
        for v in rec:
            if v is pd.NaT or v is pd.NA:
                v = None
            elif isinstance(v, float) and math.isnan(v):
                v = None
            elif isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            elif isinstance(v, np.ndarray):
                v = tuple(v.tolist())
            elif isinstance(v, np.generic):
                v = v.item()
            elif isinstance(v, list):
                v = tuple(v)
            vals.append(v)
        out.append(tuple(vals))

    def key(t):
        return tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in t)

    return sorted(out, key=key)


def _close(x, y, rel):
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    return x == y


def _dates_as_dates(df: pd.DataFrame, columns) -> pd.DataFrame:
    df = df.copy()
    for c in columns:
        df[c] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in df[c]]
    return df


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 6):
    columns = spark_df.columns
    got = spark_df.toPandas()
    date_cols = [f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"]
    got = _dates_as_dates(got, date_cols)
    expected = _dates_as_dates(expected, date_cols)
    a = rows(got, columns, digits)
    b = rows(expected, columns, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs expected {len(b)}"
    rel = 10.0 ** -digits
    diffs = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
