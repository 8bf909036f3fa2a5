"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in sorted(os.listdir(root)):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, file)}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        return _norm(v.item())
    if hasattr(v, "tolist") and not isinstance(v, str):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df, columns=None):
    pdf = df.toPandas()
    return rows_of(pdf, columns or list(pdf.columns))


def duck_rows(root: str, sql: str, columns=None):
    pdf = duck(root).execute(sql).df()
    return rows_of(pdf, columns or list(pdf.columns))


def assert_same(df, root: str, sql: str, rel_tol: float = 1e-9):
    columns = df.columns
    got = spark_rows(df, columns)
    want = duck_rows(root, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b, name in zip(g, w, columns):
            numbers = (int, float)
            if (isinstance(a, numbers) and isinstance(b, numbers)
                    and not isinstance(a, bool) and not isinstance(b, bool)):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (name, g, w)
            else:
                assert a == b, (name, g, w)
