"""Compares a Spark result with an SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("sites", "tumor_samples", "screening_scores", "export_files", "export_lines",
          "label_confirmations",
          "documents", "labels")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        v = pd.Timestamp(v)
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).where(pd.notna(pdf), None).itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_frame(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True).values() for r in df.collect()], columns=df.columns)


def assert_same(spark_df, sql: str, root: str, tol: float = 1e-6) -> None:
    expected = duckdb_frame(sql, root)
    got = spark_frame(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= tol, (x, y)
            else:
                assert u == v, (x, y)
