"""Helpers comparing Spark results with DuckDB reference SQL and with hand-made expectations."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

LISTING_TABLES = ("house_train", "house_test", "submission_template", "listing_csv_lines",
                  "listing_csv_redeliveries", "listing_revisions")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LISTING_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        v = v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    recs = [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(recs, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-6):
    got_pd = spark_df.toPandas()
    assert list(got_pd.columns) == list(expected.columns), (list(got_pd.columns),
                                                            list(expected.columns))
    got, exp = rows_of(got_pd), rows_of(expected)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert all(close(x, y, rel, abs_tol) for x, y in zip(g, e)), f"{g} != {e}"


def assert_matches_sql(spark_df, data_dir: str, sql: str, rel=1e-9, abs_tol=1e-6):
    assert_same_rows(spark_df, duckdb_frame(data_dir, sql), rel, abs_tol)
