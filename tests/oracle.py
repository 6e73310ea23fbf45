"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("customers", "formula", "subscriptions", "delivery", "complaints", "credit", "feed_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    """Sums and means of doubles depend on the order of addition, so they are
    compared to nine digits; NaN never equals itself."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def spark_rows(df) -> Counter:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return rows_of(con.sql(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    cols = con.sql(sql).columns
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())}; extra={extra} missing={missing}"
        )
