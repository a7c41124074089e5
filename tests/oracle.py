"""Order-insensitive comparison of a Spark result with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "raw_trips", "redelivered_trips", "aggregated_zones", "zone_shapes",
    "lake_objects", "stage_runs", "resent_trips", "trip_changes",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, float_digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if float_digits is not None:
            return round(v, float_digits)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalise(rows, float_digits=None) -> Counter:
    return Counter(tuple(_norm(v, float_digits) for v in row) for row in rows)


def assert_matches_sql(df, tables_dir: str, sql: str, float_digits=None) -> None:
    """``df`` has the SQL's column names and exactly its multiset of rows."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    got, want = normalise(actual, float_digits), normalise(expected, float_digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )
