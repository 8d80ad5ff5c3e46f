"""Compare a Spark DataFrame with the result of a SQL statement run in DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("flight_rows", "flight_lines", "flight_messages", "recent_delays", "documents")


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\nspark:  {g}\nduckdb: {w}"
