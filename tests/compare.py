"""Comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "athlete_bio",
    "athlete_event_results",
    "event_messages",
    "bio_changes",
    "landing_lines",
    "result_changes",
    "result_files",
    "country_codes",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 6) + 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def spark_rows(df: DataFrame, drop: tuple[str, ...] = ("timestamp",)) -> Counter:
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*[f"`{c}`" for c in cols]).collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, drop: tuple[str, ...] = ("timestamp",)) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    keep = [i for i, n in enumerate(names) if n not in drop]
    return Counter(tuple(_norm(r[i]) for i in keep) for r in rel.fetchall())


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, drop: tuple[str, ...] = ("timestamp",)) -> int:
    """Assert equal multisets of rows; returns the row count."""
    got = spark_rows(df, drop)
    want = duck_rows(con, sql, drop)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())}, duckdb {sum(want.values())}; "
            f"only in spark {extra}; only in duckdb {missing}"
        )
    return sum(got.values())
