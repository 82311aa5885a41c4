"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("stay_events", "stay_event_lines", "run_requests", "tracked_events")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, [tuple(row) for row in result.fetchall()]


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(row) for row in df.collect()]


def assert_same_rows(df: DataFrame, data_dir: str, sql: str) -> None:
    """Same column names and the same multiset of rows."""
    columns, rows = spark_rows(df)
    expected_columns, expected = duckdb_rows(data_dir, sql)
    assert columns == expected_columns
    got = Counter(tuple(normalize(v) for v in row) for row in rows)
    want = Counter(tuple(normalize(v) for v in row) for row in expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:5]}, extra {list(extra)[:5]}"
