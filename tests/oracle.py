"""Comparing a Spark result with an independent DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

PLANS_DIR = Path(__file__).resolve().parent.parent / "nestloom" / "plans"


def oracle_sql(name: str) -> str | None:
    """The DuckDB statement stored beside the query's code, if there is one."""
    path = PLANS_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def oracle_names() -> list[str]:
    return sorted(p.stem for p in PLANS_DIR.glob("*.sql"))


def normalize(value):
    """Plain Python values that compare equal across Spark and DuckDB."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return [normalize(v) for v in value]
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value
    return value


def _sort_key(row):
    return repr(row)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    columns = list(rel.columns)
    rows = [tuple(normalize(v) for v in r) for r in rel.fetchall()]
    return columns, sorted(rows, key=_sort_key)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = [tuple(normalize(v) for v in r) for r in df.collect()]
    return list(df.columns), sorted(rows, key=_sort_key)


def assert_matches_oracle(df: DataFrame, sql: str, data_dir: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert a == b, f"first difference:\nspark:  {a}\nduckdb: {b}"
