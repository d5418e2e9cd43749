"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

BRONZE_TABLES = (
    "bronze_category",
    "bronze_stores",
    "bronze_products",
    "bronze_sales",
    "bronze_warranty",
    "landing_lines",
)


def normalize(value):
    """A comparable form of one value: UTC-naive times, rounded floats, text for dates."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in BRONZE_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


def rows_of_duckdb(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    return [tuple(normalize(v) for v in row) for row in rel.fetchall()]


def diff(spark_rows: list[tuple], ref_rows: list[tuple], limit: int = 8) -> str:
    """Empty when both multisets are equal, else a short description of the difference."""
    a, b = Counter(spark_rows), Counter(ref_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark rows={len(spark_rows)} duckdb rows={len(ref_rows)}\n"
        f"only in spark: {only_a}\nonly in duckdb: {only_b}"
    )
