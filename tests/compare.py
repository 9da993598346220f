"""Helpers to compare a Spark result with the same query run by DuckDB."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

from dabba.sources.schemas import ALL_TABLES

SPARK_TO_DUCKDB = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "boolean": "BOOLEAN",
}


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ALL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def canonical(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duck_types(con, sql):
    rel = con.sql(sql)
    return [str(t) for t in rel.types], rel.fetchall()


def spark_types(df):
    out = []
    for _, t in df.dtypes:
        out.append(SPARK_TO_DUCKDB.get(t, t.upper()))
    return out


def assert_same(df, con, sql):
    d_types, d_rows = duck_types(con, sql)
    s_types = spark_types(df)
    assert s_types == d_types, f"types differ: spark {s_types} duckdb {d_types}"
    s_rows = canonical(df.collect())
    d_rows = canonical(d_rows)
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}"
    if s_rows != d_rows:
        diff = [(a, b) for a, b in zip(s_rows, d_rows) if a != b][:5]
        raise AssertionError(f"rows differ, first pairs: {diff}")

