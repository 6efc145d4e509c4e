"""Comparison helpers for tests."""

from __future__ import annotations

import math

import duckdb


def normalize(rows):
    """Rows as sorted tuples with floats rounded, for order-free comparison."""

    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 9)
        if isinstance(v, list):
            return tuple(v)
        return v

    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return normalize([tuple(r) for r in df.collect()])


def duckdb_rows(tables_dir: str, sql: str, tables):
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return normalize(con.execute(sql).fetchall())
