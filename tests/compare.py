"""Helpers that compare a Spark result with a DuckDB reference query, order-insensitively."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

from souk.schema import SCHEMAS


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table under ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    for name in SCHEMAS:
        file = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(file):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.10g}")
    if isinstance(value, Decimal):
        return str(value)
    return value


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalise(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), normalise(rel.fetchall())


def assert_same(df, con, sql: str, allow_empty: bool = False) -> int:
    """Assert equal column names and equal multisets of rows; return the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if not allow_empty:
        assert d_rows, "reference result is empty; the comparison would prove nothing"
    if s_rows != d_rows:
        s_set, d_set = set(s_rows), set(d_rows)
        only_s = [r for r in s_rows if r not in d_set][:5]
        only_d = [r for r in d_rows if r not in s_set][:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} vs reference {len(d_rows)}\n"
            f"only in spark: {only_s}\nonly in reference: {only_d}"
        )
    return len(s_rows)
