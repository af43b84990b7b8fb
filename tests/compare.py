"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLES = ["crawl_files", "ocr_replies", "verdict_replies", "markup_files", "review_labels"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = [F.unix_micros(F.col(n)).alias(n) if t == "timestamp" else F.col(n) for n, t in df.dtypes]
    return [tuple(_norm(v) for v in row) for row in df.select(*cols).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    rel = con.sql(sql)
    cols = [
        f'epoch_us("{n}") AS "{n}"' if str(t).startswith("TIMESTAMP") else f'"{n}"'
        for n, t in zip(rel.columns, rel.types)
    ]
    return [tuple(_norm(v) for v in row) for row in con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()]


def _key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert equal columns and equal row multisets; return the row count."""
    rel = con.sql(sql)
    assert [c for c in df.columns] == list(rel.columns)
    got = sorted(spark_rows(df), key=_key)
    want = sorted(duck_rows(con, sql), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
