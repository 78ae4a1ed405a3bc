"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and value != value:
        return None
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.01"))) if value == value else None
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)
    return names, rows


def assert_same(df, folder: str, sql: str) -> int:
    """Same column names and the same multiset of rows; returns the row count."""
    names, expected = sql_rows(folder, sql)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
    return len(got)
