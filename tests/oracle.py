"""Comparison of Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
import decimal
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

import metaloom.plans

SQL_DIR = Path(metaloom.plans.__file__).parent / "sql"


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required environment variable)."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    return [normalize(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [normalize(r) for r in rel.fetchall()]


def assert_matches(df: DataFrame, sql: str, tables_dir: str, ordered: bool = False,
                   order_key: int | None = None) -> None:
    """Same columns and same rows (as a multiset, or in order when ``ordered``)."""
    con = duck_connection(tables_dir)
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    actual = spark_rows(df)
    if ordered:
        key = (lambda r: r[:order_key]) if order_key else (lambda r: r)
        assert [key(r) for r in actual] == [key(r) for r in expected]
    missing = Counter(expected) - Counter(actual)
    extra = Counter(actual) - Counter(expected)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
