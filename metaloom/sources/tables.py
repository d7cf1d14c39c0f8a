"""Parquet tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from metaloom.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    Filters and projections applied later are pushed into the Parquet scan.
    """
    declared = schema or TABLES.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(folder, name))


def scan_raw(spark: SparkSession, root: str, typename: str,
             schema: T.StructType | None = None) -> DataFrame:
    """Read the raw-zone Parquet dataset ``root/raw/<typename>``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/raw/{typename}")
