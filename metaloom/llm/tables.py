"""Reading input tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaloom.session import run_folder

# Tells rows apart; no column of a user's table should have this name.
ROW = "_metaloom_row"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it as read from there.

    A kept table is computed once however often it is used, and a lost executor
    costs no recomputation of what came before it.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a column ``ROW`` that tells even equal rows apart, however often it is read."""
    return keep(df.withColumn(ROW, F.monotonically_increasing_id()), "rows")
