"""Jobs over the data tables of a source: profiles and undeclared references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metaloom.operators import profiling
from metaloom.sources.tables import table_path

# The data tables of the sales source.
SALES_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events")


def _tables(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(table_path(tables_dir, name)) for name in names}


def profile_tables(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = SALES_TABLES) -> DataFrame:
    """Completeness, distinct values, range and identifiers of every column, for the catalog."""
    return profiling.profile_tables(_tables(spark, tables_dir, names))


def discover_references(spark: SparkSession, tables_dir: str, max_orphans: float = 5,
                        names: tuple[str, ...] = SALES_TABLES) -> DataFrame:
    """Foreign keys that the source does not declare, found by their values."""
    return profiling.discover_references(_tables(spark, tables_dir, names), max_orphans)
