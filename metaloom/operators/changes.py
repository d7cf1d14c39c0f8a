"""Differences between two crawls of a relational source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaloom.functions.names import qualified_name
from metaloom.operators.relational import TABLE_KEYS

COLUMN_KEYS = [*TABLE_KEYS, "column_name"]


def compare_crawls(previous: DataFrame, current: DataFrame, conn: str) -> DataFrame:
    """One row per table or column that was added, removed or changed.

    Both inputs are information-schema columns. A column has changed when its type,
    nullability or position differs; a table is in a crawl that has any of its
    columns, and has changed when one of them differs. Equal crawls give no rows.
    The crawls are stacked and grouped, not joined, so null names compare equal and
    rows that repeat a column count once (the greatest of its facts).
    """
    facts = F.struct("data_type", "is_nullable", "ordinal_position")
    stacked = current.select(*COLUMN_KEYS, facts.alias("new")).unionByName(
        previous.select(*COLUMN_KEYS, facts.alias("old")), allowMissingColumns=True)
    change = (F.when(~F.col("in_old"), "ADDED").when(~F.col("in_new"), "REMOVED")
              .otherwise("CHANGED").alias("change"))
    columns = (stacked.groupBy(*COLUMN_KEYS).agg(F.max("new").alias("new"), F.max("old").alias("old"))
               .where(~F.col("new").eqNullSafe(F.col("old")))
               .withColumn("in_new", F.col("new").isNotNull())
               .withColumn("in_old", F.col("old").isNotNull()))
    presence = stacked.groupBy(*TABLE_KEYS).agg(
        F.bool_or(F.col("new").isNotNull()).alias("in_new"), F.bool_or(F.col("old").isNotNull()).alias("in_old"))
    touched = columns.select(*[F.col(k).alias(f"_{k}") for k in TABLE_KEYS]).distinct()
    same = [presence[k].eqNullSafe(touched[f"_{k}"]) for k in TABLE_KEYS]
    no_text = F.lit(None).cast("string")
    tables = presence.join(touched, same, "left_semi").select(
        F.lit("TABLE").alias("type_name"), *TABLE_KEYS, no_text.alias("column_name"),
        qualified_name(conn, *TABLE_KEYS).alias("qualified_name"), change,
        no_text.alias("old_data_type"), no_text.alias("new_data_type"))
    return tables.unionByName(columns.select(
        F.lit("COLUMN").alias("type_name"), *COLUMN_KEYS,
        qualified_name(conn, *COLUMN_KEYS).alias("qualified_name"), change,
        F.col("old.data_type").alias("old_data_type"), F.col("new.data_type").alias("new_data_type")))
