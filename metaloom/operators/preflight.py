"""Checks run before a crawl, as rows of (check, success, messages).

Each check is an aggregate over the source or a comparison with the crawl's
arguments; nothing is collected to decide a check, and the report is a
``unionByName`` of one-row results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaloom.functions.selection import Selection
from metaloom.operators.hierarchy import live_apps
from metaloom.operators.relational import Scope, count_tables, drop_system_schemas

REPORT_COLUMNS = ["check", "success", "success_message", "failure_message"]


def _row(check: str, success: Column, ok_text: Column, fail_text: Column) -> list[Column]:
    return [F.lit(check).alias("check"), success.alias("success"),
            F.when(success, ok_text).otherwise(F.lit("")).alias("success_message"),
            F.when(success, F.lit("")).otherwise(fail_text).alias("failure_message")]


def _names_frame(spark: SparkSession, names: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField("name", T.StringType())])
    return spark.createDataFrame([(n,) for n in names], schema)


def _missing_check(check: str, requested: DataFrame, known: DataFrame, what: str) -> DataFrame:
    """Success when every requested name is known; failure lists the unknown, sorted.

    The list collected is bounded by the requested names, an argument.
    """
    missing = requested.join(known, requested["name"] == known["_known"], "left_anti")
    agg = missing.agg(F.sort_array(F.collect_set("name")).alias("_missing"))
    ok = F.size("_missing") == 0
    return agg.select(*_row(check, ok, F.lit(f"All {what} exist"),
                            F.array_join("_missing", ",")))


def preflight_sql_catalog(schemata: DataFrame, tables: DataFrame, scope: Scope = Scope(),
                          requested: list[str] | None = None) -> DataFrame:
    """databaseSchemaCheck, tablesCheck and sourceNonEmpty for a relational crawl."""
    spark = schemata.sparkSession
    known = (drop_system_schemas(schemata, "schema_name")
             .select(F.concat("catalog_name", F.lit("."), "schema_name").alias("_known")))
    schemas = _missing_check("databaseSchemaCheck", _names_frame(spark, list(requested or [])),
                             known, "requested schemas")
    counted = count_tables(tables, scope)
    n = F.col("table_count")
    counts = counted.select(*_row("tablesCheck", n.isNotNull(),
                                  F.concat(F.lit("Table count: "), n.cast("string")),
                                  F.lit("Tables could not be counted")))
    nonempty = counted.select(*_row("sourceNonEmpty", n > 0,
                                    F.concat(F.lit("Scope holds "), n.cast("string"),
                                             F.lit(" tables and views")),
                                    F.lit("No tables or views in scope")))
    return schemas.unionByName(counts).unionByName(nonempty)


def preflight_rest_catalog(apps: DataFrame, selection: Selection) -> DataFrame:
    """appsCheck (a live app exists) and selectionCheck (named apps exist)."""
    spark = apps.sparkSession
    live = live_apps(apps).agg(F.count(F.lit(1)).alias("_n"))
    apps_check = live.select(*_row("appsCheck", F.col("_n") > 0,
                                   F.concat(F.lit("Live apps: "), F.col("_n").cast("string")),
                                   F.lit("No live app found")))
    known = apps.select(F.col("guid").alias("_known"))
    sel = _missing_check("selectionCheck", _names_frame(spark, sorted(selection.entries)),
                         known, "selected apps")
    return apps_check.unionByName(sel)
