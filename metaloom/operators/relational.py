"""Relational-source extraction: scoping, counting and joining catalog relations.

All steps are DataFrame transformations over the four information-schema
relations. Filters on plain columns reach the Parquet (or JDBC) scan; regex
scope filters run inside the scan stage. Aggregations run before the joins that
need them, so every join sees at most one row per key on its aggregated side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaloom.functions.joins import own_shuffle
from metaloom.functions.selection import scope_match
from metaloom.functions.text import strip_ws

# Schemas of the database server itself, never crawled.
SYSTEM_SCHEMAS = ("information_schema", "performance_schema", "mysql", "sys")

# Key columns of catalog relations that identify a table.
TABLE_KEYS = ["table_catalog", "table_schema", "table_name"]


@dataclass(frozen=True)
class Scope:
    """Which schemas and tables a crawl covers.

    ``include`` and ``exclude`` are regexes searched in ``catalog.schema``, or
    JSON ``{catalog_regex: [schema_regex, ...]}``; empty means no filter and
    exclude wins. ``temp`` is a regex searched in the table name (``like``
    syntax on request); matching tables are left out. Empty means none.
    """

    include: object = None
    exclude: object = None
    temp: str | None = None
    temp_syntax: str = "regex"


def drop_system_schemas(df: DataFrame, schema_col: str = "table_schema") -> DataFrame:
    """Drop rows of the server's own schemas, and rows with a null schema."""
    c = F.col(schema_col)
    return df.where(c.isNotNull() & ~c.isin(*SYSTEM_SCHEMAS))


def scope_schemas(df: DataFrame, include=None, exclude=None,
                  catalog_col: str = "table_catalog",
                  schema_col: str = "table_schema") -> DataFrame:
    """Keep rows whose ``catalog.schema`` matches include and not exclude."""
    catalog, schema = F.col(catalog_col), F.col(schema_col)
    inc = scope_match(catalog, schema, include)
    exc = scope_match(catalog, schema, exclude)
    if inc is not None:
        df = df.where(inc)
    if exc is not None:
        df = df.where(~F.coalesce(exc, F.lit(False)))
    return df


def drop_temp_tables(df: DataFrame, pattern: str | None,
                     syntax: str = "regex", name_col: str = "table_name") -> DataFrame:
    """Drop rows whose table name matches ``pattern`` (regex search or LIKE)."""
    if not pattern:
        return df
    name = F.col(name_col)
    if syntax == "regex":
        hit = name.rlike(pattern)
    elif syntax == "like":
        hit = name.like(pattern)
    else:
        raise ValueError(f"unknown temp-table pattern syntax {syntax!r}")
    return df.where(~F.coalesce(hit, F.lit(False)))


def drop_temp_tables_like(df: DataFrame, pattern: str | None) -> DataFrame:
    return drop_temp_tables(df, pattern, "like")


def drop_temp_tables_regex(df: DataFrame, pattern: str | None) -> DataFrame:
    return drop_temp_tables(df, pattern, "regex")


def in_scope(df: DataFrame, scope: Scope, catalog_col: str = "table_catalog",
             schema_col: str = "table_schema", with_temp: bool = True) -> DataFrame:
    """System schemas, scope and (optionally) temp-table filters together."""
    df = drop_system_schemas(df, schema_col)
    df = scope_schemas(df, scope.include, scope.exclude, catalog_col, schema_col)
    if with_temp:
        df = drop_temp_tables(df, scope.temp, scope.temp_syntax)
    return df


def extract_databases(schemata: DataFrame) -> DataFrame:
    """Every non-system schema name, once, as ``database_name``; no scope."""
    return (drop_system_schemas(schemata, "schema_name")
            .select(F.col("schema_name").alias("database_name"))
            .distinct())


def list_schemas(schemata: DataFrame) -> DataFrame:
    """Non-system (schema_name, catalog_name) pairs, once each."""
    return (drop_system_schemas(schemata, "schema_name")
            .select("schema_name", "catalog_name")
            .distinct())


def schemas_by_catalog(schemata: DataFrame) -> DataFrame:
    """Per catalog, the code-point-sorted set of its non-system schema names."""
    return (drop_system_schemas(schemata, "schema_name")
            .groupBy("catalog_name")
            .agg(F.sort_array(F.collect_set("schema_name")).alias("schemas")))


def _type_is(value: str) -> Column:
    return F.col("table_type") == F.lit(value)


def table_view_counts(tables: DataFrame) -> DataFrame:
    """Per (catalog, schema): rows of type BASE TABLE and of type VIEW.

    Other types (such as SYSTEM VIEW) count in neither. The aggregate is
    partial per task, so a schema holding most tables is not a hot spot.
    """
    return (tables.groupBy("table_catalog", "table_schema")
            .agg(F.count_if(_type_is("BASE TABLE")).alias("table_count"),
                 F.count_if(_type_is("VIEW")).alias("view_count")))


def count_tables(tables: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """One row: how many tables and views of any type a crawl would read."""
    return in_scope(tables, scope).agg(F.count(F.lit(1)).alias("table_count"))


def extract_schemas(schemata: DataFrame, tables: DataFrame,
                    scope: Scope = Scope()) -> DataFrame:
    """Scoped schemas with their table and view counts.

    Counts include temp tables; a schema with no table rows gets null counts
    (left join), not zero. Tables are scoped before counting so that the
    aggregate reads only what can join.
    """
    schemas = in_scope(schemata, scope, "catalog_name", "schema_name", with_temp=False)
    counts = table_view_counts(
        in_scope(tables.select("table_catalog", "table_schema", "table_type"), scope,
                 with_temp=False))
    counts = counts.withColumnsRenamed({"table_catalog": "catalog_name",
                                        "table_schema": "schema_name"})
    return (schemas.join(counts, ["catalog_name", "schema_name"], "left")
            .select("catalog_name", "schema_name", "default_character_set_name",
                    "default_collation_name", "sql_path", "default_encryption",
                    "table_count", "view_count"))


def partitioned_tables(partitions: DataFrame) -> DataFrame:
    """Per table: whether any partition row has a non-null partition name."""
    return (partitions.groupBy(*TABLE_KEYS)
            .agg(F.max(F.col("partition_name").isNotNull()).alias("is_partition")))


def extract_tables(tables: DataFrame, partitions: DataFrame,
                   scope: Scope = Scope()) -> DataFrame:
    """Scoped non-temp tables with their type and a partitioned flag.

    ``BASE TABLE`` becomes ``TABLE``; other types pass through. Partitions are
    aggregated to one row per table before the join, and scoped the same way,
    so rows of dropped or out-of-scope tables never reach the join.
    """
    scoped = in_scope(tables.select(*TABLE_KEYS, "table_type"), scope)
    flags = partitioned_tables(in_scope(partitions.select(*TABLE_KEYS, "partition_name"), scope))
    return (scoped.join(flags, TABLE_KEYS, "left")
            .select(*TABLE_KEYS,
                    F.when(_type_is("BASE TABLE"), F.lit("TABLE"))
                    .otherwise(F.col("table_type")).alias("table_type"),
                    F.coalesce(F.col("is_partition"), F.lit(False)).alias("is_partition")))


def autoincrement_flag(extra: Column) -> Column:
    """'YES' when the column's extra text mentions auto_increment, else 'NO'."""
    return F.when(extra.contains("auto_increment"), F.lit("YES")).otherwise(F.lit("NO"))


def extract_columns(columns: DataFrame, scope: Scope = Scope(), ordered: bool = True) -> DataFrame:
    """Scoped columns of non-temp tables with an autoincrement flag.

    Columns of tables absent from the tables relation are kept (no join).
    With ``ordered`` the rows come sorted by schema, table and position; a
    writer that only needs sorted files should pass ``ordered=False`` and sort
    within partitions instead of paying for a global range sort.
    """
    out = (in_scope(columns, scope)
           .select("table_catalog", "table_schema", "table_name", "column_name",
                   "ordinal_position", "is_nullable", "data_type",
                   autoincrement_flag(F.col("extra")).alias("is_autoincrement")))
    return order_columns(out) if ordered else out


def order_columns(columns: DataFrame) -> DataFrame:
    """Order columns by schema, table and position (code-point order for text)."""
    return columns.orderBy("table_schema", "table_name", "ordinal_position")


def suggest_descriptions(columns: DataFrame) -> DataFrame:
    """For each undescribed column, the commonest comment of columns of the same name.

    Comments are compared exactly, white space at their ends aside; at a tie the
    least text wins. ``support`` columns of that name carry the suggestion, of
    ``described`` that have a comment. Columns whose name is described nowhere give
    no row. Comments are counted before the join, which then sees one row per name.
    """
    comment = F.coalesce(strip_ws(F.col("column_comment")), F.lit(""))
    named = drop_system_schemas(columns).select(*TABLE_KEYS, "column_name", comment.alias("comment"))
    carried = (named.where(F.col("comment") != "").groupBy("column_name", "comment")
               .agg(F.count("*").alias("support")))
    best = carried.groupBy("column_name").agg(
        F.min(F.struct(-F.col("support"), "comment")).alias("best"), F.sum("support").alias("described"))
    best = best.select("column_name", F.col("best.comment").alias("suggestion"),
                       (-F.col("best.col1")).alias("support"), "described")
    return named.where(F.col("comment") == "").drop("comment").join(own_shuffle(best, "column_name"), "column_name").select(
        *TABLE_KEYS, "column_name", "suggestion", "support", "described")
