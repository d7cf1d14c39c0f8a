"""Information-schema relations read from a live relational database over JDBC.

Each relation is one ``spark.read.jdbc`` with a query that projects only the
columns the crawl uses and can leave out the server's own schemas. Reads are split
into parallel JDBC partitions by a checksum of the table name (MySQL's ``CRC32``),
so a schema that holds most tables is spread over all connections, whose number
is bounded by ``buckets``. Results are cast to the declared schemas the rest of the
package expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaloom.operators.relational import SYSTEM_SCHEMAS
from metaloom.schemas import SRC_COLUMNS, SRC_PARTITIONS, SRC_SCHEMATA, SRC_TABLES

_SYSTEM = ", ".join(f"'{s}'" for s in SYSTEM_SCHEMAS)

# Query per relation; {schema_col} names the column holding the schema name.
RELATIONS: dict[str, tuple[str, str, T.StructType]] = {
    "schemata": ("SELECT catalog_name, schema_name, default_character_set_name, "
                 "default_collation_name, sql_path, default_encryption "
                 "FROM information_schema.schemata", "schema_name", SRC_SCHEMATA),
    "tables": ("SELECT table_catalog, table_schema, table_name, table_type, engine, table_rows, "
               "create_time, update_time, table_comment FROM information_schema.tables",
               "table_schema", SRC_TABLES),
    "partitions": ("SELECT table_catalog, table_schema, table_name, partition_name, "
                   "partition_ordinal_position, partition_method, table_rows "
                   "FROM information_schema.partitions", "table_schema", SRC_PARTITIONS),
    "columns": ("SELECT table_catalog, table_schema, table_name, column_name, ordinal_position, "
                "column_default, is_nullable, data_type, column_type, extra, column_comment "
                "FROM information_schema.columns", "table_schema", SRC_COLUMNS),
}


def table_predicates(buckets: int) -> list[str]:
    """Conditions that deal rows into ``buckets`` parts; a table's rows stay together."""
    if buckets < 1:
        raise ValueError(f"buckets must be at least 1, got {buckets}")
    return [f"MOD(CRC32(table_name), {buckets}) = {k}" for k in range(buckets)]


def _query(relation: str, exclude_system: bool) -> tuple[str, str, T.StructType]:
    if relation not in RELATIONS:
        raise ValueError(f"unknown relation {relation!r}; one of {sorted(RELATIONS)}")
    sql, schema_col, declared = RELATIONS[relation]
    if exclude_system:
        sql = f"{sql} WHERE {schema_col} NOT IN ({_SYSTEM})"
    return f"({sql}) src", schema_col, declared


def _typed(df: DataFrame, declared: T.StructType) -> DataFrame:
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[f.name]).cast(f.dataType).alias(f.name) if f.name in lower
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in declared.fields])


def scan_sql_catalog(spark: SparkSession, url: str, relation: str, properties: dict[str, str],
                     buckets: int = 16, exclude_system: bool = False) -> DataFrame:
    """Read one information-schema relation over ``buckets`` connections (schemata: one).

    ``properties`` carries the driver class and credentials (``user``,
    ``password``, ``driver``, ``fetchsize`` ...). Filters and projections on
    the result are pushed to the database where JDBC can express them.
    """
    table, _, declared = _query(relation, exclude_system)
    if relation == "schemata":
        return _typed(spark.read.jdbc(url, table, properties=properties), declared)
    return _typed(spark.read.jdbc(url, table, predicates=table_predicates(buckets),
                                  properties=properties), declared)


def read_sql_catalog(spark: SparkSession, url: str, properties: dict[str, str],
                     buckets: int = 16) -> dict[str, DataFrame]:
    """All four relations, by the names of their stored tables."""
    return {f"src_{relation}": scan_sql_catalog(spark, url, relation, properties, buckets)
            for relation in RELATIONS}
