"""Declared schemas of the inputs and of the zones the jobs write.

Every source is read with a declared schema rather than inference, so a column
that is absent or entirely null keeps its type and the scan can prune columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Relational source: information-schema relations as read.
SRC_SCHEMATA = _struct(
    ("catalog_name", S), ("schema_name", S), ("default_character_set_name", S),
    ("default_collation_name", S), ("sql_path", S), ("default_encryption", S))

SRC_TABLES = _struct(
    ("table_catalog", S), ("table_schema", S), ("table_name", S), ("table_type", S),
    ("engine", S), ("table_rows", L), ("create_time", TS), ("update_time", TS),
    ("table_comment", S))

SRC_PARTITIONS = _struct(
    ("table_catalog", S), ("table_schema", S), ("table_name", S), ("partition_name", S),
    ("partition_ordinal_position", L), ("partition_method", S), ("table_rows", L))

SRC_COLUMNS = _struct(
    ("table_catalog", S), ("table_schema", S), ("table_name", S), ("column_name", S),
    ("ordinal_position", L), ("column_default", S), ("is_nullable", S), ("data_type", S),
    ("column_type", S), ("extra", S), ("column_comment", S))

# REST listing of planning apps and their pages.
REST_APPS = _struct(
    ("guid", S), ("name", S), ("description", S), ("customerId", S), ("deletedAt", S),
    ("mpCount", L), ("isFavorite", B))

REST_PAGES = _struct(
    ("guid", S), ("name", S), ("appGuid", S), ("pageType", S), ("categoryName", S),
    ("description", S), ("customerId", S), ("deletedAt", S), ("isArchived", B),
    ("lastAccessed", S))

PAGE_DETAILS = _struct(
    ("guid", S), ("pageType", S), ("publishedAt", S), ("updatedAt", S),
    ("modelCount", L), ("modelInfos", T.ArrayType(S)))

# Governance.
CATALOG_ASSETS = _struct(
    ("guid", S), ("type_name", S), ("qualified_name", S), ("name", S), ("description", S),
    ("user_description", S), ("owner_users", T.ArrayType(S)), ("create_time", L),
    ("update_time", L), ("announcement_type", S), ("announcement_title", S),
    ("announcement_message", S))

CATALOG_USERS = _struct(("username", S), ("email", S), ("first_name", S), ("last_name", S))

RECIPIENT_ROUTES = _struct(("owner", S), ("recipients", S))

TABLE_UPDATES = _struct(
    ("qualified_name", S), ("update_time", TS), ("received_at", TS), ("source", S))

WORKFLOW_RUNS = _struct(
    ("id", S), ("status", S), ("started_at", S), ("payload", S), ("polled_at", TS))

TABLES: dict[str, T.StructType] = {
    "src_schemata": SRC_SCHEMATA,
    "src_tables": SRC_TABLES,
    "src_partitions": SRC_PARTITIONS,
    "src_columns": SRC_COLUMNS,
    "rest_apps": REST_APPS,
    "rest_pages": REST_PAGES,
    "page_details": PAGE_DETAILS,
    "catalog_assets": CATALOG_ASSETS,
    "catalog_users": CATALOG_USERS,
    "recipient_routes": RECIPIENT_ROUTES,
    "table_updates": TABLE_UPDATES,
    "workflow_runs": WORKFLOW_RUNS,
}

# Run archive records as stored: partition folders run_date=/status= hold JSON
# Lines with these fields (null fields are left out of the files).
ARCHIVE_RECORD = _struct(("id", S), ("started_at", S), ("payload", S), ("polled_at", TS))
ARCHIVE_READ = _struct(
    ("id", S), ("started_at", S), ("payload", S), ("polled_at", TS),
    ("run_date", S), ("status", S))

# Findings of the description audit, stored partitioned by owner.
FINDING = _struct(("guid", S), ("qualified_name", S), ("name", S), ("type_name", S),
                  ("owner", S))
