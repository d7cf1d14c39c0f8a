"""Catalog entities: declarative mappings from raw rows to nested records.

An entity is ``{typeName, status, attributes{...}, customAttributes{...}}``.
A mapping spec is a nested dict whose keys give the output shape and whose
leaves are SQL expression text (parsed by Spark) or ``Column`` objects. Leaves
can use raw columns and the run context, exposed as the struct column ``ctx``.
One mapping evaluates as one ``select`` of nested structs, so it stays inside
whole-stage code generation; no row leaves the JVM.

Mappings are picked by upper-cased type name and callers can replace them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaloom.functions.text import clean_description
from metaloom.functions.times import text_to_millis

Leaf = str | Column
Spec = Mapping[str, object]


@dataclass(frozen=True)
class RunContext:
    """Identity of the connection and run that produced the entities."""

    connection_qualified_name: str
    tenant_id: str = "default"
    connector_name: str = "mysql"
    connection_name: str | None = None
    workflow_name: str | None = None
    run_id: str | None = None
    run_at_ms: int | None = None

    def column(self) -> Column:
        fields = []
        for key, value in asdict(self).items():
            dtype = T.LongType() if key == "run_at_ms" else T.StringType()
            fields.append(F.lit(value).cast(dtype).alias(key))
        return F.struct(*fields)


def _leaf(value: Leaf) -> Column:
    return value if isinstance(value, Column) else F.expr(value)


def _resolvable(src: DataFrame, column: Column) -> bool:
    """Whether ``column`` resolves against ``src`` (plan analysis only, no job)."""
    try:
        src.select(column).schema
        return True
    except AnalysisException as exc:
        if "UNRESOLVED_COLUMN" in (exc.getCondition() or "") or "UNRESOLVED_COLUMN" in str(exc):
            return False
        raise


def _build(spec: Spec, src: DataFrame | None) -> list[Column]:
    cols = []
    for key, value in spec.items():
        if isinstance(value, Mapping):
            if value:
                cols.append(F.struct(*_build(value, src)).alias(key))
            else:
                # Parquet cannot store an empty struct; an empty map stands in.
                cols.append(F.create_map().cast("map<string,string>").alias(key))
        else:
            leaf = _leaf(value)
            if src is not None and not _resolvable(src, leaf):
                leaf = F.lit(None).cast("string")
            cols.append(leaf.alias(key))
    return cols


def apply_mapping(raw: DataFrame, spec: Spec, ctx: RunContext | None = None,
                  missing_as_null: bool = True) -> DataFrame:
    """Project ``raw`` into the nested shape of ``spec``.

    With ``missing_as_null`` a leaf whose source columns are absent from
    ``raw`` yields null (as text) instead of failing, so one mapping serves
    sources that omit optional fields. Other analysis errors still raise.
    """
    src = raw.withColumn("ctx", ctx.column()) if ctx is not None else raw
    if not missing_as_null:
        return src.select(*_build(spec, None))
    try:
        out = src.select(*_build(spec, None))
        out.schema
        return out
    except AnalysisException:
        # Some leaf does not resolve: check leaf by leaf (analysis only).
        return src.select(*_build(spec, src))


# --- Relational source --------------------------------------------------------

_CONN = "ctx.connection_qualified_name"


def _relational_common(name: str, qualified: str) -> dict:
    return {
        "name": name,
        "qualifiedName": qualified,
        "connectionQualifiedName": _CONN,
        "tenant_id": "ctx.tenant_id",
        "connector_name": "ctx.connector_name",
        "lastSyncRun": "ctx.run_id",
        "lastSyncRunAt": "ctx.run_at_ms",
    }


def relational_mappings() -> dict[str, Spec]:
    """Mappings of the relational crawl's four raw types."""
    return {
        "DATABASE": {
            "typeName": "'DATABASE'",
            "status": "'ACTIVE'",
            "attributes": _relational_common(
                "database_name", f"concat({_CONN}, '/', database_name)"),
            "customAttributes": {},
        },
        "SCHEMA": {
            "typeName": "'SCHEMA'",
            "status": "'ACTIVE'",
            "attributes": {
                **_relational_common(
                    "schema_name", f"concat({_CONN}, '/', catalog_name, '/', schema_name)"),
                "databaseName": "catalog_name",
                "tableCount": "CAST(table_count AS BIGINT)",
                "viewCount": "CAST(view_count AS BIGINT)",
            },
            "customAttributes": {},
        },
        "TABLE": {
            # The entity type follows the extracted table type: TABLE, VIEW, ...
            "typeName": "table_type",
            "status": "'ACTIVE'",
            "attributes": {
                **_relational_common(
                    "table_name",
                    f"concat({_CONN}, '/', table_catalog, '/', table_schema, '/', table_name)"),
                "databaseName": "table_catalog",
                "schemaName": "table_schema",
            },
            "customAttributes": {"isPartitioned": "is_partition"},
        },
        "COLUMN": {
            "typeName": "'COLUMN'",
            "status": "'ACTIVE'",
            "attributes": {
                **_relational_common(
                    "column_name",
                    f"concat({_CONN}, '/', table_catalog, '/', table_schema, '/', "
                    "table_name, '/', column_name)"),
                "databaseName": "table_catalog",
                "schemaName": "table_schema",
                "tableName": "table_name",
                "isNullable": "is_nullable <=> 'YES'",
                "dataType": "data_type",
                "order": "ordinal_position",
            },
            "customAttributes": {"is_autoincrement": "is_autoincrement"},
        },
    }


# --- Planning REST source -----------------------------------------------------

def _planning_common(name: str, qualified: str) -> dict:
    return {
        "name": name,
        "qualifiedName": qualified,
        "sourceId": "guid",
        "connectorName": "ctx.connector_name",
        "connectionName": "ctx.connection_name",
        "connectionQualifiedName": _CONN,
        "tenantId": "ctx.tenant_id",
        "lastSyncWorkflowName": "ctx.workflow_name",
        "lastSyncRun": "ctx.run_id",
        "lastSyncRunAt": "ctx.run_at_ms",
    }


def planning_mappings() -> dict[str, Spec]:
    """Mappings of the REST crawl's apps and pages."""
    return {
        "APP": {
            "typeName": "'APP'",
            "status": "'ACTIVE'",
            "attributes": {
                **_planning_common("name", f"concat({_CONN}, '/', guid)"),
                "description": clean_description(F.col("description")),
            },
            "customAttributes": {},
        },
        "PAGE": {
            "typeName": "'PAGE'",
            "status": "'ACTIVE'",
            "attributes": {
                **_planning_common("name", f"concat({_CONN}, '/', appGuid, '/', guid)"),
                "appQualifiedName": f"concat({_CONN}, '/', appGuid)",
                "appName": "app_name",
                "pageCategoryName": "categoryName",
                "pageType": "pageType",
                "sourceCreatedAt": text_to_millis(F.col("createdAt")),
                "sourceUpdatedAt": text_to_millis(F.col("updatedAt")),
                "app": {
                    "typeName": "'APP'",
                    "uniqueAttributes": {"qualifiedName": f"concat({_CONN}, '/', appGuid)"},
                },
            },
            "customAttributes": {},
        },
    }


def default_mappings() -> dict[str, Spec]:
    return {**relational_mappings(), **planning_mappings()}


def to_entities(raw: DataFrame, typename: str, ctx: RunContext,
                mappings: Mapping[str, Spec] | None = None) -> DataFrame:
    """Map raw rows of ``typename`` to entities; an unknown type raises."""
    specs = mappings if mappings is not None else default_mappings()
    key = typename.upper()
    if key not in specs:
        raise KeyError(f"no entity mapping for type {typename!r}")
    return apply_mapping(raw, specs[key], ctx)


def split_rejects(entities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entities with a qualified name, and those without (which cannot be stored)."""
    qn = F.col("attributes.qualifiedName")
    return entities.where(qn.isNotNull()), entities.where(qn.isNull())


def entity_rejects(raw: DataFrame, typename: str, ctx: RunContext, key_columns: list[str],
                   mappings: Mapping[str, Spec] | None = None) -> DataFrame:
    """Raw rows whose entity would have a null qualified name, with a reason."""
    specs = mappings if mappings is not None else default_mappings()
    qualified = specs[typename.upper()]["attributes"]["qualifiedName"]
    return (raw.withColumn("ctx", ctx.column())
            .where(_leaf(qualified).isNull())
            .select(*key_columns, F.lit("null qualified name").alias("reason")))


# --- Flat views of entities -----------------------------------------------------

def _path_type(schema: T.StructType, path: str) -> T.DataType | None:
    dtype: T.DataType = schema
    for part in path.split("."):
        if not isinstance(dtype, T.StructType) or part not in dtype.fieldNames():
            return None
        dtype = dtype[part].dataType
    return dtype


def flatten(entities: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Select ``{out_name: (path, type)}``; absent paths give typed nulls."""
    out = []
    for name, (path, dtype) in columns.items():
        if _path_type(entities.schema, path) is None:
            out.append(F.lit(None).cast(dtype).alias(name))
        else:
            out.append(F.col(path).cast(dtype).alias(name))
    return entities.select(*out)


def _cols(**kw: tuple[str, str]) -> dict[str, tuple[str, str]]:
    return dict(kw)


_REL_HEAD = _cols(
    type_name=("typeName", "string"),
    qualified_name=("attributes.qualifiedName", "string"),
    name=("attributes.name", "string"),
    connection_qualified_name=("attributes.connectionQualifiedName", "string"),
    tenant_id=("attributes.tenant_id", "string"),
    connector_name=("attributes.connector_name", "string"),
)

FLAT_DATABASE = {**_REL_HEAD, "status": ("status", "string")}
FLAT_SCHEMA = {**_REL_HEAD,
               "database_name": ("attributes.databaseName", "string"),
               "table_count": ("attributes.tableCount", "bigint"),
               "view_count": ("attributes.viewCount", "bigint"),
               "status": ("status", "string")}
FLAT_TABLE = {**_REL_HEAD,
              "database_name": ("attributes.databaseName", "string"),
              "schema_name": ("attributes.schemaName", "string"),
              "is_partitioned": ("customAttributes.isPartitioned", "boolean"),
              "status": ("status", "string")}
FLAT_COLUMN = {**_REL_HEAD,
               "database_name": ("attributes.databaseName", "string"),
               "schema_name": ("attributes.schemaName", "string"),
               "table_name": ("attributes.tableName", "string"),
               "is_nullable": ("attributes.isNullable", "boolean"),
               "data_type": ("attributes.dataType", "string"),
               "ord": ("attributes.order", "bigint"),
               "is_autoincrement": ("customAttributes.is_autoincrement", "string"),
               "status": ("status", "string")}

# One shape for every relational entity type, for a crawl's combined result.
FLAT_RELATIONAL = _cols(
    type_name=("typeName", "string"),
    qualified_name=("attributes.qualifiedName", "string"),
    name=("attributes.name", "string"),
    connection_qualified_name=("attributes.connectionQualifiedName", "string"),
    database_name=("attributes.databaseName", "string"),
    schema_name=("attributes.schemaName", "string"),
    table_name=("attributes.tableName", "string"),
    table_count=("attributes.tableCount", "bigint"),
    view_count=("attributes.viewCount", "bigint"),
    is_partitioned=("customAttributes.isPartitioned", "boolean"),
    is_nullable=("attributes.isNullable", "boolean"),
    data_type=("attributes.dataType", "string"),
    ordinal=("attributes.order", "bigint"),
    is_autoincrement=("customAttributes.is_autoincrement", "string"),
    status=("status", "string"),
)

FLAT_APP = _cols(
    type_name=("typeName", "string"),
    qualified_name=("attributes.qualifiedName", "string"),
    name=("attributes.name", "string"),
    source_id=("attributes.sourceId", "string"),
    description=("attributes.description", "string"),
    connection_qualified_name=("attributes.connectionQualifiedName", "string"),
    tenant_id=("attributes.tenantId", "string"),
    status=("status", "string"),
)

FLAT_PAGE = _cols(
    type_name=("typeName", "string"),
    qualified_name=("attributes.qualifiedName", "string"),
    name=("attributes.name", "string"),
    source_id=("attributes.sourceId", "string"),
    app_qualified_name=("attributes.appQualifiedName", "string"),
    app_name=("attributes.appName", "string"),
    category_name=("attributes.pageCategoryName", "string"),
    page_type=("attributes.pageType", "string"),
    source_created_at=("attributes.sourceCreatedAt", "bigint"),
    source_updated_at=("attributes.sourceUpdatedAt", "bigint"),
    status=("status", "string"),
)

FLAT_PLANNING = _cols(
    type_name=("typeName", "string"),
    qualified_name=("attributes.qualifiedName", "string"),
    name=("attributes.name", "string"),
    source_id=("attributes.sourceId", "string"),
    description=("attributes.description", "string"),
    app_qualified_name=("attributes.appQualifiedName", "string"),
    app_name=("attributes.appName", "string"),
    category_name=("attributes.pageCategoryName", "string"),
    page_type=("attributes.pageType", "string"),
    source_created_at=("attributes.sourceCreatedAt", "bigint"),
    source_updated_at=("attributes.sourceUpdatedAt", "bigint"),
    connection_qualified_name=("attributes.connectionQualifiedName", "string"),
    status=("status", "string"),
)


def database_entities(databases: DataFrame, ctx: RunContext) -> DataFrame:
    return to_entities(databases, "DATABASE", ctx)


def schema_entities(schemas: DataFrame, ctx: RunContext) -> DataFrame:
    return to_entities(schemas, "SCHEMA", ctx)


def table_entities(tables: DataFrame, ctx: RunContext) -> DataFrame:
    return to_entities(tables, "TABLE", ctx)


def column_entities(columns: DataFrame, ctx: RunContext) -> DataFrame:
    return to_entities(columns, "COLUMN", ctx)


def app_entities(apps: DataFrame, ctx: RunContext) -> DataFrame:
    return to_entities(apps, "APP", ctx)


def page_entities(pages: DataFrame, ctx: RunContext) -> DataFrame:
    """Pages need ``app_name``, ``createdAt`` and ``updatedAt`` (see enrichment)."""
    return to_entities(pages, "PAGE", ctx)


EntityBuilder = Callable[[DataFrame, RunContext], DataFrame]
