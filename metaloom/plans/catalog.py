"""Relational-source jobs: extraction, entity mapping and the full crawl.

Every job takes a SparkSession and the folder holding the information-schema
relations as Parquet (``src_schemata``, ``src_tables``, ``src_partitions``,
``src_columns``), plus its own arguments, and returns a DataFrame. Jobs that
write (raw and transformed zones, statistics) do so under ``root`` or, when no
root is given, under a fresh folder in the session's shared work folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaloom.functions.names import qualified_name
from metaloom.functions.selection import scope_match
from metaloom.operators import entities as ent
from metaloom.operators import relational as rel
from metaloom.operators.changes import COLUMN_KEYS, compare_crawls
from metaloom.operators.contracts import column_entity_contract, validate_stored
from metaloom.operators.preflight import preflight_sql_catalog as _preflight
from metaloom.session import run_folder
from metaloom.sinks.zones import WriteStats, make_dirs, read_entities, write_entities, write_raw
from metaloom.sources.tables import read_table, scan_raw

DEFAULT_CONN = "default/mysql/1704067200"


def _scope(include=None, exclude=None, temp=None, temp_syntax="regex") -> rel.Scope:
    return rel.Scope(include, exclude, temp, temp_syntax)


def _ctx(conn: str, tenant: str, connector: str) -> ent.RunContext:
    return ent.RunContext(connection_qualified_name=conn, tenant_id=tenant,
                          connector_name=connector)


# --- Extraction ---------------------------------------------------------------

def extract_databases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-system schema name, once, as a database of the source."""
    return rel.extract_databases(read_table(spark, tables_dir, "src_schemata"))


def list_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-system (schema, catalog) pairs a scope can choose from."""
    return rel.list_schemas(read_table(spark, tables_dir, "src_schemata"))


def schemas_by_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted non-system schema names per catalog, for scope pickers."""
    return rel.schemas_by_catalog(read_table(spark, tables_dir, "src_schemata"))


def scope_schemas(spark: SparkSession, tables_dir: str, include=None, exclude=None) -> DataFrame:
    """Tables whose ``catalog.schema`` is in scope (system schemas dropped)."""
    tables = read_table(spark, tables_dir, "src_tables").select(*rel.TABLE_KEYS, "table_type")
    return rel.in_scope(tables, _scope(include, exclude), with_temp=False)


def drop_temp_tables(spark: SparkSession, tables_dir: str, pattern: str = "^tmp_|_TMP$",
                     syntax: str = "regex") -> DataFrame:
    """Tables whose name does not match the temp-table pattern."""
    tables = read_table(spark, tables_dir, "src_tables").select(*rel.TABLE_KEYS, "table_type")
    return rel.drop_temp_tables(tables, pattern, syntax)


def table_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base tables and views per (catalog, schema), system schemas included."""
    return rel.table_view_counts(read_table(spark, tables_dir, "src_tables"))


def count_tables(spark: SparkSession, tables_dir: str, include=None, exclude=None,
                 temp=None) -> DataFrame:
    """How many tables and views a crawl with this scope would read."""
    return rel.count_tables(read_table(spark, tables_dir, "src_tables"),
                            _scope(include, exclude, temp))


def extract_schemas(spark: SparkSession, tables_dir: str, include=None,
                    exclude=None) -> DataFrame:
    """Scoped schemas with character set, collation and table and view counts."""
    return rel.extract_schemas(read_table(spark, tables_dir, "src_schemata"),
                               read_table(spark, tables_dir, "src_tables"),
                               _scope(include, exclude))


def extract_tables(spark: SparkSession, tables_dir: str, include=None, exclude=None,
                   temp=None) -> DataFrame:
    """Scoped non-temp tables and views with type and partitioned flag."""
    return rel.extract_tables(read_table(spark, tables_dir, "src_tables"),
                              read_table(spark, tables_dir, "src_partitions"),
                              _scope(include, exclude, temp))


def extract_columns(spark: SparkSession, tables_dir: str, include=None, exclude=None,
                    temp=None) -> DataFrame:
    """Scoped columns with an autoincrement flag, ordered by schema, table, position."""
    return rel.extract_columns(read_table(spark, tables_dir, "src_columns"),
                               _scope(include, exclude, temp))


def order_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All columns (system schemas included) by schema, table and position."""
    cols = read_table(spark, tables_dir, "src_columns").select(
        "table_schema", "table_name", "column_name", "ordinal_position")
    return rel.order_columns(cols)


def qualified_names(spark: SparkSession, tables_dir: str, conn: str = DEFAULT_CONN) -> DataFrame:
    """Each column's qualified name and its table's; null when a part is null."""
    cols = read_table(spark, tables_dir, "src_columns")
    return cols.select(
        "table_catalog", "table_schema", "table_name", "column_name",
        qualified_name(conn, "table_catalog", "table_schema", "table_name", "column_name")
        .alias("qualified_name"),
        qualified_name(conn, "table_catalog", "table_schema", "table_name")
        .alias("parent_qualified_name"))


# --- Entities -----------------------------------------------------------------

def database_entities(spark: SparkSession, tables_dir: str, conn: str = DEFAULT_CONN,
                      tenant: str = "default", connector: str = "mysql") -> DataFrame:
    dbs = extract_databases(spark, tables_dir)
    return ent.flatten(ent.database_entities(dbs, _ctx(conn, tenant, connector)),
                       ent.FLAT_DATABASE)


def schema_entities(spark: SparkSession, tables_dir: str, conn: str = DEFAULT_CONN,
                    tenant: str = "default", connector: str = "mysql", include=None,
                    exclude=None) -> DataFrame:
    schemas = extract_schemas(spark, tables_dir, include, exclude)
    return ent.flatten(ent.schema_entities(schemas, _ctx(conn, tenant, connector)),
                       ent.FLAT_SCHEMA)


def table_entities(spark: SparkSession, tables_dir: str, conn: str = DEFAULT_CONN,
                   tenant: str = "default", connector: str = "mysql", include=None,
                   exclude=None, temp=None) -> DataFrame:
    tables = extract_tables(spark, tables_dir, include, exclude, temp)
    return ent.flatten(ent.table_entities(tables, _ctx(conn, tenant, connector)),
                       ent.FLAT_TABLE)


def _extracted_columns(spark: SparkSession, tables_dir: str, include, exclude,
                       temp) -> DataFrame:
    return rel.extract_columns(read_table(spark, tables_dir, "src_columns"),
                               _scope(include, exclude, temp), ordered=False)


def column_entities(spark: SparkSession, tables_dir: str, conn: str = DEFAULT_CONN,
                    tenant: str = "default", connector: str = "mysql", include=None,
                    exclude=None, temp=None) -> DataFrame:
    cols = _extracted_columns(spark, tables_dir, include, exclude, temp)
    return ent.flatten(ent.column_entities(cols, _ctx(conn, tenant, connector)),
                       ent.FLAT_COLUMN)


def entity_rejects(spark: SparkSession, tables_dir: str, conn: str = DEFAULT_CONN) -> DataFrame:
    """Column rows (system schemas dropped) whose qualified name would be null."""
    cols = rel.drop_system_schemas(read_table(spark, tables_dir, "src_columns"))
    return ent.entity_rejects(cols, "COLUMN", _ctx(conn, "default", "mysql"),
                              ["table_catalog", "table_schema", "table_name", "column_name"])


def to_entities(spark: SparkSession, tables_dir: str, conn: str = DEFAULT_CONN) -> DataFrame:
    """Generic mapping of every source table (no scope) through the TABLE mapping."""
    tables = read_table(spark, tables_dir, "src_tables")
    raw = tables.select(*rel.TABLE_KEYS,
                        F.when(F.col("table_type") == "BASE TABLE", F.lit("TABLE"))
                        .otherwise(F.col("table_type")).alias("table_type"),
                        F.lit(False).alias("is_partition"))
    return ent.flatten(ent.to_entities(raw, "table", _ctx(conn, "default", "mysql")),
                       ent.FLAT_TABLE)


def suggest_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions for undescribed columns, from columns of the same name elsewhere."""
    return rel.suggest_descriptions(read_table(spark, tables_dir, "src_columns"))


# --- Zones ----------------------------------------------------------------------

def _root(spark: SparkSession, job: str, root: str | None) -> str:
    return root if root else make_dirs(spark, run_folder(spark, job))


def write_raw_tables(spark: SparkSession, tables_dir: str, root: str | None = None,
                     typename: str = "table") -> DataFrame:
    """Land the source's tables relation as the raw zone; return write statistics."""
    root = _root(spark, "write_raw", root)
    stats = write_raw(read_table(spark, tables_dir, "src_tables"), root, typename)
    return stats.frame(spark)


def write_column_entities(spark: SparkSession, tables_dir: str, root: str | None = None,
                          conn: str = DEFAULT_CONN) -> DataFrame:
    """Write column entities to the transformed zone; return write statistics."""
    root = _root(spark, "write_entities", root)
    cols = _extracted_columns(spark, tables_dir, None, None, None)
    entities = ent.column_entities(cols, _ctx(conn, "default", "mysql"))
    return write_entities(entities, root, "COLUMN").frame(spark)


def validate_entity_contract(spark: SparkSession, tables_dir: str, root: str | None = None,
                             conn: str = DEFAULT_CONN) -> DataFrame:
    """Write column entities and check their contract on the JSON as stored."""
    root = _root(spark, "validate_entity_contract", root)
    cols = _extracted_columns(spark, tables_dir, None, None, None)
    stats = write_entities(ent.column_entities(cols, _ctx(conn, "default", "mysql")), root, "COLUMN")
    return validate_stored(spark.read.text(stats.path), column_entity_contract())


def preflight_sql_catalog(spark: SparkSession, tables_dir: str, include=None, exclude=None,
                          temp=None, requested: list[str] | None = None) -> DataFrame:
    """Check that requested schemas exist and that the scoped tables can be counted."""
    return _preflight(read_table(spark, tables_dir, "src_schemata"),
                      read_table(spark, tables_dir, "src_tables"),
                      _scope(include, exclude, temp), requested)


# --- The crawl ------------------------------------------------------------------

RELATIONAL_TYPES = ("database", "schema", "table", "column")


@dataclass
class CrawlResult:
    root: str
    entities: DataFrame
    statistics: list[WriteStats] = field(default_factory=list)


def run_sql_crawl(spark: SparkSession, tables_dir: str, root: str,
                  ctx: ent.RunContext, scope: rel.Scope = rel.Scope(),
                  requested: list[str] | None = None) -> CrawlResult:
    """Crawl the relational source into ``root/raw`` and ``root/transformed``.

    Steps: preflight (fails the run on a failed check), extraction of the four
    types, raw landing (so the source is read once however many outputs depend
    on it), entity mapping from the raw zone, rejects of rows without a
    qualified name, transformed zone as JSON Lines with nulls kept, and a
    statistics dataset of every write. A rerun overwrites both zones.
    """
    schemata = read_table(spark, tables_dir, "src_schemata")
    tables = read_table(spark, tables_dir, "src_tables")
    partitions = read_table(spark, tables_dir, "src_partitions")
    columns = read_table(spark, tables_dir, "src_columns")

    failed = (_preflight(schemata, tables, scope, requested)
              .where(~F.col("success") & (F.col("check") != "sourceNonEmpty")).collect())
    if failed:
        raise RuntimeError("preflight failed: " + "; ".join(
            f"{r['check']}: {r['failure_message']}" for r in failed))
    included = scope_match(F.col("catalog_name"), F.col("schema_name"), scope.include)
    if included is not None and rel.drop_system_schemas(schemata, "schema_name").where(included).isEmpty():
        raise RuntimeError(f"preflight failed: no schema matches the scope {scope.include!r}")

    extracted = {
        "database": rel.extract_databases(schemata),
        "schema": rel.extract_schemas(schemata, tables, scope),
        "table": rel.extract_tables(tables, partitions, scope),
        "column": rel.extract_columns(columns, scope, ordered=False)
        .sortWithinPartitions("table_schema", "table_name", "ordinal_position"),
    }
    def crawl_type(name: str) -> tuple[list[WriteStats], DataFrame]:
        landed = write_raw(extracted[name], root, name)
        raw = scan_raw(spark, root, name, extracted[name].schema)
        good, bad = ent.split_rejects(ent.to_entities(raw, name, ctx))
        written = write_entities(good, root, name.upper())
        rejected = write_raw(bad, root, f"rejects_{name}")
        stored = read_entities(spark, root, name.upper(), good.schema)
        return [landed, written, rejected], ent.flatten(stored, ent.FLAT_RELATIONAL)

    # The four types are independent branches: submit their jobs concurrently
    # and let the scheduler share the cluster between them.
    with ThreadPoolExecutor(max_workers=len(RELATIONAL_TYPES)) as pool:
        outcomes = list(pool.map(crawl_type, RELATIONAL_TYPES))
    stats = [s for written, _ in outcomes for s in written]
    result = outcomes[0][1]
    for _, df in outcomes[1:]:
        result = result.unionByName(df)

    stats_df = spark.createDataFrame(
        [(s.typename, s.path, s.record_count, s.file_count) for s in stats],
        "typename string, path string, record_count bigint, file_count bigint")
    stats_df.coalesce(1).write.mode("overwrite").json(f"{root}/statistics")
    return CrawlResult(root, result, stats)


def crawl_sql_catalog(spark: SparkSession, tables_dir: str, conn: str = DEFAULT_CONN,
                      include=None, exclude=None, temp=None, root: str | None = None,
                      tenant: str = "default", connector: str = "mysql") -> DataFrame:
    """Full relational crawl; returns every written entity in one flat shape."""
    root = _root(spark, "crawl_sql_catalog", root)
    return run_sql_crawl(spark, tables_dir, root, _ctx(conn, tenant, connector),
                         _scope(include, exclude, temp)).entities


def publish_changes(previous: DataFrame, tables: DataFrame, partitions: DataFrame, columns: DataFrame,
                    root: str, conn: str = DEFAULT_CONN) -> DataFrame:
    """Write what differs between the previous crawl and a new one; return the differences.

    ``previous`` holds the columns of the previous crawl, as kept under ``root/raw/crawl``
    by the run before. The new crawl (columns of known tables outside the system schemas)
    is kept there for the next run, so ``root`` must be another folder than that run's.
    Added and changed entities go to the transformed zone, and removed ones are listed
    in ``root/raw/removed``, to be deleted from the catalog.
    """
    spark = columns.sparkSession
    current = rel.drop_system_schemas(columns).join(tables.select(*rel.TABLE_KEYS), rel.TABLE_KEYS, "left_semi")
    write_raw(current, root, "crawl")
    current = scan_raw(spark, root, "crawl", current.schema)
    changes = compare_crawls(rel.drop_system_schemas(previous), current, conn)
    write_raw(changes, root, "changes")
    changes = scan_raw(spark, root, "changes", changes.schema)
    write_raw(changes.where("change = 'REMOVED'"), root, "removed")
    ctx = _ctx(conn, "default", "mysql")
    for name, keys, extracted in (("TABLE", rel.TABLE_KEYS, rel.extract_tables(tables, partitions, rel.Scope())),
                                  ("COLUMN", COLUMN_KEYS, rel.extract_columns(current, ordered=False))):
        renewed = changes.where((F.col("type_name") == name) & (F.col("change") != "REMOVED")).select(*keys)
        write_entities(ent.to_entities(extracted.join(renewed, keys, "left_semi"), name.lower(), ctx), root, name)
    return changes
