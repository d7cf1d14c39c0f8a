"""Data contracts: declared expectations on a dataset, checked as one report.

Structure rules (a column exists, has a type) are read from the schema.
Row rules (not null, coercible to the type, matches a pattern, in a set,
minimum row count) are all evaluated in a single aggregate pass of
``count_if`` expressions, then unpivoted to one result row per rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("violations", T.LongType()),
    T.StructField("detail", T.StringType()),
])


@dataclass(frozen=True)
class ColumnRule:
    """Expectations on one (possibly nested, dotted) column."""

    path: str
    dtype: str | None = None
    coerce: bool = False
    nullable: bool = True
    str_matches: str | None = None
    isin: tuple | None = None
    required: bool = True


@dataclass(frozen=True)
class Contract:
    name: str
    columns: tuple[ColumnRule, ...] = field(default_factory=tuple)
    min_rows: int = 0


def _field_type(schema: T.StructType, path: str) -> T.DataType | None:
    dtype: T.DataType = schema
    for part in path.split("."):
        if not isinstance(dtype, T.StructType) or part not in dtype.fieldNames():
            return None
        dtype = dtype[part].dataType
    return dtype


def _col(path: str) -> Column:
    return F.col(".".join(f"`{p}`" for p in path.split(".")))


def validate_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per rule: rule, column, success, violations, detail."""
    spark = df.sparkSession
    static_rows = []
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    row_rules: list[tuple[str, str, str, str]] = []  # (alias, rule, column, detail)

    for i, rule in enumerate(contract.columns):
        actual = _field_type(df.schema, rule.path)
        if actual is None:
            static_rows.append(("exists", rule.path, not rule.required, None,
                                "column is missing"))
            continue
        static_rows.append(("exists", rule.path, True, 0, "column is present"))
        c = _col(rule.path)
        if rule.dtype is not None:
            same = actual.simpleString() == T._parse_datatype_string(rule.dtype).simpleString()
            if same:
                static_rows.append(("dtype", rule.path, True, 0, f"type {rule.dtype}"))
            elif rule.coerce:
                alias = f"_r{i}_coerce"
                aggs.append(F.count_if(c.isNotNull() & c.try_cast(rule.dtype).isNull())
                            .alias(alias))
                row_rules.append((alias, "dtype", rule.path,
                                  f"coercible from {actual.simpleString()} to {rule.dtype}"))
            else:
                static_rows.append(("dtype", rule.path, False, None,
                                    f"type {actual.simpleString()}, expected {rule.dtype}"))
        if not rule.nullable:
            alias = f"_r{i}_null"
            aggs.append(F.count_if(c.isNull()).alias(alias))
            row_rules.append((alias, "not_null", rule.path, "no null values"))
        if rule.str_matches is not None:
            alias = f"_r{i}_match"
            aggs.append(F.count_if(c.isNotNull() & ~c.cast("string").rlike(rule.str_matches))
                        .alias(alias))
            row_rules.append((alias, "str_matches", rule.path, rule.str_matches))
        if rule.isin is not None:
            alias = f"_r{i}_isin"
            aggs.append(F.count_if(c.isNotNull() & ~c.isin(*rule.isin)).alias(alias))
            row_rules.append((alias, "isin", rule.path, ",".join(map(str, rule.isin))))

    counted = df.agg(*aggs)
    stack_args = [F.lit("min_rows"), F.lit(None).cast("string"),
                  (F.col("_rows") >= contract.min_rows),
                  F.when(F.col("_rows") >= contract.min_rows, F.lit(0)).otherwise(F.lit(1))
                  .cast("bigint"),
                  F.concat(F.lit(f"at least {contract.min_rows} rows, found "),
                           F.col("_rows").cast("string"))]
    for alias, rule, column, detail in row_rules:
        stack_args += [F.lit(rule), F.lit(column), F.col(alias) == 0,
                       F.col(alias).cast("bigint"), F.lit(detail)]
    n = len(stack_args) // 5
    measured = counted.select(F.inline(F.array(*[
        F.struct(*[stack_args[5 * k + j].alias(REPORT_SCHEMA.fieldNames()[j])
                   for j in range(5)]) for k in range(n)])))
    static = spark.createDataFrame(static_rows, REPORT_SCHEMA)
    return static.unionByName(measured)


def _matches(rule: ColumnRule, found: T.DataType) -> bool:
    return isinstance(found, T.NullType) or found.simpleString() == T._parse_datatype_string(rule.dtype).simpleString()


def validate_stored(lines: DataFrame, contract: Contract) -> DataFrame:
    """Check JSON documents as stored, one per row in column ``value``, against a contract.

    The report is that of ``validate_contract``, but no schema is declared or inferred
    first: one aggregate both merges the types that the documents really have and counts
    the rows that break a rule. A field with values of different types has type
    ``variant``, so it fails its type rule; one without any value agrees with every type. Rows that are no JSON
    objects break the rule ``json``.
    """
    document = F.try_parse_json("value")
    aggs = {"rows": F.count(F.lit(1)), "schema": F.schema_of_variant_agg(document),
            "json": F.count_if(F.coalesce(~F.schema_of_variant(document).startswith("OBJECT<"), F.lit(True)))}
    for i, rule in enumerate(contract.columns):
        text = F.try_variant_get(document, f"$.{rule.path}", "string")
        if rule.coerce:
            aggs[f"dtype{i}"] = F.count_if(text.isNotNull() & F.try_variant_get(
                document, f"$.{rule.path}", rule.dtype).isNull())
        if not rule.nullable:
            aggs[f"not_null{i}"] = F.count_if(text.isNull())
        if rule.str_matches is not None:
            aggs[f"str_matches{i}"] = F.count_if(~text.rlike(rule.str_matches))
        if rule.isin is not None:
            aggs[f"isin{i}"] = F.count_if(~text.isin(*map(str, rule.isin)))
    found = lines.agg(*[column.alias(name) for name, column in aggs.items()]).first()
    documents = found["schema"].startswith("OBJECT<")
    schema = T._parse_datatype_string(found["schema"].replace("OBJECT<", "STRUCT<")) if documents else T.StructType()

    report = [("min_rows", None, found["rows"] >= contract.min_rows, int(found["rows"] < contract.min_rows),
               f"at least {contract.min_rows} rows, found {found['rows']}"),
              ("json", None, found["json"] == 0, found["json"], "each row is a JSON object")]
    for i, rule in enumerate(contract.columns):
        stored = _field_type(schema, rule.path)
        if stored is None:
            report.append(("exists", rule.path, not rule.required, None, "column is missing"))
            continue
        report.append(("exists", rule.path, True, 0, "column is present"))
        if rule.dtype is not None and (_matches(rule, stored) or not rule.coerce):
            same = _matches(rule, stored)
            report.append(("dtype", rule.path, same, 0 if same else None,
                           f"type {rule.dtype}" if same else f"type {stored.simpleString()}, expected {rule.dtype}"))
        elif rule.coerce:
            broken = found[f"dtype{i}"]
            report.append(("dtype", rule.path, broken == 0, broken,
                           f"coercible from {stored.simpleString()} to {rule.dtype}"))
        for name, detail in (("not_null", "no null values"), ("str_matches", rule.str_matches),
                             ("isin", ",".join(map(str, rule.isin or ())))):
            if f"{name}{i}" in aggs:
                report.append((name, rule.path, found[f"{name}{i}"] == 0, found[f"{name}{i}"], detail))
    return lines.sparkSession.createDataFrame(report, REPORT_SCHEMA)


def column_entity_contract() -> Contract:
    """What a stored COLUMN entity of the relational crawl must look like."""
    text = "string"
    return Contract("COLUMN", (
        ColumnRule("typeName", text, nullable=False, isin=("COLUMN",)),
        ColumnRule("status", text, nullable=False, isin=("ACTIVE",)),
        ColumnRule("attributes.name", text, nullable=False),
        ColumnRule("attributes.qualifiedName", text, nullable=False,
                   str_matches=r"^[^/]+/[^/]+/[^/]+/[^/]*/[^/]*/[^/]*/"),
        ColumnRule("attributes.connectionQualifiedName", text, nullable=False),
        ColumnRule("attributes.tenant_id", text, nullable=False),
        ColumnRule("attributes.connector_name", text, nullable=False),
        ColumnRule("attributes.databaseName", text, nullable=False),
        ColumnRule("attributes.schemaName", text, nullable=False),
        ColumnRule("attributes.tableName", text),
        ColumnRule("attributes.dataType", text, nullable=False),
        ColumnRule("attributes.isNullable", "boolean", nullable=False),
        ColumnRule("attributes.order", "bigint", coerce=True, nullable=False),
        ColumnRule("customAttributes.is_autoincrement", text, nullable=False,
                   isin=("YES", "NO")),
    ), min_rows=1)


def _common(relational: bool) -> tuple[ColumnRule, ...]:
    text = "string"
    names = ("tenant_id", "connector_name") if relational else ("tenantId", "connectorName")
    return (
        ColumnRule("status", text, nullable=False, isin=("ACTIVE",)),
        ColumnRule("attributes.name", text, nullable=False),
        ColumnRule("attributes.qualifiedName", text, nullable=False),
        ColumnRule("attributes.connectionQualifiedName", text, nullable=False),
        ColumnRule(f"attributes.{names[0]}", text, nullable=False),
        ColumnRule(f"attributes.{names[1]}", text, nullable=False),
    )


def entity_contracts() -> dict[str, Contract]:
    """What each stored entity type must look like, by type name of its dataset."""
    text = "string"
    return {
        "DATABASE": Contract("DATABASE", (
            ColumnRule("typeName", text, nullable=False, isin=("DATABASE",)), *_common(True),
        ), min_rows=1),
        "SCHEMA": Contract("SCHEMA", (
            ColumnRule("typeName", text, nullable=False, isin=("SCHEMA",)), *_common(True),
            ColumnRule("attributes.databaseName", text, nullable=False),
            ColumnRule("attributes.tableCount", "bigint", coerce=True),
            ColumnRule("attributes.viewCount", "bigint", coerce=True),
        ), min_rows=1),
        "TABLE": Contract("TABLE", (
            ColumnRule("typeName", text, nullable=False),
            *_common(True),
            ColumnRule("attributes.databaseName", text, nullable=False),
            ColumnRule("attributes.schemaName", text, nullable=False),
            ColumnRule("customAttributes.isPartitioned", "boolean", nullable=False),
        ), min_rows=1),
        "COLUMN": column_entity_contract(),
        "APP": Contract("APP", (
            ColumnRule("typeName", text, nullable=False, isin=("APP",)), *_common(False),
            ColumnRule("attributes.sourceId", text, nullable=False),
            ColumnRule("attributes.connectionName", text, nullable=False),
            ColumnRule("attributes.description", text, required=False),
        ), min_rows=1),
        "PAGE": Contract("PAGE", (
            ColumnRule("typeName", text, nullable=False, isin=("PAGE",)), *_common(False),
            ColumnRule("attributes.sourceId", text, nullable=False),
            ColumnRule("attributes.connectionName", text, nullable=False),
            ColumnRule("attributes.appQualifiedName", text, nullable=False),
            ColumnRule("attributes.pageType", text, required=False),
            ColumnRule("attributes.sourceCreatedAt", "bigint", coerce=True, required=False),
            ColumnRule("attributes.sourceUpdatedAt", "bigint", coerce=True, required=False),
            ColumnRule("attributes.app.typeName", text, nullable=False, isin=("APP",)),
            ColumnRule("attributes.app.uniqueAttributes.qualifiedName", text, nullable=False),
        ), min_rows=1),
    }
