"""Parsing of crawl arguments: schema scopes and app/page selections.

Both are small arguments given by the user, parsed once on the driver and turned
into column predicates or small DataFrames whose size is the argument's size.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_empty_arg(value) -> bool:
    return value is None or (isinstance(value, str) and value.strip() in ("", "{}")) \
        or (isinstance(value, dict) and not value)


def scope_match(catalog: Column, schema: Column, scope) -> Column | None:
    """Predicate that a (catalog, schema) pair matches ``scope``; None if no scope.

    ``scope`` is a regex searched in ``catalog.schema``, or JSON (text or dict)
    ``{catalog_regex: [schema_regex, ...]}``: an entry matches when the catalog
    matches its key and the schema matches any listed pattern, where an empty
    list matches every schema. Matching is a case-sensitive search.
    """
    if _is_empty_arg(scope):
        return None
    spec = scope
    if isinstance(scope, str) and scope.strip().startswith("{"):
        spec = json.loads(scope)
    if isinstance(spec, str):
        return F.concat(catalog, F.lit("."), schema).rlike(spec)
    if not isinstance(spec, dict):
        raise ValueError(f"scope must be a regex or a JSON object, got {scope!r}")
    pred: Column | None = None
    for cat_re, schema_res in spec.items():
        if isinstance(schema_res, dict):
            schema_res = list(schema_res)
        entry = catalog.rlike(cat_re)
        if schema_res:
            any_schema = None
            for pattern in schema_res:
                m = schema.rlike(pattern)
                any_schema = m if any_schema is None else (any_schema | m)
            entry = entry & any_schema
        pred = entry if pred is None else (pred | entry)
    return pred


def parse_selection(value) -> dict[str, list[str]]:
    """Parse ``{app: [page, ...]}`` or ``{app: {page: {}}}``; invalid JSON raises.

    An empty page list means the whole app.
    """
    if value is None:
        return {}
    if isinstance(value, str):
        if not value.strip():
            return {}
        try:
            value = json.loads(value)
        except json.JSONDecodeError as exc:
            raise ValueError(f"invalid selection JSON: {exc}") from exc
    if not isinstance(value, dict):
        raise ValueError("a selection must be a JSON object keyed by app guid")
    parsed: dict[str, list[str]] = {}
    for app, pages in value.items():
        if pages is None:
            pages = []
        if isinstance(pages, dict):
            pages = list(pages)
        if not isinstance(pages, list):
            raise ValueError(f"pages of app {app!r} must be a list or an object")
        parsed[str(app)] = [str(p) for p in pages]
    return parsed


@dataclass(frozen=True)
class Selection:
    """The active selection mode and its entries."""

    mode: str  # "none", "include" or "exclude"
    entries: dict[str, list[str]]

    @staticmethod
    def of(include=None, exclude=None) -> "Selection":
        inc = parse_selection(include)
        exc = parse_selection(exclude)
        if inc:
            return Selection("include", inc)
        if exc:
            return Selection("exclude", exc)
        return Selection("none", {})

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per (app_guid, page_guid); page_guid null means the whole app."""
        rows = []
        for app, pages in self.entries.items():
            if pages:
                rows.extend((app, p) for p in pages)
            else:
                rows.append((app, None))
        schema = T.StructType([T.StructField("sel_app", T.StringType()),
                               T.StructField("sel_page", T.StringType())])
        return spark.createDataFrame(rows, schema)
