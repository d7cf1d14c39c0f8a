import pytest

from metaloom.operators import entities as ent


def test_mapping_builds_nested_shape_with_context(spark):
    raw = spark.createDataFrame([("a", 1)], "name string, n long")
    spec = {"typeName": "'THING'", "attributes": {"name": "name", "qn": "concat(ctx.connection_qualified_name, '/', name)",
                                                  "twice": "n * 2"},
            "customAttributes": {}}
    row = ent.apply_mapping(raw, spec, ent.RunContext("c/x/1")).first()
    assert row["typeName"] == "THING"
    assert (row["attributes"]["qn"], row["attributes"]["twice"]) == ("c/x/1/a", 2)
    assert row["customAttributes"] == {}


def test_absent_source_column_gives_null_unless_strict(spark):
    raw = spark.createDataFrame([("a",)], "name string")
    spec = {"name": "name", "missing": "upper(no_such_column)"}
    row = ent.apply_mapping(raw, spec).first()
    assert (row["name"], row["missing"]) == ("a", None)
    with pytest.raises(Exception):
        ent.apply_mapping(raw, spec, missing_as_null=False).collect()
    with pytest.raises(Exception):
        ent.apply_mapping(raw, {"bad": "name +* 1"}).collect()


def test_unknown_type_raises_and_rejects_split(spark):
    raw = spark.createDataFrame([("c", "s", "t", "col", 1, "YES", "int", "NO"),
                                 ("c", "s", None, "col", 1, "NO", "int", "NO")],
                                "table_catalog string, table_schema string, table_name string, "
                                "column_name string, ordinal_position long, is_nullable string, "
                                "data_type string, is_autoincrement string")
    ctx = ent.RunContext("conn")
    with pytest.raises(KeyError):
        ent.to_entities(raw, "widget", ctx)
    good, bad = ent.split_rejects(ent.to_entities(raw, "column", ctx))
    assert good.count() == 1 and bad.count() == 1
    rejects = ent.entity_rejects(raw, "COLUMN", ctx, ["table_name", "column_name"]).collect()
    assert [tuple(r) for r in rejects] == [(None, "col", "null qualified name")]
