from metaloom.operators import relational as rel
from metaloom.schemas import SRC_PARTITIONS, SRC_SCHEMATA, SRC_TABLES


def tables(spark, rows):
    full = [(c, s, t, ty, None, None, None, None, "") for c, s, t, ty in rows]
    return spark.createDataFrame(full, SRC_TABLES)


def names(df, col="table_name"):
    return sorted(r[col] for r in df.collect())


def test_system_schemas_and_null_schema_dropped(spark):
    df = tables(spark, [("def", "mysql", "a", "BASE TABLE"), ("def", "sys", "b", "VIEW"),
                        ("def", None, "c", "VIEW"), ("def", "Sys", "d", "VIEW")])
    assert names(rel.drop_system_schemas(df)) == ["d"]


def test_scope_regex_search_and_exclude_wins(spark):
    df = tables(spark, [("def", "warehouse", "a", "BASE TABLE"), ("def", "warehouse2", "b", "VIEW"),
                        ("def", "sales", "c", "VIEW")])
    assert names(rel.scope_schemas(df, "warehouse")) == ["a", "b"]
    assert names(rel.scope_schemas(df, r"^def\.warehouse$")) == ["a"]
    assert names(rel.scope_schemas(df, r"^def\.warehouse$", r"^def\.warehouse$")) == []
    assert names(rel.scope_schemas(df, None, "sales")) == ["a", "b"]
    assert names(rel.scope_schemas(df, "", "")) == ["a", "b", "c"]


def test_scope_json(spark):
    df = tables(spark, [("def", "warehouse", "a", "BASE TABLE"), ("def", "sales", "b", "VIEW"),
                        ("other", "sales", "c", "VIEW")])
    assert names(rel.scope_schemas(df, '{"^def$": ["^sales$"]}')) == ["b"]
    assert names(rel.scope_schemas(df, '{"^def$": []}')) == ["a", "b"]
    assert names(rel.scope_schemas(df, "{}", '{"^other$": []}')) == ["a", "b"]


def test_temp_tables_regex_and_like(spark):
    df = tables(spark, [("def", "s", "tmp_a", "BASE TABLE"), ("def", "s", "b_TMP", "BASE TABLE"),
                        ("def", "s", "c_tmp", "BASE TABLE"), ("def", "s", "d", "VIEW")])
    assert names(rel.drop_temp_tables(df, "^tmp_|_TMP$")) == ["c_tmp", "d"]
    assert names(rel.drop_temp_tables(df, "%tmp%", "like")) == ["b_TMP", "d"]
    assert names(rel.drop_temp_tables(df, "")) == ["b_TMP", "c_tmp", "d", "tmp_a"]


def test_extract_schemas_counts_and_null_counts(spark):
    schemata = spark.createDataFrame(
        [("def", "s1", "utf8", "bin", None, "NO"), ("def", "empty", "utf8", "bin", None, "NO"),
         ("def", "mysql", "utf8", "bin", None, "NO")], SRC_SCHEMATA)
    t = tables(spark, [("def", "s1", "a", "BASE TABLE"), ("def", "s1", "tmp_b", "BASE TABLE"),
                       ("def", "s1", "v", "VIEW"), ("def", "s1", "sv", "SYSTEM VIEW")])
    got = {r["schema_name"]: (r["table_count"], r["view_count"])
           for r in rel.extract_schemas(schemata, t, rel.Scope(temp="^tmp_")).collect()}
    assert got == {"s1": (2, 1), "empty": (None, None)}


def test_extract_tables_partition_flag(spark):
    t = tables(spark, [("def", "s", "many", "BASE TABLE"), ("def", "s", "nullonly", "BASE TABLE"),
                       ("def", "s", "none", "BASE TABLE"), ("def", "s", "v", "VIEW")])
    parts = spark.createDataFrame(
        [("def", "s", "many", "p1", 1, "RANGE", 5), ("def", "s", "many", "p2", 2, "RANGE", 5),
         ("def", "s", "nullonly", None, None, None, 3),
         ("def", "s", "dropped_x", "p1", 1, "RANGE", 1)], SRC_PARTITIONS)
    got = {r["table_name"]: (r["table_type"], r["is_partition"])
           for r in rel.extract_tables(t, parts).collect()}
    assert got == {"many": ("TABLE", True), "nullonly": ("TABLE", False),
                   "none": ("TABLE", False), "v": ("VIEW", False)}


def test_autoincrement_flag(spark):
    df = spark.createDataFrame([("auto_increment",), ("",), (None,), ("x auto_increment y",)],
                               "extra string")
    got = [r[0] for r in df.select(rel.autoincrement_flag(df["extra"])).collect()]
    assert got == ["YES", "NO", "NO", "YES"]
