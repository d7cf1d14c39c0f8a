"""Crawl differences, notice upkeep, model lineage and suggested descriptions on small rows."""

from metaloom.operators import governance, lineage, relational
from metaloom.operators.changes import compare_crawls
from metaloom.plans.catalog import publish_changes
from metaloom.schemas import CATALOG_ASSETS, SRC_COLUMNS, SRC_PARTITIONS, SRC_TABLES, TABLE_UPDATES

DAY = 86_400_000


def frame(spark, schema, *rows):
    return spark.createDataFrame([tuple(row.get(f) for f in schema.fieldNames()) for row in rows], schema)


def column(table, name, data_type="int", position=1, comment=None, schema="s"):
    return {"table_catalog": "def", "table_schema": schema, "table_name": table, "column_name": name,
            "data_type": data_type, "ordinal_position": position, "is_nullable": "YES", "column_comment": comment}


def test_equal_crawls_do_not_differ(spark):
    crawl = frame(spark, SRC_COLUMNS, column("a", "x"), column("a", "x"), column(None, None))
    assert compare_crawls(crawl, crawl, "c").count() == 0
    assert compare_crawls(crawl.limit(0), crawl.limit(0), "c").count() == 0


def test_changes_are_published_and_the_crawl_is_kept(spark, scratch):
    previous = frame(spark, SRC_COLUMNS, column("same", "x"), column("changed", "x"), column("gone", "x"))
    columns = frame(spark, SRC_COLUMNS, column("same", "x"), column("changed", "x", "bigint"),
                    column("new", "x"), column("unlisted", "x"), column("user", "x", schema="mysql"))
    tables = frame(spark, SRC_TABLES, *({"table_catalog": "def", "table_schema": "s", "table_name": t,
                                         "table_type": "BASE TABLE"} for t in ("same", "changed", "new")))
    changes = publish_changes(previous, tables, spark.createDataFrame([], SRC_PARTITIONS), columns, scratch, "c")
    assert {(r["type_name"], r["table_name"], r["change"]) for r in changes.collect()} == {
        (kind, *change) for kind in ("TABLE", "COLUMN")
        for change in (("changed", "CHANGED"), ("new", "ADDED"), ("gone", "REMOVED"))}
    for kind, names in (("TABLE", {"c/def/s/changed", "c/def/s/new"}),
                        ("COLUMN", {"c/def/s/changed/x", "c/def/s/new/x"})):
        written = spark.read.json(f"{scratch}/transformed/{kind}").select("attributes.qualifiedName")
        assert {r[0] for r in written.collect()} == names
    assert spark.read.parquet(f"{scratch}/raw/removed").count() == 2
    kept = spark.read.parquet(f"{scratch}/raw/crawl")
    again = publish_changes(kept, tables, spark.createDataFrame([], SRC_PARTITIONS), columns, f"{scratch}/raw", "c")
    assert again.count() == 0


def test_refreshed_notices_leave_nothing_to_do(spark):
    notice = {"announcement_type": "WARNING", "announcement_title": "Stale Data Detected",
              "announcement_message": "old"}
    other = {"announcement_type": "ISSUE", "announcement_title": "t", "announcement_message": "m"}

    def asset(name, update_time, kind="Table", **announcement):
        return {"guid": name, "type_name": kind, "qualified_name": name, "update_time": update_time, **announcement}

    assets = frame(spark, CATALOG_ASSETS, asset("stale", DAY, **other), asset("known", DAY, **notice),
                   asset("fresh", DAY, **notice), asset("untimed", 0, **notice), asset("view", DAY, "View"),
                   asset("edge", 70 * DAY))
    updates = frame(spark, TABLE_UPDATES, {"qualified_name": "fresh"}, {"qualified_name": "unknown"}).selectExpr(
        "qualified_name", f"timestamp_millis({99 * DAY}) AS update_time", "received_at", "source")
    snapshot, changes = governance.refresh_stale_notices(assets, updates, 100 * DAY, 30)
    assert {(r["guid"], r["action"]) for r in changes.collect()} == {("stale", "SET"), ("fresh", "CLEAR")}
    rows = {r["guid"]: r for r in snapshot.collect()}
    assert len(rows) == 6 and rows["stale"]["announcement_type"] == "WARNING"
    assert rows["fresh"]["announcement_title"] is None and rows["fresh"]["announcement_message"] is None
    assert rows["known"]["announcement_message"] == rows["untimed"]["announcement_message"] == "old"
    assert governance.refresh_stale_notices(snapshot, updates, 100 * DAY, 30)[1].count() == 0


def test_unusable_model_entries_are_told_apart(spark):
    # Model entries made up for the test.
    pages = spark.createDataFrame([
        ("p", "a", ['{"modelId":"m","modelName":"B"}', '{"modelId":"m","modelName":"C"}', '{"modelId":"m"}',
                    None, "[1]", "{", '{"modelId":7}', '{"modelId":""}', '"m"', '{"modelId":null}']),
        ("q", "a", ['{"modelId":"m","modelName":1}']), ("r", "a", []), ("s", "a", None),
        ("t", None, ['{"modelId":"m"}'])], "guid string, appGuid string, modelInfos array<string>")
    entries = lineage.model_entries(pages, "c")
    assert entries.where("model_id IS NULL").count() == 7
    assert sorted(map(tuple, lineage.model_lineage(entries).collect())) == [
        ("m", "c/a/p", "c/a", "C", 2), ("m", "c/a/q", "c/a", None, 2)]


def test_suggested_description_is_the_commonest_and_least(spark):
    columns = frame(spark, SRC_COLUMNS, column("a", "x", comment=" two "), column("b", "x", comment="two"),
                    column("c", "x", comment="one"), column("d", "x", comment=" \n"), column("e", "x"),
                    column("a", "y", comment="b"), column("b", "y", comment="B"), column("c", "y"),
                    column("a", "z"), column("f", "x", schema="sys"))
    assert sorted(tuple(r)[2:] for r in relational.suggest_descriptions(columns).collect()) == [
        ("c", "y", "B", 1, 2), ("d", "x", "two", 2, 3), ("e", "x", "two", 2, 3)]
