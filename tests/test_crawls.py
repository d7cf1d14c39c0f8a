"""End-to-end jobs: zones written, contracts met, reruns overwrite, arguments validated."""

import pytest
from pyspark.sql import functions as F

from metaloom.operators.contracts import entity_contracts, validate_contract
from metaloom.plans import catalog, governance, planning
from metaloom.sinks.zones import read_entities
from tests.oracle import sf_dir

SF = "sf0.001"


def failed_rules(spark, root, typename):
    stored = read_entities(spark, root, typename)
    report = validate_contract(stored, entity_contracts()[typename])
    return [tuple(r) for r in report.where(~F.col("success")).collect()]


def test_sql_crawl_zones_contracts_and_rerun(spark, scratch):
    entities = catalog.crawl_sql_catalog(spark, sf_dir(SF), root=scratch)
    counts = {r["type_name"]: r["count"] for r in entities.groupBy("type_name").count().collect()}
    total = sum(counts.values())
    assert {"DATABASE", "SCHEMA", "TABLE", "COLUMN"} <= set(counts)
    for typename in ("DATABASE", "SCHEMA", "TABLE", "COLUMN"):
        assert failed_rules(spark, scratch, typename) == []
    for name in ("database", "schema", "table", "column"):
        assert spark.read.parquet(f"{scratch}/raw/{name}").count() > 0
    text = " ".join(r[0] for r in spark.read.text(f"{scratch}/transformed/SCHEMA").collect())
    assert '"tableCount":null' in text
    stats = spark.read.json(f"{scratch}/statistics").collect()
    assert len(stats) == 12 and all(r["file_count"] >= 0 for r in stats)
    again = catalog.crawl_sql_catalog(spark, sf_dir(SF), root=scratch)
    assert again.count() == total
    assert spark.read.parquet(f"{scratch}/raw/column").count() == counts["COLUMN"]


def test_sql_crawl_scope_and_preflight_failure(spark, scratch):
    scoped = catalog.crawl_sql_catalog(spark, sf_dir(SF), root=scratch, include=r"^def\.warehouse$")
    schemas = {r["name"] for r in scoped.where(F.col("type_name") == "SCHEMA").collect()}
    assert schemas == {"warehouse"}
    report = {r["check"]: r for r in catalog.preflight_sql_catalog(
        spark, sf_dir(SF), requested=["def.warehouse", "def.nope", "def.mysql"]).collect()}
    assert report["databaseSchemaCheck"]["success"] is False
    assert report["databaseSchemaCheck"]["failure_message"] == "def.mysql,def.nope"
    assert report["tablesCheck"]["success_message"].startswith("Table count: ")
    assert report["sourceNonEmpty"]["success"] is True


def test_rest_crawl_contracts_and_invalid_selection(spark, scratch):
    entities = planning.crawl_rest_catalog(spark, sf_dir(SF), root=scratch)
    assert {r["type_name"] for r in entities.collect()} == {"APP", "PAGE"}
    for typename in ("APP", "PAGE"):
        assert failed_rules(spark, scratch, typename) == []
    with pytest.raises(ValueError):
        planning.crawl_rest_catalog(spark, sf_dir(SF), include="{not json", root=scratch)


def test_rest_crawl_selection(spark, scratch):
    apps = [r["guid"] for r in planning.live_apps(spark, sf_dir(SF)).collect()]
    chosen = apps[0]
    selected = planning.crawl_rest_catalog(spark, sf_dir(SF), include=f'{{"{chosen}": []}}',
                                           root=scratch)
    app_rows = [r for r in selected.collect() if r["type_name"] == "APP"]
    assert [r["source_id"] for r in app_rows] == [chosen]
    pages = [r for r in selected.collect() if r["type_name"] == "PAGE"]
    assert all(r["app_qualified_name"].endswith("/" + chosen) for r in pages)


def test_freshness_audit_snapshot(spark, scratch):
    totals = governance.audit_freshness(spark, sf_dir(SF), root=scratch).first()
    assert totals["tagged_count"] + totals["failed_count"] == totals["stale_tables"]
    snapshot = spark.read.parquet(f"{scratch}/assets")
    source = spark.read.parquet(f"{sf_dir(SF)}/catalog_assets.parquet")
    assert snapshot.count() == source.count()
    assert snapshot.select("guid").distinct().count() == source.count()
    stale = governance.stale_tables(spark, sf_dir(SF)).select("qualified_name")
    warned = snapshot.join(stale, "qualified_name", "left_semi")
    assert warned.where(F.col("announcement_title") != "Stale Data Detected").count() == 0
    kept = snapshot.join(stale, "qualified_name", "left_anti").select(
        "guid", "announcement_type", "announcement_message")
    before = source.join(stale, "qualified_name", "left_anti").select(
        "guid", "announcement_type", "announcement_message")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, before.collect()), key=str)


def test_description_audit_for_one_owner_with_limit(spark, scratch):
    outbox = governance.run_description_audit(spark, sf_dir(SF), scratch, owner="svc_platform",
                                              limit=5)
    rows = outbox.outbox.collect()
    assert {r["owner"] for r in rows} <= {"svc_platform"}
    assert rows and all(r["reminder_count"] <= 5 for r in rows)
    assert outbox.findings_stats.record_count == rows[0]["reminder_count"]


@pytest.mark.parametrize("scale", [SF, "odd"])
def test_description_audit_counts_equal_stored_findings(spark, scratch, scale):
    audit = governance.run_description_audit(spark, sf_dir(scale), f"{scratch}/{scale}")
    stored = governance.read_findings(spark, audit.findings_path)
    per_owner = {r["owner"]: r["count"] for r in stored.groupBy("owner").count().collect()}
    counts = {r["owner"]: r["reminder_count"] for r in audit.outbox.collect()}
    assert per_owner and counts == per_owner
    assert audit.findings_stats.record_count == sum(per_owner.values())


def test_sql_crawl_fails_when_its_scope_matches_no_schema(spark, scratch):
    with pytest.raises(RuntimeError, match="no schema matches"):
        catalog.crawl_sql_catalog(spark, sf_dir("sf0.001"), include=r"^def\.no_such_schema$", root=scratch)
