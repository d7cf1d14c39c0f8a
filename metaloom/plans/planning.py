"""Planning-tool REST jobs: apps and pages from their listings to catalog entities.

Jobs take a SparkSession and the folder holding ``rest_apps``, ``rest_pages``
and ``page_details`` as Parquet (the raw listings as paged from the API; see
``metaloom.sources.paged`` for reading them from a live endpoint).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaloom.functions.selection import Selection
from metaloom.functions.text import clean_description
from metaloom.operators import entities as ent
from metaloom.operators import hierarchy as hier
from metaloom.operators import lineage
from metaloom.operators.preflight import preflight_rest_catalog as _preflight
from metaloom.plans.catalog import CrawlResult
from metaloom.session import run_folder
from metaloom.sinks.zones import make_dirs, read_entities, write_entities, write_raw
from metaloom.sources.paged import look_up_each_page
from metaloom.sources.tables import read_table, scan_raw

DEFAULT_CONN = "default/planning/1704153600"


def _ctx(conn: str, tenant: str) -> ent.RunContext:
    return ent.RunContext(connection_qualified_name=conn, tenant_id=tenant,
                          connector_name="planning", connection_name="planning")


def _apps(spark, tables_dir):
    return read_table(spark, tables_dir, "rest_apps")


def _pages(spark, tables_dir):
    return read_table(spark, tables_dir, "rest_pages")


def live_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apps whose deletion time is null (empty text counts as deleted)."""
    return hier.live_apps(_apps(spark, tables_dir))


def select_apps(spark: SparkSession, tables_dir: str, include="{}", exclude="{}") -> DataFrame:
    """Live apps chosen by an include or exclude selection."""
    selection = Selection.of(include, exclude)
    return hier.select_apps(live_apps(spark, tables_dir), selection).select("guid", "name")


def live_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live pages, once per guid (latest scan wins)."""
    return hier.live_pages(_pages(spark, tables_dir),
                           ["name", "appGuid", "pageType", "categoryName"])


def dedupe_scanned_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scanned page once, with how many times the scan returned it."""
    return hier.dedupe_scanned_pages(_pages(spark, tables_dir))


def pages_of_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live pages of live apps."""
    pages = hier.live_pages(_pages(spark, tables_dir), ["name", "appGuid"])
    return hier.pages_of_apps(pages, live_apps(spark, tables_dir)).select("guid", "appGuid", "name")


def select_pages(spark: SparkSession, tables_dir: str, include="{}", exclude="{}") -> DataFrame:
    """Live pages of live apps chosen by an include or exclude selection."""
    selection = Selection.of(include, exclude)
    pages = hier.live_pages(_pages(spark, tables_dir), ["appGuid"])
    pages = hier.pages_of_apps(pages, live_apps(spark, tables_dir))
    return hier.select_pages(pages, selection).select("guid", "appGuid")


def enrich_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live pages with creation and update times and model info from the details."""
    pages = hier.live_pages(_pages(spark, tables_dir), ["appGuid", "pageType"])
    details = read_table(spark, tables_dir, "page_details")
    return hier.enrich_pages(pages, details).select(
        "guid", "appGuid", "createdAt", "updatedAt", "modelInfos", "modelCount", "matched")


def lookup_page_details(spark: SparkSession, tables_dir: str, detail_url: str,
                        concurrency: int = 10, retries: int = 3) -> DataFrame:
    """Live pages enriched from a live detail endpoint instead of stored details.

    ``detail_url`` has ``{page_type}`` and ``{guid}`` placeholders. Each live
    page (one per guid) is looked up once, in parallel on the executors, and
    the answer is applied by the rules of ``enrich_pages``; a page whose
    lookup fails stays unmatched. Pages travel through the lookup tasks, so
    they are scanned and reduced once and need no join back.
    """
    pages = hier.live_pages(_pages(spark, tables_dir), ["appGuid", "pageType"])
    looked = look_up_each_page(pages, detail_url, concurrency=concurrency, retries=retries)
    return hier.apply_page_details(looked, pages.columns).select(
        "guid", "appGuid", "createdAt", "updatedAt", "modelInfos", "modelCount", "matched")


def clean_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every app's description, cut, stripped of tags and with white space collapsed."""
    return _apps(spark, tables_dir).select(
        "guid", clean_description(F.col("description")).alias("clean_description"))


def distinct_app_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hier.distinct_app_ids(_apps(spark, tables_dir))


def app_page_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live apps, each with its live pages as children, for a selection picker."""
    return hier.app_page_tree(_apps(spark, tables_dir), _pages(spark, tables_dir))


def preflight_rest_catalog(spark: SparkSession, tables_dir: str, include="{}",
                           exclude="{}") -> DataFrame:
    return _preflight(_apps(spark, tables_dir), Selection.of(include, exclude))


# --- Crawl pieces ---------------------------------------------------------------

def selected_apps(apps: DataFrame, selection: Selection) -> DataFrame:
    return hier.select_apps(hier.live_apps(apps), selection)


def selected_pages(pages: DataFrame, apps: DataFrame, details: DataFrame | None,
                   selection: Selection, detail_url: str | None = None) -> DataFrame:
    """Live pages of the selected apps, selected and enriched, with their app's name.

    The inner join to the selected apps both keeps pages of surviving apps
    and brings the app name. Selection runs before the detail lookup, so only
    selected pages are enriched: from the stored ``details``, or, when
    ``detail_url`` is given, by looking each selected page up live (one
    request per page; live pages are unique by guid).
    """
    live = hier.live_pages(pages, ["name", "appGuid", "pageType", "categoryName"])
    names = apps.select(F.col("guid").alias("_app"), F.col("name").alias("app_name"))
    with_app = live.join(names, live["appGuid"] == names["_app"], "inner").drop("_app")
    chosen = hier.select_pages(with_app, selection)
    if detail_url is not None:
        return hier.apply_page_details(look_up_each_page(chosen, detail_url), chosen.columns)
    return hier.enrich_pages(chosen, details)


def app_entities(spark: SparkSession, tables_dir: str, conn: str = DEFAULT_CONN,
                 include="{}", exclude="{}", tenant: str = "default") -> DataFrame:
    apps = selected_apps(_apps(spark, tables_dir), Selection.of(include, exclude))
    return ent.flatten(ent.app_entities(apps, _ctx(conn, tenant)), ent.FLAT_APP)


def page_entities(spark: SparkSession, tables_dir: str, conn: str = DEFAULT_CONN,
                  include="{}", exclude="{}", tenant: str = "default") -> DataFrame:
    selection = Selection.of(include, exclude)
    apps = selected_apps(_apps(spark, tables_dir), selection)
    pages = selected_pages(_pages(spark, tables_dir), apps,
                           read_table(spark, tables_dir, "page_details"), selection)
    return ent.flatten(ent.page_entities(pages, _ctx(conn, tenant)), ent.FLAT_PAGE)


# A mapping written as data: a compact page summary whose leaves are SQL.
PAGE_SUMMARY_SPEC = {
    "qualifiedName": "concat(ctx.connection_qualified_name, '/', appGuid, '/', guid)",
    "name": "name",
    "kind": "coalesce(lower(pageType), 'unknown')",
    "app": {"guid": "appGuid"},
    "live": "deletedAt IS NULL AND NOT coalesce(isArchived, false)",
    "lastAccessedMs": "unix_millis(try_to_timestamp(lastAccessed))",
}


def apply_mapping(spark: SparkSession, tables_dir: str, conn: str = DEFAULT_CONN,
                  spec=None) -> DataFrame:
    """Project every scanned page through a declarative mapping spec."""
    pages = hier.latest_per_guid(_pages(spark, tables_dir))
    return ent.apply_mapping(pages, spec or PAGE_SUMMARY_SPEC, _ctx(conn, "default"))


def run_rest_crawl(spark: SparkSession, tables_dir: str, root: str, ctx: ent.RunContext,
                   selection: Selection, detail_url: str | None = None) -> CrawlResult:
    """Crawl apps and pages into ``root/raw`` and ``root/transformed``.

    Raw apps and raw pages are landed first; entities are mapped from the raw
    zone, written as JSON Lines with nulls kept, and returned as read back.
    Page details come from ``page_details``, or from ``detail_url`` when given.
    """
    apps = selected_apps(_apps(spark, tables_dir), selection)
    stats = [write_raw(apps, root, "app")]
    raw_apps = scan_raw(spark, root, "app", apps.schema)

    def entities(typename: str, raw: DataFrame) -> tuple[list, DataFrame]:
        good, bad = ent.split_rejects(ent.to_entities(raw, typename, ctx))
        written = [write_entities(good, root, typename),
                   write_raw(bad, root, f"rejects_{typename.lower()}")]
        stored = read_entities(spark, root, typename, good.schema)
        return written, ent.flatten(stored, ent.FLAT_PLANNING)

    def page_branch() -> tuple[list, DataFrame]:
        details = None if detail_url else read_table(spark, tables_dir, "page_details")
        pages = selected_pages(_pages(spark, tables_dir), raw_apps, details, selection,
                               detail_url)
        landed = write_raw(pages, root, "page")
        written, flat = entities("PAGE", scan_raw(spark, root, "page", pages.schema))
        return [landed, *written], flat

    # Once the apps have landed, the app entities and the whole page branch are
    # independent: submit their jobs concurrently.
    with ThreadPoolExecutor(max_workers=2) as pool:
        app_future = pool.submit(entities, "APP", raw_apps)
        page_future = pool.submit(page_branch)
        (app_stats, app_flat), (page_stats, page_flat) = app_future.result(), page_future.result()
    stats += app_stats + page_stats
    flat = [app_flat, page_flat]
    spark.createDataFrame(
        [(s.typename, s.path, s.record_count, s.file_count) for s in stats],
        "typename string, path string, record_count bigint, file_count bigint",
    ).coalesce(1).write.mode("overwrite").json(f"{root}/statistics")
    return CrawlResult(root, flat[0].unionByName(flat[1]), stats)


def crawl_rest_catalog(spark: SparkSession, tables_dir: str, conn: str = DEFAULT_CONN,
                       include="{}", exclude="{}", root: str | None = None,
                       tenant: str = "default", detail_url: str | None = None) -> DataFrame:
    """Full REST crawl; invalid selection JSON fails before anything is read.

    ``detail_url`` (``{page_type}`` and ``{guid}`` placeholders) looks page
    details up live instead of reading ``page_details``.
    """
    selection = Selection.of(include, exclude)
    root = root or make_dirs(spark, run_folder(spark, "crawl_rest_catalog"))
    return run_rest_crawl(spark, tables_dir, root, _ctx(conn, tenant), selection,
                          detail_url).entities


def model_lineage(spark: SparkSession, tables_dir: str, conn: str = DEFAULT_CONN,
                  root: str | None = None) -> DataFrame:
    """Which models each live page and its app depend on.

    The pages' model entries are landed first; those without a usable model id go to
    ``root/raw/rejects_model`` with their page.
    """
    root = root or make_dirs(spark, run_folder(spark, "model_lineage"))
    pages = selected_pages(_pages(spark, tables_dir), live_apps(spark, tables_dir),
                           read_table(spark, tables_dir, "page_details"), Selection.of("{}", "{}"))
    entries = lineage.model_entries(pages, conn)
    write_raw(entries, root, "model")
    landed = scan_raw(spark, root, "model", entries.schema)
    write_raw(landed.where(F.col("model_id").isNull()).select("page_qualified_name", "entry"), root,
              "rejects_model")
    return lineage.model_lineage(landed)
