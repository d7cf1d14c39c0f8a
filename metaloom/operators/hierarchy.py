"""Planning apps and their pages: liveness, selection, enrichment and the tree.

Pages arrive from an offset scan that can return a page twice when the listing
shifts mid-scan, so every page step first reduces the scan to one row per page
guid. That reduction is an aggregate (``max`` of a struct ordered by the access
time), which combines partially on each task before the shuffle.

One app can own a large share of all pages. Joins keyed by ``appGuid`` either
use a broadcast side of checked size (a selection) or are left to adaptive
execution, which splits skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaloom.functions.selection import Selection
from metaloom.functions.times import iso_to_timestamp

PAGE_COLUMNS = ["guid", "name", "appGuid", "pageType", "categoryName", "description",
                "customerId", "deletedAt", "isArchived", "lastAccessed"]


def drop_deleted(df: DataFrame, col: str = "deletedAt") -> DataFrame:
    """Keep rows whose deletion time is null; empty text counts as deleted."""
    return df.where(F.col(col).isNull())


def live_apps(apps: DataFrame) -> DataFrame:
    return drop_deleted(apps)


def is_live_page() -> Column:
    return F.col("deletedAt").isNull() & ~F.coalesce(F.col("isArchived"), F.lit(False))


def latest_per_guid(pages: DataFrame, columns: list[str] | None = None,
                    with_count: bool = False) -> DataFrame:
    """One row per page guid: the one with the latest ``lastAccessed`` instant.

    Ties (exact repeats) collapse; remaining ties are broken by the other
    columns so the result is deterministic.
    """
    cols = [c for c in (columns or PAGE_COLUMNS) if c != "guid"]
    ordered = F.struct(iso_to_timestamp(F.col("lastAccessed")).alias("_seen"),
                       *[F.col(c) for c in cols])
    aggs = [F.max(ordered).alias("_latest")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("times_seen"))
    out = pages.groupBy("guid").agg(*aggs)
    keep = ["guid"] + [F.col(f"_latest.{c}").alias(c) for c in cols]
    if with_count:
        keep.append("times_seen")
    return out.select(*keep)


def dedupe_scanned_pages(pages: DataFrame) -> DataFrame:
    """One row per page guid, live or not, with how often the scan returned it."""
    return latest_per_guid(pages, ["appGuid", "lastAccessed"], with_count=True)


def live_pages(pages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pages neither deleted nor archived (null counts as not archived), once each."""
    return latest_per_guid(pages.where(is_live_page()), columns)


def distinct_app_ids(apps: DataFrame) -> DataFrame:
    """Distinct non-empty guids of live apps; parent keys for the page step."""
    return (live_apps(apps).select("guid")
            .where(F.col("guid").isNotNull() & (F.col("guid") != ""))
            .distinct())


def pages_of_apps(pages: DataFrame, apps: DataFrame) -> DataFrame:
    """Live pages whose app is among ``apps`` (a semi-join; apps are not widened)."""
    keys = apps.select(F.col("guid").alias("_app")).distinct()
    return pages.join(keys, pages["appGuid"] == keys["_app"], "left_semi")


def _has_id(col: str) -> Column:
    return F.col(col).isNotNull() & (F.col(col) != "")


def select_apps(apps: DataFrame, selection: Selection, spark=None) -> DataFrame:
    """Apply an include or exclude selection of app guids.

    Include keeps apps that are keys. Exclude drops only apps whose page list
    is empty: an app with listed pages stays for its other pages. With a mode
    set, apps without a guid are dropped.
    """
    if selection.mode == "none":
        return apps
    spark = spark or apps.sparkSession
    sel = selection.frame(spark)
    apps = apps.where(_has_id("guid"))
    if selection.mode == "include":
        keys = sel.select("sel_app").distinct()
        return apps.join(keys, apps["guid"] == keys["sel_app"], "left_semi")
    whole = sel.where(F.col("sel_page").isNull()).select("sel_app")
    return apps.join(whole, apps["guid"] == whole["sel_app"], "left_anti")


def select_pages(pages: DataFrame, selection: Selection, spark=None) -> DataFrame:
    """Apply an include or exclude selection to pages by app and page guid.

    A page is covered when its app is a key whose list is empty or names the
    page. Include keeps covered pages; exclude drops them. Whole-app entries
    join on the app guid and listed pages on (app, page), so the selection
    side is small and the page side is never grouped by app.
    """
    if selection.mode == "none":
        return pages
    spark = spark or pages.sparkSession
    sel = selection.frame(spark)
    pages = pages.where(_has_id("guid"))
    whole = sel.where(F.col("sel_page").isNull()).select("sel_app")
    listed = sel.where(F.col("sel_page").isNotNull())
    by_app = pages["appGuid"] == whole["sel_app"]
    by_page = (pages["appGuid"] == listed["sel_app"]) & (pages["guid"] == listed["sel_page"])
    if selection.mode == "include":
        covered = (pages["appGuid"] == sel["sel_app"]) & (
            sel["sel_page"].isNull() | (pages["guid"] == sel["sel_page"]))
        return pages.join(sel, covered, "left_semi")
    return pages.join(whole, by_app, "left_anti").join(listed, by_page, "left_anti")


DETAIL_HIT = "_hit"
DETAIL_COLUMNS = ["publishedAt", "_d_updated", "modelCount", "modelInfos", DETAIL_HIT]


def enrich_pages(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Add creation and update times and model info from the detail lookup.

    A detail row matches on guid and the lower-cased page type. On a match the
    detail values replace the page's, even when null (``modelInfos`` defaults
    to an empty list); without one they stay null and ``matched`` is false.
    Times are copied as text; entity mapping parses them.
    """
    d = details.select(F.col("guid").alias("_d_guid"), F.col("pageType").alias("_d_type"),
                       "publishedAt", F.col("updatedAt").alias("_d_updated"),
                       "modelCount", "modelInfos", F.lit(True).alias(DETAIL_HIT))
    cond = (pages["guid"] == d["_d_guid"]) & (F.lower(pages["pageType"]) == d["_d_type"])
    return apply_page_details(pages.join(d, cond, "left"), pages.columns)


def apply_page_details(rows: DataFrame, page_columns: list[str]) -> DataFrame:
    """The enrichment rules over page rows that carry their detail columns.

    ``rows`` holds ``page_columns`` plus ``DETAIL_COLUMNS`` (detail values and
    a hit flag that is true only where a detail was found).
    """
    matched = F.coalesce(F.col(DETAIL_HIT), F.lit(False))
    kept = [c for c in page_columns
            if c not in ("createdAt", "updatedAt", "modelInfos", "modelCount")]
    return rows.select(
        *kept,
        F.when(matched, F.col("publishedAt")).alias("createdAt"),
        F.when(matched, F.col("_d_updated")).alias("updatedAt"),
        F.when(matched, F.coalesce(F.col("modelInfos"), F.array().cast("array<string>")))
        .alias("modelInfos"),
        F.when(matched, F.col("modelCount")).alias("modelCount"),
        matched.alias("matched"))


def app_page_tree(apps: DataFrame, pages: DataFrame) -> DataFrame:
    """One node per live app holding its live pages as children, sorted by guid.

    Pages are reduced to one row per guid, grouped per app (partial
    aggregation on each task), then joined to the live apps, so an app without
    pages gets an empty list and pages of unknown apps drop out. The node of
    the largest app holds all of its pages: the output shape requires it.
    """
    leaf = F.struct(F.col("guid").alias("value"), F.col("name").alias("title"),
                    F.array().cast("array<string>").alias("children"))
    children = (live_pages(pages, ["name", "appGuid"])
                .groupBy("appGuid")
                .agg(F.sort_array(F.collect_list(leaf)).alias("children")))
    nodes = live_apps(apps).select(F.col("guid").alias("value"), F.col("name").alias("title"))
    return (nodes.join(children, nodes["value"] == children["appGuid"], "left")
            .select("value", "title",
                    F.coalesce(F.col("children"), F.array().cast(
                        "array<struct<value:string,title:string,children:array<string>>>"))
                    .alias("children")))
