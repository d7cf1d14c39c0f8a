from metaloom.functions.selection import Selection
from metaloom.operators import hierarchy as hier
from metaloom.schemas import PAGE_DETAILS, REST_APPS, REST_PAGES


def apps(spark, rows):
    return spark.createDataFrame([(g, n, None, "c", d, 1, False) for g, n, d in rows], REST_APPS)


def pages(spark, rows):
    """rows: (guid, appGuid, deletedAt, isArchived, lastAccessed[, pageType, name])."""
    full = []
    for r in rows:
        guid, app, deleted, archived, seen = r[:5]
        ptype = r[5] if len(r) > 5 else "BOARD"
        name = r[6] if len(r) > 6 else f"page {guid}"
        full.append((guid, name, app, ptype, None, None, "c", deleted, archived, seen))
    return spark.createDataFrame(full, REST_PAGES)


def keys(df, col="guid"):
    return sorted(r[col] for r in df.collect())


T1, T2 = "2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z"


def test_live_apps_treats_empty_text_as_deleted(spark):
    df = apps(spark, [("a", "A", None), ("b", "B", ""), ("c", "C", T1)])
    assert keys(hier.live_apps(df)) == ["a"]


def test_live_pages_dedupes_to_latest_scan(spark):
    df = pages(spark, [("p", "a", None, None, T1, "BOARD", "old"),
                       ("p", "a", None, False, T2, "BOARD", "new"),
                       ("q", "a", None, True, T1), ("r", "a", T1, None, T1),
                       ("s", "a", None, None, T1), ("s", "a", None, None, T1)])
    got = {r["guid"]: r["name"] for r in hier.live_pages(df).collect()}
    assert got == {"p": "new", "s": "page s"}


def test_dedupe_counts_scan_rows(spark):
    df = pages(spark, [("p", "a", None, None, T1), ("p", "b", None, None, T2),
                       ("q", "a", T1, None, T1)])
    got = {r["guid"]: (r["appGuid"], r["times_seen"]) for r in hier.dedupe_scanned_pages(df).collect()}
    assert got == {"p": ("b", 2), "q": ("a", 1)}


def test_select_apps_truth_table(spark):
    df = apps(spark, [("a", "A", None), ("b", "B", None), ("c", "C", None), ("", "E", None),
                      (None, "N", None)])
    none = Selection.of("{}", "{}")
    assert len(hier.select_apps(df, none).collect()) == 5
    inc = Selection.of('{"a": [], "b": ["p1"]}', "{}")
    assert keys(hier.select_apps(df, inc)) == ["a", "b"]
    exc = Selection.of("{}", '{"a": [], "b": ["p1"]}')
    assert keys(hier.select_apps(df, exc)) == ["b", "c"]


def test_select_pages_truth_table(spark):
    df = pages(spark, [("p1", "a", None, None, T1), ("p2", "a", None, None, T1),
                       ("p3", "b", None, None, T1), ("p4", "b", None, None, T1),
                       ("p5", "c", None, None, T1), ("", "a", None, None, T1)])
    sel = '{"a": [], "b": ["p3"]}'
    assert len(hier.select_pages(df, Selection.of("{}", "{}")).collect()) == 6
    assert keys(hier.select_pages(df, Selection.of(sel, "{}"))) == ["p1", "p2", "p3"]
    assert keys(hier.select_pages(df, Selection.of("{}", sel))) == ["p4", "p5"]


def test_enrich_pages_hit_miss_and_null_values(spark):
    df = pages(spark, [("p1", "a", None, None, T1, "BOARD"), ("p2", "a", None, None, T1, "REPORT"),
                       ("p3", "a", None, None, T1, None), ("p4", "a", None, None, T1, "BOARD")])
    details = spark.createDataFrame(
        [("p1", "board", "2023-01-01T00:00:00Z", None, 2, ["{}", "{}"]),
         ("p2", "board", "2023-01-01T00:00:00Z", None, 1, ["{}"]),
         ("p3", "board", "x", None, 1, ["{}"]),
         ("p4", "board", None, "2023-02-01T00:00:00Z", None, None)], PAGE_DETAILS)
    got = {r["guid"]: (r["createdAt"], r["updatedAt"], r["modelInfos"], r["modelCount"], r["matched"])
           for r in hier.enrich_pages(df, details).collect()}
    assert got["p1"] == ("2023-01-01T00:00:00Z", None, ["{}", "{}"], 2, True)
    assert got["p2"] == (None, None, None, None, False)
    assert got["p3"] == (None, None, None, None, False)
    assert got["p4"] == (None, "2023-02-01T00:00:00Z", [], None, True)


def test_app_page_tree(spark):
    a = apps(spark, [("a1", "First", None), ("a2", "Second", None), ("a3", "Gone", T1)])
    p = pages(spark, [("p2", "a1", None, None, T1), ("p1", "a1", None, None, T1),
                      ("p9", "zz", None, None, T1), ("p3", "a3", None, None, T1)])
    got = {r["value"]: (r["title"], [(c["value"], c["children"]) for c in r["children"]])
           for r in hier.app_page_tree(a, p).collect()}
    assert got == {"a1": ("First", [("p1", []), ("p2", [])]), "a2": ("Second", [])}


def test_pages_of_apps_drops_unknown_and_deleted_apps(spark):
    a = apps(spark, [("a1", "A", None), ("a2", "B", T1)])
    p = pages(spark, [("p1", "a1", None, None, T1), ("p2", "a2", None, None, T1),
                      ("p3", "zz", None, None, T1)])
    assert keys(hier.pages_of_apps(p, hier.live_apps(a))) == ["p1"]
