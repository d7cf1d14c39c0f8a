import json
import os

import pytest
from pyspark.sql import types as T

from metaloom.sources.paged import scan_paged_total, scan_paged_until_empty

SCHEMA = T.StructType([T.StructField("guid", T.StringType()), T.StructField("n", T.LongType()),
                       T.StructField("info", T.StringType()),
                       T.StructField("tags", T.ArrayType(T.StringType()))])


def write_pages(folder, pages):
    """pages: {offset: response dict}; the listing is made up for the test."""
    os.makedirs(folder, exist_ok=True)
    for offset, body in pages.items():
        with open(os.path.join(folder, f"page-{offset}.json"), "w") as fh:
            json.dump(body, fh)
    return "file://" + folder + "/page-{offset}.json"


def items(lo, hi):
    return [{"guid": f"g{i}", "n": i, "info": {"k": i}, "tags": [{"a": 1}, "x"]}
            for i in range(lo, hi)]


def test_total_plans_offsets_from_first_page(spark, scratch):
    url = write_pages(scratch, {
        0: {"items": items(0, 40), "paging": {"offset": 0, "limit": 100, "totalItemCount": 150}},
        100: {"items": items(100, 150), "paging": {"totalItemCount": 150}},
        200: {"items": items(200, 210)},  # never requested: beyond the total
    })
    rows = scan_paged_total(spark, url, SCHEMA, partitions=2, retries=0).collect()
    assert sorted(r["n"] for r in rows) == list(range(0, 40)) + list(range(100, 150))
    first = [r for r in rows if r["n"] == 0][0]
    assert first["info"] == '{"k": 0}' and first["tags"] == ['{"a": 1}', "x"]


def test_total_without_paging_reads_one_page_and_no_items_gives_no_rows(spark, scratch):
    url = write_pages(f"{scratch}/a", {0: {"items": items(0, 3)}, 100: {"items": items(5, 6)}})
    assert scan_paged_total(spark, url, SCHEMA, retries=0).count() == 3
    url = write_pages(f"{scratch}/b", {0: {"paging": {"totalItemCount": 0}}})
    assert scan_paged_total(spark, url, SCHEMA, retries=0).count() == 0


def test_failed_page_fails_the_read(spark, scratch):
    url = write_pages(scratch, {0: {"items": items(0, 2), "paging": {"totalItemCount": 250}},
                                100: {"items": items(100, 200)}})
    with pytest.raises(Exception):
        scan_paged_total(spark, url, SCHEMA, retries=0).collect()


def test_until_empty_reads_past_short_pages_across_lanes(spark, scratch):
    url = write_pages(scratch, {
        0: {"items": items(0, 10)}, 10: {"items": items(10, 13)},
        20: {"items": items(20, 30) + items(0, 1)}, 30: {"items": []}, 40: {"items": []},
        50: {"items": []},
    })
    df = scan_paged_until_empty(spark, url, SCHEMA, key="guid", page_size=10, lanes=3, retries=0)
    assert sorted(r["n"] for r in df.collect()) == list(range(0, 13)) + list(range(20, 30))


def test_until_empty_keeps_latest_repeat(spark, scratch):
    url = write_pages(scratch, {
        0: {"items": [{"guid": "a", "n": 1}, {"guid": "b", "n": 1}]},
        2: {"items": [{"guid": "a", "n": 5}]}, 4: {"items": []}, 6: {"items": []},
    })
    df = scan_paged_until_empty(spark, url, SCHEMA, key="guid", page_size=2, lanes=2,
                                latest_by="n", retries=0)
    assert sorted((r["guid"], r["n"]) for r in df.collect()) == [("a", 5), ("b", 1)]


def test_equality_filters_are_sent_to_the_listing(spark, scratch):
    # Made-up listing that answers only requests with the parameter; one item does not match.
    os.makedirs(scratch, exist_ok=True)
    for offset, found in ((0, items(7, 8) + items(1, 2)), (2, items(7, 8))):
        with open(os.path.join(scratch, f"page-{offset}?id=g7"), "w") as fh:
            json.dump({"items": found, "paging": {"totalItemCount": 3}}, fh)
    url = "file://" + scratch + "/page-{offset}"
    df = scan_paged_total(spark, url, SCHEMA, page_size=2, retries=0, where="guid = 'g7' AND n > 0",
                          filter_params={"guid": "id"})
    assert [r["n"] for r in df.collect()] == [7, 7]
    later = scan_paged_total(spark, url, SCHEMA, page_size=2, retries=0, filter_params={"guid": "id"})
    assert later.where("guid = 'g7'").count() == 2


def test_filters_without_a_parameter_stay_with_spark(spark, scratch):
    url = write_pages(scratch, {0: {"items": items(0, 3)}, 3: {"items": []}})
    df = scan_paged_until_empty(spark, url, SCHEMA, key="guid", page_size=3, lanes=1, retries=0,
                                where="n = 2", filter_params={"guid": "id"})
    assert [r["guid"] for r in df.collect()] == ["g2"]


def test_pages_written_by_spark_are_read_from_their_folders(spark, scratch):
    pages = [(0, json.dumps({"items": items(0, 2), "paging": {"totalItemCount": 3}})),
             (2, json.dumps({"items": items(2, 3)}))]
    (spark.createDataFrame(pages, "offset int, body string")
     .write.mode("append").partitionBy("offset").text(scratch))
    df = scan_paged_total(spark, "file://" + scratch + "/offset={offset}", SCHEMA, page_size=2, retries=0)
    assert sorted(r["n"] for r in df.collect()) == [0, 1, 2]


def test_detail_lookup_hits_misses_and_failures(spark, scratch):
    from metaloom.operators.hierarchy import enrich_pages
    from metaloom.sources.paged import fetch_page_details

    # Detail documents made up for the test; p3 has none, so its lookup fails.
    os.makedirs(f"{scratch}/board")
    with open(f"{scratch}/board/p1.json", "w") as fh:
        json.dump({"publishedAt": "2023-01-01T00:00:00Z", "modelInfos": [{"id": 1}]}, fh)
    with open(f"{scratch}/board/p2.json", "w") as fh:
        json.dump({"updatedAt": 1672531200000}, fh)
    pages = spark.createDataFrame(
        [("p1", "a", "BOARD"), ("p2", "a", "board"), ("p3", "a", "BOARD"), ("p4", "a", None),
         ("p1", "a", "BOARD")],
        "guid string, appGuid string, pageType string")
    details = fetch_page_details(pages, "file://" + scratch + "/{page_type}/{guid}.json",
                                 concurrency=3, retries=0)
    got = {r["guid"]: tuple(r) for r in details.collect()}
    assert got == {"p1": ("p1", "board", "2023-01-01T00:00:00Z", None, 1, ['{"id": 1}']),
                   "p2": ("p2", "board", None, "1672531200000", None, None)}
    enriched = {r["guid"]: (r["createdAt"], r["matched"])
                for r in enrich_pages(pages.dropDuplicates(), details).collect()}
    assert enriched == {"p1": ("2023-01-01T00:00:00Z", True), "p2": (None, True),
                        "p3": (None, False), "p4": (None, False)}


def test_detail_lookup_quotes_keys_and_does_not_retry_missing(spark, scratch):
    import time

    from metaloom.sources.paged import fetch_page_details

    # Made-up detail document whose guid needs percent-encoding in a URL.
    os.makedirs(f"{scratch}/report")
    with open(f"{scratch}/report/p #5.json", "w") as fh:
        json.dump({"modelCount": 2, "modelInfos": ["m1", "m2"]}, fh)
    pages = spark.createDataFrame([("p #5", "Report"), ("gone", "report")],
                                  "guid string, pageType string")
    start = time.monotonic()
    details = fetch_page_details(pages, "file://" + scratch + "/{page_type}/{guid}.json",
                                 retries=3, backoff=30.0).collect()
    assert time.monotonic() - start < 30
    assert [tuple(r) for r in details] == [("p #5", "report", None, None, 2, ["m1", "m2"])]


def test_permanent_failures():
    import urllib.error

    from metaloom.sources.paged import _permanent

    def http(code):
        return urllib.error.HTTPError("http://x", code, "", {}, None)

    assert _permanent(http(404)) and _permanent(http(403))
    assert not _permanent(http(429)) and not _permanent(http(503)) and not _permanent(http(408))
    assert _permanent(urllib.error.URLError(FileNotFoundError("x")))
    assert not _permanent(urllib.error.URLError(TimeoutError("x")))


def test_look_up_each_page_carries_rows_through_one_pass(spark, scratch):
    from metaloom.operators.hierarchy import apply_page_details
    from metaloom.sources.paged import look_up_each_page

    # Made-up detail documents: q1 has one, q2 has none, q3 and q4 lack a key.
    os.makedirs(f"{scratch}/board")
    with open(f"{scratch}/board/q1.json", "w") as fh:
        json.dump({"publishedAt": "2023-05-01T00:00:00Z", "modelCount": None,
                   "modelInfos": None}, fh)
    pages = spark.createDataFrame(
        [("q1", "a", "Board"), ("q2", "a", "board"), ("q3", "b", None), (None, "b", "board")],
        "guid string, appGuid string, pageType string")
    looked = look_up_each_page(pages, "file://" + scratch + "/{page_type}/{guid}.json",
                               partitions=3)
    assert looked.rdd.getNumPartitions() == 3
    got = sorted((tuple(r) for r in apply_page_details(looked, pages.columns).collect()),
                 key=lambda r: (r[0] or ""))
    assert got == [(None, "b", "board", None, None, None, None, False),
                   ("q1", "a", "Board", "2023-05-01T00:00:00Z", None, [], None, True),
                   ("q2", "a", "board", None, None, None, None, False),
                   ("q3", "b", None, None, None, None, None, False)]


def test_lookup_that_keeps_failing_fails_the_task(spark):
    from metaloom.sources.paged import look_up_each_page

    pages = spark.createDataFrame([("g1", "BOARD")], "guid string, pageType string")
    # An address that no file system or host answers for, made up for the test.
    found = look_up_each_page(pages, "nothing://{page_type}/{guid}", retries=0, partitions=1)
    with pytest.raises(Exception, match="unknown url type"):
        found.collect()
