"""Web archive records that say "not modified", resolved to the page they mean.

A crawler that asks for a page it already has may get the answer 304, which
carries headers but no content. Such a revisit stands for the latest earlier full
response of the same canonical URL, provided that their validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaloom.llm.tables import keep

# Headers that a 304 answer may update (RFC 9110, 15.4.5, and the times around them).
PERMITTED = ("age", "cache-control", "content-location", "date", "etag", "expires",
             "last-modified", "vary")
TRACKING = r"^(utm_\w+|gclid|fbclid|msclkid|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """A key under which different spellings of an address are the same page.

    Scheme, ``www.``, default port, fragment, tracking parameters, the order of the
    others and a final slash do not count; the host's case does not either.
    """
    bare = F.regexp_replace(F.trim(url), r"(?i)^https?://(www\.)?|#.*$", "")
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    address = F.regexp_replace(bare, r"\?.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(address, r"^[^/]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(address, r"^[^/]*(.*)$", 1), r"/+$", "")
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&")))
                    .otherwise(F.lit("")))


def _header(headers: Column, name: str) -> Column:
    found = F.filter(headers, lambda h: F.lower(h["name"]) == name)
    return F.get(found, F.lit(0))["value"]


def _merged(stored: Column, fresh: Column) -> Column:
    """Stored headers, with those that the revisit may update taken from it."""
    updates = F.filter(fresh, lambda h: F.lower(h["name"]).isin(*PERMITTED))
    names = F.transform(updates, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.coalesce(
        F.array_contains(names, F.lower(h["name"])), F.lit(False))), updates)


def find_sources(captures: DataFrame) -> DataFrame:
    """For each capture, the latest full response of its page before it.

    Captures are dealt out by page and time, so that one page with a third of all
    captures is spread over many slices. A slice needs from earlier ones only their
    last response.
    """
    order = ["page", "fetched_at", "full", "capture_id"]
    full = F.col("kind") == "response"
    response = F.when(full, F.struct(
        "fetched_at", F.col("capture_id").alias("source_id"), F.col("headers").alias("source_headers")))
    rows = keep(captures.select("capture_id", "url", "fetched_at", "kind",
                                F.coalesce("headers", F.array()).alias("headers"))
                .withColumn("page", canonical_url(F.col("url"))).withColumn("full", F.coalesce(full, F.lit(False)))
                .repartitionByRange(*order).withColumn("slice", F.spark_partition_id())
                .withColumn("response", response), "captures")
    lasts = (rows.where("full AND page IS NOT NULL").groupBy("page", "slice")
             .agg(F.max_by("response", F.struct(*order[1:])).alias("last")))
    # One row per page and slice, whether or not the slice holds a response.
    carried = (rows.select("page", "slice").distinct().join(lasts, ["page", "slice"], "left")
               .withColumn("carried", F.last("last", True).over(
                   Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)))
               .drop("last"))
    inside = (Window.partitionBy("page", "slice").orderBy(*order[1:])
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("inside", F.last("response", True).over(inside))
            .join(carried, ["page", "slice"], "left")
            .withColumn("source", F.coalesce("inside", "carried"))
            .select("capture_id", "url", "page", "fetched_at", "kind", "full", "headers", "source"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every capture with the headers and payload that it stands for.

    ``captures`` has capture_id, url, fetched_at, kind (response or revisit),
    headers (array of name and value) and payload. Result: capture_id, url, page
    (canonical URL), fetched_at, kind, outcome, source_id, headers, payload.
    Outcomes: ``full`` (a response, as it is), ``resolved``, ``changed`` (the
    validators differ), ``unvalidated`` (there are none to compare) and
    ``missing`` (no earlier response, or no URL). Only full and resolved captures
    have a payload. ETags are compared weakly and count before Last-Modified. A
    response at the very time of the revisit is not earlier. Repeated rows each
    give a row.
    """
    found = find_sources(captures)
    tag, source_tag = (F.regexp_replace(_header(h, "etag"), "^W/", "")
                       for h in (F.col("headers"), F.col("source.source_headers")))
    time, source_time = (_header(h, "last-modified")
                         for h in (F.col("headers"), F.col("source.source_headers")))
    outcome = (F.when(F.col("full"), "full")
               .when(F.col("source").isNull() | F.col("page").isNull(), "missing")
               .when(F.coalesce(tag == source_tag, time == source_time), "resolved")
               .when(F.coalesce(tag == source_tag, time == source_time).isNull(), "unvalidated")
               .otherwise("changed"))
    decided = (found.withColumn("outcome", outcome)
               .withColumn("source_id", F.when(F.col("full"), F.col("capture_id"))
                           .when(F.col("outcome") == "resolved", F.col("source.source_id")))
               .withColumn("headers", F.when(F.col("outcome") == "resolved",
                                             _merged(F.col("source.source_headers"), F.col("headers")))
                           .otherwise(F.col("headers"))))
    payloads = (captures.where("kind = 'response'")
                .select(F.col("capture_id").alias("source_id"), "payload").dropDuplicates(["source_id"]))
    return (decided.join(payloads, "source_id", "left")
            .select("capture_id", "url", "page", "fetched_at", "kind", "outcome", "source_id",
                    "headers", "payload"))
