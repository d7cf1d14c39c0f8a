"""Paged REST listings as a Spark data source.

A listing answers ``GET <url with offset and limit>`` with JSON holding a list
of items (``items``) and, optionally, paging facts (``paging.totalItemCount``).
Two paging styles are supported:

* ``total``: the first page gives the total; the remaining offsets
  ``page_size, 2 * page_size, ...`` below it are planned up front and spread
  over partitions. A listing without paging facts is one page. A short page
  does not end the scan.
* ``until_empty``: no total is known; partition ``k`` of ``lanes`` reads pages
  ``k, k + lanes, k + 2 * lanes, ...`` until it meets a page without items. A
  short page does not end a lane, an empty one does.

Pages are fetched on executors, so the read is parallel and bounded by the
number of partitions (the only rate limit). Failed responses are retried with
exponential backoff and then fail the task. The URL is a template with
``{offset}`` and ``{limit}`` placeholders; any scheme ``urllib`` opens works,
including ``file://`` page files, and folders that Spark's text writer left there.

Filters can reach the listing: ``filterParams`` names the request parameter for a
column, and ``column = value`` is then sent along with every request, so that only
matching items are paged. Spark still applies the filter to what comes back, so a
listing that ignores the parameter, or compares more loosely, gives the same rows.

Retries and repeated actions fetch again, so land the result (raw zone) before
deriving several outputs from it. A listing that shifts while it is read can
return an item twice; callers remove repeats by key.
"""

from __future__ import annotations

import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, InputPartition

FORMAT = "paged_listing"


def _permanent(exc: Exception) -> bool:
    """A failure that asking again cannot fix: a 4xx answer (but 408 and 429), a missing file."""
    if isinstance(exc, urllib.error.HTTPError):
        return 400 <= exc.code < 500 and exc.code not in (408, 429)
    if isinstance(exc, urllib.error.URLError):
        return isinstance(exc.reason, FileNotFoundError)
    return isinstance(exc, (FileNotFoundError, json.JSONDecodeError))


def _open(req: urllib.request.Request, timeout: float) -> bytes:
    """The body of an answer; of a local folder, that of the data files in it."""
    folder = urllib.request.url2pathname(req.selector) if req.type == "file" else ""
    if not os.path.isdir(folder):
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.read()
    body = b""
    for name in sorted(os.listdir(folder)):
        if not name.startswith(("_", ".")):
            with open(os.path.join(folder, name), "rb") as part:
                body += part.read()
    return body


def fetch_page(url: str, headers: dict[str, str], retries: int, backoff: float,
               timeout: float) -> dict:
    """GET one page as JSON, retrying transient failures with exponential backoff."""
    attempt = 0
    while True:
        try:
            req = urllib.request.Request(url, headers=headers)
            body = _open(req, timeout)
            return json.loads(body) if body.strip() else {}
        except Exception as exc:
            attempt += 1
            if attempt > retries or _permanent(exc):
                raise
            time.sleep(backoff * (2 ** (attempt - 1)))


def _nested(doc: dict, path: str):
    for part in path.split("."):
        if not isinstance(doc, dict) or part not in doc:
            return None
        doc = doc[part]
    return doc


def _convert(value, dtype: T.DataType):
    """Fit a JSON value to a Spark type; nested objects become JSON text for strings."""
    if value is None:
        return None
    if isinstance(dtype, T.StringType):
        return value if isinstance(value, str) else json.dumps(value, sort_keys=True)
    if isinstance(dtype, T.ArrayType):
        return [_convert(v, dtype.elementType) for v in value] if isinstance(value, list) else None
    if isinstance(dtype, T.StructType):
        if not isinstance(value, dict):
            return None
        return tuple(_convert(value.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(value)
    if isinstance(dtype, T.DoubleType):
        return float(value)
    if isinstance(dtype, T.BooleanType):
        return bool(value)
    return value


class PagedListingReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict[str, str]):
        self.schema = schema
        self.url = options["url"]
        self.mode = options.get("mode", "total")
        self.page_size = int(options.get("pageSize", "100"))
        self.partitions_wanted = int(options.get("partitions", "4"))
        self.items_key = options.get("itemsKey", "items")
        self.total_path = options.get("totalPath", "paging.totalItemCount")
        self.headers = json.loads(options.get("headers", "{}"))
        self.filter_params = json.loads(options.get("filterParams", "{}"))
        self.conditions: dict[str, str] = {}
        self.retries = int(options.get("retries", "3"))
        self.backoff = float(options.get("backoffSeconds", "1.0"))
        self.timeout = float(options.get("timeoutSeconds", "300"))
        if self.mode not in ("total", "until_empty"):
            raise ValueError(f"unknown paging mode {self.mode!r}")

    def _get(self, offset: int) -> dict:
        url = self.url.format(offset=offset, limit=self.page_size)
        if self.conditions:
            url += ("&" if "?" in url else "?") + urllib.parse.urlencode(
                self.conditions, quote_via=urllib.parse.quote)
        return fetch_page(url, self.headers, self.retries, self.backoff, self.timeout)

    def partitions(self):
        if self.mode == "until_empty":
            return [InputPartition(("lane", k)) for k in range(self.partitions_wanted)]
        first = self._get(0)
        total = _nested(first, self.total_path)
        offsets = list(range(0, int(total), self.page_size)) if total else [0]
        if not offsets:
            offsets = [0]
        n = max(1, min(self.partitions_wanted, len(offsets)))
        return [InputPartition(("offsets", offsets[k::n])) for k in range(n)]

    def _rows(self, page: dict) -> Iterator[tuple]:
        items = page.get(self.items_key) if isinstance(page, dict) else None
        for item in items or []:
            if isinstance(item, dict):
                yield tuple(_convert(item.get(f.name), f.dataType) for f in self.schema.fields)

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        kind, value = partition.value
        if kind == "offsets":
            for offset in value:
                yield from self._rows(self._get(offset))
            return
        page_no = value
        while True:
            page = self._get(page_no * self.page_size)
            items = page.get(self.items_key) if isinstance(page, dict) else None
            if not items:
                return
            yield from self._rows(page)
            page_no += self.partitions_wanted


class FilteredListingReader(PagedListingReader):
    """Sends equality filters on the columns of ``filterParams`` to the listing."""

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            if isinstance(condition, EqualTo) and isinstance(condition.value, (str, int)):
                param = self.filter_params.get(".".join(condition.attribute))
                value = condition.value
                if param:
                    # Two different values for one column match nothing, whichever is sent.
                    self.conditions[param] = str(value).lower() if isinstance(value, bool) else str(value)
            yield condition


class PagedListing(DataSource):
    """``spark.read.format("paged_listing").schema(...).option("url", ...).load()``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        raise ValueError("the paged listing needs a declared schema: .schema(...)")

    def reader(self, schema: T.StructType) -> DataSourceReader:
        # Spark refuses readers that take filters unless the session allows it.
        filtered = self.options.get("filterParams", "{}") != "{}"
        return (FilteredListingReader if filtered else PagedListingReader)(schema, self.options)


def register(spark: SparkSession) -> None:
    """Register the source; its classes travel to executors by value.

    The module needs only the standard library and PySpark, so shipping it by
    value spares executors from having this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedListing)


def _read(spark: SparkSession, url: str, schema: T.StructType, mode: str, page_size: int,
          partitions: int, headers: dict[str, str] | None, retries: int,
          where: Column | str | None, filter_params: dict[str, str] | None) -> DataFrame:
    register(spark)
    if filter_params:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    rows = (spark.read.format(FORMAT).schema(schema)
            .option("url", url).option("mode", mode).option("pageSize", str(page_size))
            .option("partitions", str(partitions)).option("headers", json.dumps(headers or {}))
            .option("retries", str(retries)).option("filterParams", json.dumps(filter_params or {}))
            .load())
    return rows if where is None else rows.where(where)


def scan_paged_total(spark: SparkSession, url: str, schema: T.StructType, page_size: int = 100,
                     partitions: int = 4, headers: dict[str, str] | None = None,
                     retries: int = 3, where: Column | str | None = None,
                     filter_params: dict[str, str] | None = None) -> DataFrame:
    """Read a listing by offset pages until the reported total.

    ``where`` keeps only some items. Its equalities on columns of ``filter_params``
    (column to request parameter) are sent to the listing, as are later filters.
    """
    return _read(spark, url, schema, "total", page_size, partitions, headers, retries, where,
                 filter_params)


def scan_paged_until_empty(spark: SparkSession, url: str, schema: T.StructType, key: str,
                           page_size: int = 100, lanes: int = 4, latest_by: str | None = None,
                           headers: dict[str, str] | None = None, retries: int = 3,
                           where: Column | str | None = None,
                           filter_params: dict[str, str] | None = None) -> DataFrame:
    """Read a listing by offset pages until an empty page, across lanes; remove repeats.

    Repeats of ``key`` keep the row with the greatest ``latest_by`` when given
    (an aggregate, combined per task before the shuffle), else any one row. ``where``
    applies before that, and reaches the listing as in ``scan_paged_total``.
    """
    rows = _read(spark, url, schema, "until_empty", page_size, lanes, headers, retries, where,
                 filter_params)
    if latest_by is None:
        return rows.dropDuplicates([key])
    others = [c for c in schema.fieldNames() if c not in (key, latest_by)]
    best = rows.groupBy(key).agg(F.max(F.struct(latest_by, *others)).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in schema.fieldNames() if c != key])


# --- Per-item detail lookups ------------------------------------------------------

DETAIL_FIELDS = ["guid", "pageType", "publishedAt", "updatedAt", "modelCount", "modelInfos"]


def _detail_row(guid: str, page_type: str, doc: dict) -> dict:
    infos = doc.get("modelInfos")
    if isinstance(infos, list):
        infos = [v if isinstance(v, str) else json.dumps(v, sort_keys=True) for v in infos]
    else:
        infos = None
    count = doc.get("modelCount", len(infos) if infos is not None else None)
    return {"guid": guid, "pageType": page_type,
            "publishedAt": None if doc.get("publishedAt") is None else str(doc["publishedAt"]),
            "updatedAt": None if doc.get("updatedAt") is None else str(doc["updatedAt"]),
            "modelCount": None if count is None else int(count), "modelInfos": infos}


def _detail_fetcher(url: str, headers: dict[str, str] | None, retries: int, backoff: float,
                    timeout: float):
    """A function from (guid, lower-cased type) to a detail row, or None if there is none.

    Only a permanent answer (a 4xx, a missing file) means that there is none. Any
    other failure that outlasts the retries is raised, so that an outage fails the
    task instead of leaving pages without their details.
    """
    hdrs = dict(headers or {})

    def one(key):
        guid, page_type = key
        try:
            target = url.format(page_type=urllib.parse.quote(page_type, safe=""),
                                guid=urllib.parse.quote(guid, safe=""))
            doc = fetch_page(target, hdrs, retries, backoff, timeout)
        except Exception as exc:
            if not _permanent(exc):
                raise
            return None
        return _detail_row(guid, page_type, doc) if isinstance(doc, dict) else None
    return one


def fetch_page_details(pages: DataFrame, url: str, concurrency: int = 10, retries: int = 3,
                       backoff: float = 1.0, timeout: float = 300,
                       headers: dict[str, str] | None = None,
                       partitions: int | None = None) -> DataFrame:
    """Look up each page's details at ``url`` (``{page_type}`` and ``{guid}`` placeholders).

    Returns one ``page_details`` row per successful lookup, keyed by guid and
    lower-cased page type; a page without a detail gives no row, so enrichment
    leaves that page unchanged. Both values are percent-encoded into the URL. A
    missing detail (a 4xx answer or a missing file) is not retried; other
    failures are, with backoff, and then fail the task. Each task runs up to ``concurrency`` requests
    at once, so the total is bounded by ``partitions`` (default: the
    cluster's default parallelism) times ``concurrency``. The keys are hash
    partitioned to exactly that many tasks, which also removes repeats; the
    count is fixed so adaptive execution does not merge the small key set into
    one task and serialise the requests. Pages without a guid or type are not
    looked up.
    """
    import pandas as pd
    from concurrent.futures import ThreadPoolExecutor

    spark = pages.sparkSession
    register(spark)
    one = _detail_fetcher(url, headers, retries, backoff, timeout)

    def lookup(batches):
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for pdf in batches:
                keys = list(zip(pdf["guid"], pdf["pageType"]))
                found = [r for r in pool.map(one, keys) if r is not None]
                yield pd.DataFrame(found, columns=DETAIL_FIELDS)

    lanes = partitions or spark.sparkContext.defaultParallelism
    keys = (pages.select("guid", F.lower("pageType").alias("pageType"))
            .where(F.col("guid").isNotNull() & F.col("pageType").isNotNull())
            .repartition(lanes, "guid", "pageType")
            .dropDuplicates(["guid", "pageType"]))
    return keys.mapInPandas(lookup, "guid string, pageType string, publishedAt string, "
                                    "updatedAt string, modelCount long, modelInfos array<string>")


def look_up_each_page(pages: DataFrame, url: str, concurrency: int = 10, retries: int = 3,
                      backoff: float = 1.0, timeout: float = 300,
                      headers: dict[str, str] | None = None,
                      partitions: int | None = None) -> DataFrame:
    """Every page row with its looked-up detail columns, in one pass.

    Like ``fetch_page_details`` (same URL template, retries, concurrency and
    fixed task count), but each row of ``pages`` travels through the lookup
    task and comes out with ``publishedAt``, ``_d_updated``, ``modelCount``,
    ``modelInfos`` and ``_hit`` (true where a detail was found), ready for
    ``hierarchy.apply_page_details``. No join back to the pages is needed, so
    the pages are computed once. Each row is looked up, so pass pages that are
    unique by guid (the live pages are).
    """
    import pandas as pd
    from concurrent.futures import ThreadPoolExecutor

    spark = pages.sparkSession
    register(spark)
    one = _detail_fetcher(url, headers, retries, backoff, timeout)
    empty = {"publishedAt": None, "updatedAt": None, "modelCount": None, "modelInfos": None}

    def lookup(batches):
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for pdf in batches:
                keys = [(g, t.lower()) if g is not None and t is not None else None
                        for g, t in zip(pdf["guid"], pdf["pageType"])]
                found = list(pool.map(lambda k: one(k) if k is not None else None, keys))
                out = pdf.copy()
                out["publishedAt"] = [(r or empty)["publishedAt"] for r in found]
                out["_d_updated"] = [(r or empty)["updatedAt"] for r in found]
                out["modelCount"] = pd.array([(r or empty)["modelCount"] for r in found],
                                             dtype="Int64")
                out["modelInfos"] = [(r or empty)["modelInfos"] for r in found]
                out["_hit"] = [r is not None for r in found]
                yield out

    lanes = partitions or spark.sparkContext.defaultParallelism
    page_fields = [f for f in pages.schema.fields
                   if f.name not in ("publishedAt", "_d_updated", "modelCount", "modelInfos",
                                     "_hit")]
    schema = T.StructType(page_fields + [
        T.StructField("publishedAt", T.StringType()), T.StructField("_d_updated", T.StringType()),
        T.StructField("modelCount", T.LongType()),
        T.StructField("modelInfos", T.ArrayType(T.StringType())),
        T.StructField("_hit", T.BooleanType())])
    # Hashing on both keys keeps this exchange even when the pages are already
    # hashed by guid; an exchange Spark required itself could be merged by
    # adaptive execution into fewer, serialised lookup tasks.
    return (pages.select(*[f.name for f in page_fields])
            .repartition(lanes, "guid", "pageType")
            .mapInPandas(lookup, schema))
