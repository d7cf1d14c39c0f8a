"""Search of a training corpus for passages of evaluation items.

The corpus is held as segments of a positional inverted index. A segment covers
some megabytes of documents and stores, for each word of the evaluation items,
the positions at which it occurs. A window of item words is found by taking the
list of its rarest word in the segment, moving it back by the word's offset, and
intersecting it with the moved lists of the other words, rarest first. Segments
are independent: nothing is shuffled, and a passage that occurs in a third of all
documents only makes each segment's own lists longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaloom.llm.tables import ROW, keep

# Lower-cases A-Z and blanks every ASCII byte that is neither digit nor letter.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))

SEGMENT = ("doc_ids array<bigint>, starts array<bigint>, terms array<binary>, "
           "ends array<bigint>, steps binary")
FOUND = ("doc_id bigint, ordinal int, n_words bigint, spans array<struct<start:bigint,end:bigint>>, "
         "items array<string>, near_items array<string>")


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def _segment(docs: list[tuple[int, list[bytes]]], vocabulary: dict[bytes, int]) -> dict:
    """Invert some documents; one unused position separates neighbours."""
    starts = np.cumsum([0] + [len(w) + 1 for _, w in docs])
    ids = np.full(starts[-1], -1, np.int32)
    for start, (_, found) in zip(starts, docs):
        ids[start:start + len(found)] = [vocabulary.get(w, -1) for w in found]
    positions = np.flatnonzero(ids >= 0)
    order = np.argsort(ids[positions], kind="stable")
    positions, ids = positions[order], ids[positions][order]
    present, first = np.unique(ids, return_index=True)
    steps = np.diff(positions, prepend=0)
    steps[first] = positions[first]
    names = list(vocabulary)
    return {"doc_ids": [d for d, _ in docs], "starts": starts.tolist(),
            "terms": [names[i] for i in present],
            "ends": np.append(first[1:], len(ids)).tolist() if len(present) else [],
            "steps": steps.astype("<i4").tobytes()}


def build_index(documents: DataFrame, vocabulary: list[bytes],
                segment_bytes: int = 4 << 20) -> DataFrame:
    """One row per segment, with the positions of the words in ``vocabulary``."""
    shared = documents.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(vocabulary)})
    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
                        ("terms", pa.list_(pa.binary())), ("ends", pa.list_(pa.int64())),
                        ("steps", pa.binary())])

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                docs.append((doc_id, words(text)))
                size += len(text or b"")
                if size >= segment_bytes:
                    yield pa.RecordBatch.from_pylist([_segment(docs, shared.value)], schema)
                    docs, size = [], 0
        if docs:
            yield pa.RecordBatch.from_pylist([_segment(docs, shared.value)], schema)

    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(invert, SEGMENT)


class _Windows:
    """The distinct windows of some items, as rows of word numbers (-1: no word)."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], length: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, found in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in found]
            for i in range(max(1, len(ids) - length + 1) if ids else 0):
                owners.setdefault(tuple(ids[i:i + length]), set()).update({item} - {None})
        self.owners = list(owners.values())
        self.words = np.full((len(owners), length), -1, np.int64)
        for row, window in zip(self.words, owners):
            row[:len(window)] = window


def _among(values: np.ndarray, sorted_list: np.ndarray) -> np.ndarray:
    at = np.searchsorted(sorted_list, values)
    return sorted_list[np.minimum(at, len(sorted_list) - 1)] == values


def _close(values: np.ndarray, sorted_list: np.ndarray, reach: int) -> np.ndarray:
    """Which values have a member of the list at most ``reach`` away."""
    return (np.searchsorted(sorted_list, values + reach, "right")
            > np.searchsorted(sorted_list, values - reach, "left"))


def _search(segment: dict, windows: _Windows, reach: int) -> Iterator[dict]:
    steps = np.frombuffer(segment["steps"], "<i4").astype(np.int64)
    begins = [0, *segment["ends"][:-1]]
    lists = {windows.vocabulary[t]: (a, b)
             for t, a, b in zip(segment["terms"], begins, segment["ends"]) if t in windows.vocabulary}
    counts = np.zeros(len(windows.vocabulary) + 1, np.int64)
    for term, (a, b) in lists.items():
        counts[term] = b - a
    counts[-1] = np.iinfo(np.int64).max  # no word: never the rarest, never missing
    decoded: dict[int, np.ndarray] = {}

    def positions(term: int) -> np.ndarray:
        if term not in decoded:
            a, b = lists[term]
            decoded[term] = np.cumsum(steps[a:b])
        return decoded[term]

    starts = np.array(segment["starts"])
    n_docs = len(segment["doc_ids"])
    spans: list[list[tuple[int, int]]] = [[] for _ in range(n_docs)]
    items: list[set[str]] = [set() for _ in range(n_docs)]
    near: list[set[str]] = [set() for _ in range(n_docs)]
    frequency = counts[windows.words]
    for row in np.flatnonzero(frequency.min(axis=1) > 0) if len(frequency) else ():
        terms = windows.words[row]
        length = int((terms >= 0).sum())
        by_rarity = np.argsort(frequency[row][:length], kind="stable")
        anchor = positions(terms[by_rarity[0]])
        found = anchor - by_rarity[0]
        for offset in by_rarity[1:]:
            found = found[_among(found + offset, positions(terms[offset]))]
            if not len(found):
                break
        for start, doc in zip(found, np.searchsorted(starts, found, "right") - 1):
            spans[doc].append((int(start - starts[doc]), int(start - starts[doc]) + length))
            items[doc] |= windows.owners[row]
        close = anchor
        for offset in by_rarity[1:]:
            close = close[_close(close, positions(terms[offset]), reach)]
            if not len(close):
                break
        for doc in np.unique(np.searchsorted(starts, close, "right") - 1):
            near[doc] |= windows.owners[row]
    for i, doc_id in enumerate(segment["doc_ids"]):
        merged: list[list[int]] = []
        for start, end in sorted(set(spans[i])):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        yield {"doc_id": doc_id, "ordinal": i, "n_words": int(starts[i + 1] - starts[i] - 1),
               "spans": [{"start": a, "end": b} for a, b in merged],
               "items": sorted(items[i]), "near_items": sorted(near[i])}


def search(index: DataFrame, items: list[tuple[str | None, list[bytes]]], window: int = 10,
           reach: int = 12) -> DataFrame:
    """Occurrences of the items' windows, one row per indexed document.

    spans are the word ranges [start, end) inside exact occurrences. near_items
    are the items with a window whose words all lie at most ``reach`` words from
    its rarest one, in any order.
    """
    shared = index.sparkSession.sparkContext.broadcast(_Windows(items, window))
    schema = pa.schema([("segment", pa.int64()), ("doc_id", pa.int64()), ("ordinal", pa.int32()),
                        ("n_words", pa.int64()),
                        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string()))])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                segment = batch.slice(i, 1).to_pylist()[0]
                rows = [{"segment": segment["segment"], **row}
                        for row in _search(segment, shared.value, reach)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return index.mapInArrow(probe, f"segment bigint, {FOUND}")


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                       reach: int = 12, block_bytes: int = 16 << 20) -> DataFrame:
    """Which documents hold passages of which evaluation items, one row per document.

    Columns: doc_id, n_words, n_hit (words inside an occurrence of ``window``
    consecutive item words; a shorter item counts as a whole), n_items,
    items_sha256, contaminated, item_ids, near_item_ids. A null or empty text has
    no words and is clean; an item without words occurs nowhere. Repeated document
    rows each give a row, repeated items count once. Items are searched in blocks
    of about ``block_bytes`` of text, the most that is sent to each executor.
    """
    texts = keep(benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                                  F.col("text").cast("binary").alias("text")).distinct(), "items")
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = None
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = [(r["item_id"], words(r["text"])) for r in rows]
        vocabulary = sorted({w for _, item in items for w in item})
        index = keep(build_index(documents, vocabulary)
                     .withColumn("segment", F.monotonically_increasing_id()), "postings")
        part = search(index, items, window, reach)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        # Every block reads the same documents in the same order.
        found = found.groupBy("segment", "ordinal", "doc_id", "n_words").agg(
            *(F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
              for c in ("spans", "items", "near_items")))
        hit = F.size(F.array_distinct(F.flatten(F.transform(
            "spans", lambda s: F.sequence(s["start"], s["end"] - 1)))))
    else:
        hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        F.array_sort("items").alias("item_ids"), F.array_sort("near_items").alias("near_item_ids"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any passage of an evaluation item, with all their columns.

    Each row is judged by its own text, known by a 64-bit digest, so null and repeated ids
    are no matter, and no second copy of the documents is written.
    """
    digest = F.xxhash64("text")
    dirty = (find_contamination(documents.select(digest.alias("doc_id"), "text"), benchmark)
             .where("contaminated").select(F.col("doc_id").alias(ROW)).distinct())
    return documents.join(dirty, digest == dirty[ROW], "left_anti")
