"""Packing of documents into training sequences of several permitted lengths.

Pieces are packed in blocks of some ten thousand, chosen by hash, so that blocks
are alike and no task sees more than one. In a block the pieces are placed from the
longest to the shortest, each in the open bin with the least room that still holds
it. If there is none, a bin is opened, of the permitted length that costs least per
token it could hold of the pieces left. At the end each bin shrinks to the smallest
length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaloom.llm.tables import keep
from metaloom.llm.tokens import word_encoder

CAPACITIES = (2048, 4096, 8192)
PLACED = ("doc_id string, piece int, first_token bigint, n_tokens bigint, bin_id bigint, "
          "bin_offset bigint, capacity bigint")


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and n_tokens of whole texts, one end mark included."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            sizes = [len(encoder.encode(t.as_py())) // encoder.dtype.itemsize + 1
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())],
                                             schema=schema)

    return (documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
            .mapInArrow(count, "doc_id bigint, n_tokens bigint"))


def bin_cost(capacity: int, quadratic_at: int = 32768) -> float:
    """Work for a sequence: linear, plus attention that doubles it at ``quadratic_at``."""
    return capacity * (1 + capacity / quadratic_at)


def _filled(lengths: list[int], left: dict[int, int], capacity: int) -> int:
    """Tokens that a new bin could hold: the longest piece that fits, until none does."""
    room, at = capacity, len(lengths)
    while at := bisect_right(lengths, room, 0, at):
        longest = lengths[at - 1]
        room -= min(left[longest], room // longest) * longest
        at -= 1
    return capacity - room


def pack(sizes: np.ndarray, capacities: tuple[int, ...] = CAPACITIES) -> list[tuple[int, list[int]]]:
    """Bins as (capacity, indices into ``sizes``); no size may exceed the largest capacity."""
    left = Counter(sizes.tolist())
    lengths = sorted(left)
    capacities = tuple(sorted(capacities))
    bins: list[list[int]] = []
    used: list[int] = []
    rooms: list[tuple[int, int]] = []  # of the open bins, with their numbers
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = lengths[-1]
        at = bisect_left(rooms, (size, 0))
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room = min((c for c in capacities if c >= size),
                       key=lambda c: (bin_cost(c) / _filled(lengths, left, c), c))
            number = len(bins)
            bins.append([])
            used.append(0)
        bins[number].append(i)
        used[number] += size
        if room > size:
            insort(rooms, (room - size, number))
        left[size] -= 1
        if not left[size]:
            lengths.pop()
    return [(next(c for c in capacities if c >= n), members) for n, members in zip(used, bins)]


def pack_documents(lengths: DataFrame, capacities: tuple[int, ...] = CAPACITIES,
                   block_pieces: int = 20_000) -> DataFrame:
    """Place every token of every document into a bin.

    ``lengths`` holds doc_id and n_tokens. Documents longer than the largest
    capacity are cut into pieces of that size. One row per piece: doc_id, piece,
    first_token (in the document), n_tokens, bin_id, bin_offset, capacity. Null or
    zero lengths take no room and give no row; repeated rows are packed each.
    """
    largest = max(capacities)
    pieces = keep(
        lengths.where("n_tokens > 0")
        .select("doc_id", F.col("n_tokens").alias("all"), F.explode(F.sequence(
            F.lit(0), ((F.col("n_tokens") - 1) / largest).cast("int"))).alias("piece"))
        .select("doc_id", "piece", (F.col("piece") * F.lit(largest).cast("bigint")).alias("first_token"),
                F.least(F.lit(largest), F.col("all") - F.col("piece") * largest)
                .cast("bigint").alias("n_tokens")), "pieces")
    blocks = pieces.count() // block_pieces + 1

    def place(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["n_tokens", "doc_id", "piece"], ascending=False, ignore_index=True)
        number = int(block["block"].iloc[0]) << 32
        out = np.zeros((len(block), 3), np.int64)
        for n, (capacity, members) in enumerate(pack(block["n_tokens"].to_numpy(), capacities)):
            before = 0
            for i in members:
                out[i] = number + n, before, capacity
                before += int(block["n_tokens"].iat[i])
        block[["bin_id", "bin_offset", "capacity"]] = out
        return block.drop(columns="block")

    # A random share, not the id: repeated ids must not fill one block.
    block = F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(blocks))
    # As text, since pandas has no 64-bit integers with nulls.
    placed = (pieces.withColumn("doc_id", F.col("doc_id").cast("string")).withColumn("block", block)
              .groupBy("block").applyInPandas(place, PLACED))
    return placed.withColumn("doc_id", F.col("doc_id").cast("bigint"))
