"""Near-duplicate documents by fast similarity sketches.

A sketch has one bin per coordinate. In each of the first rounds every shingle is
hashed to one bin and leaves its value there if that is the smallest; a value of
an earlier round always beats one of a later round. Once all bins are full the
sketch is done, which takes a long document one round or two. As many final
rounds as there are bins send all shingles to one given bin each, so every
coordinate fills, and the share of equal coordinates is concentrated around the
Jaccard similarity as if all coordinates were independent.

Bands of coordinates propose pairs; the full shingle sets confirm them. Documents
with the same set are one node from the start. Of each band's bucket, every
member is first compared with the smallest one. What that joins needs no further
comparison; then the members of a bucket outside of its largest component are
compared with all others, block by block, so no proposed link between different
components is left out. Sketches and parity maps are compared inside the tasks, and
only pairs that they leave open become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaloom.functions.joins import own_shuffle
from metaloom.llm.components import connected
from metaloom.llm.tables import ROW, keep, numbered

ROWS = 5
BANDS = 32

# Five and a half standard deviations of the share of equal coordinates.
SLACK = 18

# Bits of a set's parity map.
PARITY = 2048

# Members of a bucket on each side of a comparison.
BLOCK = 1024

# Bits of the map of wanted documents.
SLOTS = 1 << 25
SKETCH = "doc_id bigint, n_shingles bigint, set_id binary, prints binary, parity binary, bands array<bigint>"


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes | None, length: int) -> np.ndarray:
    """The sorted distinct hashes of a text's word sequences of ``length`` words.

    A-Z is lower-cased and words end at ASCII white space. A text with fewer words
    has its whole sequence as the one shingle; without words there is none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < length:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - length + 1
    found = hashed[:n]
    for i in range(1, length):
        found = _mix(found) + hashed[i:i + n]
    return np.unique(found)


@lru_cache(maxsize=4)
def _seeds(bins: int) -> np.ndarray:
    return _mix(np.arange(1, 2 * bins + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def sketch(found: np.ndarray, bins: int) -> np.ndarray:
    """The similarity sketch of a non-empty set of 64-bit hashes."""
    out = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    empty = np.ones(bins, bool)
    for i, seed in enumerate(_seeds(bins)):
        value = _mix(found ^ seed)
        if i < bins:
            # The high half picks the bin, the low half is the value.
            target = ((value >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
            value = (value & np.uint64(0xFFFFFFFF)) | np.uint64(i << 32)
            free = empty[target]
            np.minimum.at(out, target[free], value[free])
            empty[target] = False
        elif empty[i - bins]:
            out[i - bins] = (value.min() & np.uint64(0xFFFFFFFF)) | np.uint64(i << 32)
            empty[i - bins] = False
        if not empty.any():
            break
    return out


def parity(found: np.ndarray) -> bytes:
    """A bit map of which hash slots hold an odd number of the set's members.

    Each slot in which two maps differ proves one member that the sets do not share.
    """
    counts = np.bincount((found % np.uint64(PARITY)).astype(np.int64), minlength=PARITY)
    return np.packbits(counts & 1).tobytes()


def _may_link(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], percent: int) -> np.ndarray:
    """Which pairs of rows (set size, sketch, parity map) may be similar enough.

    Sketches rule a pair out when ``SLACK`` fewer in 100 coordinates agree than a
    pair at the limit shows on average; parity maps when they prove more unshared
    members than the limit allows, which never errs.
    """
    (size_a, prints_a, parity_a), (size_b, prints_b, parity_b) = left, right
    unshared = np.bitwise_count(parity_a ^ parity_b).sum(axis=1, dtype=np.int64)
    return (((prints_a == prints_b).mean(axis=1) * 100 >= percent - SLACK)
            & (unshared * (100 + percent) <= (100 - percent) * (size_a + size_b)))


def _matrix(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    """A column of equally long binary values as rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _bands(coordinates: np.ndarray) -> np.ndarray:
    key = np.arange(BANDS, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, ROWS).T:
        key = _mix(key + np.uint64(0x9E3779B97F4A7C15)) ^ _mix(column)
    return key.view(np.int64)


def sketch_documents(documents: DataFrame, length: int) -> DataFrame:
    """Per document: set size, set digest, one byte of each coordinate, parity map, band keys."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()),
                        ("prints", pa.binary()), ("parity", pa.binary()),
                        ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingles(text.as_py(), length)
                row = {"doc_id": doc_id, "n_shingles": len(found)}
                if len(found):
                    coordinates = sketch(found, ROWS * BANDS)
                    row |= {"set_id": xxhash.xxh3_128_digest(found.tobytes()),
                            "prints": _mix(coordinates).astype(np.uint8).tobytes(),
                            "parity": parity(found), "bands": _bands(coordinates)}
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
            .mapInArrow(run, SKETCH))


def _alike(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, kept = None, np.empty(0, np.uint64)
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            good = []
            for i in range(batch.num_rows):
                if b[i] != last:
                    last, kept = b[i], shingles(batch.column(3)[i].as_py(), length)
                other = shingles(batch.column(2)[i].as_py(), length)
                if min(len(kept), len(other)) * 100 < percent * max(len(kept), len(other)):
                    continue
                common = len(np.intersect1d(kept, other, assume_unique=True))
                if 100 * common >= percent * (len(kept) + len(other) - common):
                    good.append(i)
            yield pa.RecordBatch.from_arrays([pa.array([a[i] for i in good], pa.int64()),
                                              pa.array([b[i] for i in good], pa.int64())], schema=schema)

    # Joined by b last: rows that share b arrive together.
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(confirm, "a bigint, b bigint"))


def _promising(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Drop pairs that set sizes, sketches or parity maps rule out."""
    side = nodes.select("doc_id", "n_shingles", "prints", "parity")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = ((batch[f"n_{x}"].to_numpy(), _matrix(batch[f"prints_{x}"], np.uint8),
                            _matrix(batch[f"parity_{x}"], np.uint64)) for x in "ab")
            good = pa.array(_may_link(left, right, percent))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], schema=schema).filter(good)

    return (pairs.join(side.toDF("a", "n_a", "prints_a", "parity_a"), "a")
            .join(side.toDF("b", "n_b", "prints_b", "parity_b"), "b")
            .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            .mapInArrow(compare, "a bigint, b bigint"))


def _crossed(members: DataFrame) -> DataFrame:
    """Members of buckets, dealt out so that each meets every stray of its bucket in one place.

    Strays are the members outside of the bucket's ``largest`` component. Blocks of
    members (x) are crossed with blocks of strays (y). With few strays, the other
    members are not copied at all.
    """
    def blocks(count: str) -> Column:
        return F.ceil(F.col(count) / BLOCK).cast("int")

    def one(count: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), blocks(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), blocks(count) - 1))

    def placed(rows: DataFrame, x: Column, y: Column, stray: bool) -> DataFrame:
        return (rows.withColumn("x", x).withColumn("y", y)
                .select("band", "x", "y", F.lit(stray).alias("stray"), "doc_id", "component",
                        "n_shingles", "prints", "parity"))

    return (placed(members, one("size"), every("n_strays"), False)
            .union(placed(members.where("component <> largest"), every("size"), one("n_strays"), True)))


def _still_apart(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of a bucket in different components that nothing rules out yet.

    ``members`` has band, size (of the bucket), largest (its largest component), n_strays
    (members outside of that), doc_id, component, n_shingles, prints and parity.
    """
    met = _crossed(members).repartition("band", "x", "y").sortWithinPartitions("band", "x", "y")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def pairs(group: pa.Table) -> pa.RecordBatch:
        stray, ids, component, size = (group[c].to_numpy() for c in ("stray", "doc_id", "component", "n_shingles"))
        sides = size, _matrix(group["prints"], np.uint8), _matrix(group["parity"], np.uint64)
        left, right = np.flatnonzero(~stray), np.flatnonzero(stray)
        apart = component[left][:, None] != component[right]
        apart &= (np.minimum(size[left][:, None], size[right]) * 100
                  >= np.maximum(size[left][:, None], size[right]) * percent)
        i, j = np.nonzero(apart)
        i, j = left[i], right[j]
        alike = np.concatenate([_may_link(tuple(x[i[k:k + 4096]] for x in sides),
                                          tuple(x[j[k:k + 4096]] for x in sides), percent)
                                for k in range(0, max(1, len(i)), 4096)])
        i, j = i[alike], j[alike]
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(ids[i], ids[j])),
                                           pa.array(np.minimum(ids[i], ids[j]))], schema=schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            keys = np.stack([rows[c].to_numpy() for c in ("band", "x", "y")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            # The last group may go on in the next batch.
            for start, end in zip(np.append(0, cuts[:-1]), cuts):
                yield pairs(rows.slice(start, end - start))
            waiting = rows.slice(cuts[-1] if len(cuts) else 0)
        if waiting is not None and len(waiting):
            yield pairs(waiting)

    return met.mapInArrow(compare, "a bigint, b bigint").distinct()


def _texts_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of the ``wanted`` ids (doc_id), without moving most of the others.

    A bit map of ``SLOTS`` hashed ids, at most 8 MB however many are wanted, goes
    to every task and lets few other documents through to the join.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {SLOTS}) % 64 AS int))")
    bits = (wanted.select(F.floor(slot / 64).alias("part"), bit.alias("bit"))
            .groupBy("part").agg(F.bit_or("bit").alias("bits")))
    likely = (texts.withColumn("part", F.floor(slot / 64)).join(F.broadcast(bits), "part")
              .where(F.col("bits").bitwiseAND(bit) != 0))
    return likely.select(texts.columns).join(wanted, "doc_id").dropDuplicates(["doc_id"])


def find_near_duplicates(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the component of near-duplicates it belongs to.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id that links
    reach), kept (it is that document). Two documents are linked when ``percent``
    in 100 of their distinct ``length``-word shingles are common to both. Null texts
    and texts without words have no shingles and are linked with nothing. Rows that
    repeat a doc_id are one node; each gives a row. A null doc_id is its own
    component (null) and stays.
    """
    sketches = keep(sketch_documents(documents, length), "sketches")
    full = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = own_shuffle(full.groupBy("set_id").agg(F.min("doc_id").alias("node")), "set_id")
    members = full.select("doc_id", "set_id").join(classes, "set_id").select("doc_id", "node")
    nodes = keep(full.join(classes.select(F.col("node").alias("doc_id"), "set_id"),
                           ["doc_id", "set_id"], "left_semi"), "nodes")

    banded = nodes.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"))
    banded = keep(banded.join(own_shuffle(buckets.where("b < last").drop("last"), "band"), "band"), "buckets")
    stars = keep(_promising(banded.where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct(),
                            nodes, percent), "pairs")
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select("a").union(pairs.select("b")).distinct().toDF("doc_id")
        found = keep(_texts_of(texts, wanted), "texts")
        return keep(_alike(pairs, found, length, percent), "links")

    links = confirmed(stars)
    joined = connected(links)

    # Pairs of a bucket whose members are still apart.
    labelled = (banded.join(joined, banded["doc_id"] == joined["node"], "left")
                .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    mixed = (labelled.groupBy("band", "component").agg(F.count("*").alias("n"))
             .groupBy("band").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("size"))
             .where("largest.n < size")
             .select("band", "size", (F.col("size") - F.col("largest.n")).alias("n_strays"),
                     F.col("largest.component").alias("largest")))
    members_apart = (labelled.join(own_shuffle(mixed, "band"), "band")
                     .join(nodes.select("doc_id", "n_shingles", "prints", "parity"), "doc_id"))
    rest = keep(_still_apart(members_apart, percent).join(stars, ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        joined = connected(links.union(confirmed(rest)))

    component = (members.join(joined, "node", "left")
                 .select("doc_id", F.coalesce("component", "node").alias("component_id")).distinct())
    found = sketches.select("doc_id", "n_shingles").join(component, "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                        F.coalesce(F.coalesce("component_id", "doc_id") == F.col("doc_id"), F.lit(True))
                        .alias("kept"))


def drop_near_duplicates(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, with all its columns: the one with the smallest doc_id.

    Rows are compared as such, so those with a null or repeated doc_id are judged by
    their own text. A null doc_id counts as larger than all others.
    """
    rows = numbered(documents)
    found = find_near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), length, percent)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    kept = (found.select(F.col("doc_id").alias(ROW), "component_id").join(rows.select(ROW, "doc_id"), ROW)
            .groupBy("component_id").agg(F.min(order).alias("first")).select(f"first.{ROW}"))
    return rows.join(kept, ROW, "left_semi").select(documents.columns)
