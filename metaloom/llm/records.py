"""Token ids as length-delimited binary records, with an offset index.

A file is a run of records in ascending doc_id order. A record is

    8 bytes  length n of the payload, unsigned little-endian
    4 bytes  masked CRC-32 of those 8 bytes
    n bytes  payload: 1 byte width of an id (plus 128 if doc_id is null),
             8 bytes doc_id, then the ids, little-endian
    4 bytes  masked CRC-32 of the payload
    1 byte   line feed

A checksum is masked by rotating it and adding a constant, so that a checksum of
data that itself holds checksums stays meaningful. Records go through Spark's own
file writer: output is committed per task, to any store that Spark can write.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metaloom.llm.tokens import word_encoder

NO_ID = 128
INDEX = ("file string, offset bigint, n_bytes bigint, doc_id bigint, n_tokens bigint, "
         "tokens_before bigint, ids_crc32 bigint")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    payload = struct.pack("<Bq", width | (NO_ID if doc_id is None else 0), doc_id or 0) + ids
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload,
                     struct.pack("<I", masked_crc(payload)), b"\n"))


def unframe(content: bytes, offset: int) -> tuple[int | None, np.ndarray, int]:
    """The doc_id and ids of the record at ``offset``, and where the next one starts."""
    length, crc = struct.unpack_from("<QI", content, offset)
    if masked_crc(content[offset:offset + 8]) != crc:
        raise ValueError(f"damaged record length at byte {offset}")
    end = offset + 12 + length
    payload = content[offset + 12:end]
    if len(payload) < length or content[end:end + 4] != struct.pack("<I", masked_crc(payload)):
        raise ValueError(f"damaged record at byte {offset}")
    flags, doc_id = struct.unpack_from("<Bq", payload)
    return (None if flags & NO_ID else doc_id,
            np.frombuffer(payload, f"<u{flags & ~NO_ID}", offset=9), end + 5)


def write_records(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode whole texts and write them to ``folder`` in ascending doc_id order.

    ``tokenizer`` is the JSON text of a tokenizer that drops white space.
    ``end_id`` closes each document; null text counts as empty and gives that id
    alone. Repeated rows each give a record.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    schema = pa.schema([("record", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            records = [frame(doc_id, encoder.encode(text.as_py()) + end, encoder.dtype.itemsize)
                       for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))]
            # The writer ends each row with the line feed that closes a record.
            yield pa.RecordBatch.from_arrays([pa.array([r[:-1] for r in records], pa.binary())],
                                             schema=schema)

    (documents.select("doc_id", F.col("text").cast("binary"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "record binary").select(F.col("record").cast("string"))
     .write.text(folder, lineSep="\n"))


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def index_records(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record lies, from the files themselves; every checksum is verified.

    Columns: file, offset and n_bytes (to seek and read one record), doc_id,
    n_tokens, tokens_before (in the same file) and ids_crc32 (of the ids as
    unsigned 32-bit integers).
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                content, offset, before, rows = content.as_py(), 0, 0, []
                while offset < len(content):
                    doc_id, ids, after = unframe(content, offset)
                    rows.append((path, offset, after - offset, doc_id, len(ids), before,
                                 zlib.crc32(ids.astype("<u4").tobytes())))
                    offset, before = after, before + len(ids)
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema([("file", pa.string()), *((n, pa.int64()) for n in (
        "offset", "n_bytes", "doc_id", "n_tokens", "tokens_before", "ids_crc32"))])
    return _files(spark, folder).mapInArrow(scan, INDEX)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' ids as written: doc_id, ids."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int64()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(1):
                content, offset = content.as_py(), 0
                while offset < len(content):
                    doc_id, ids, offset = unframe(content, offset)
                    yield pa.RecordBatch.from_pylist([{"doc_id": doc_id, "ids": ids.tolist()}], schema)

    return _files(spark, folder).mapInArrow(scan, "doc_id bigint, ids array<bigint>")


def token_starts(index: DataFrame) -> DataFrame:
    """The index with ``start``: how many ids of all files come before each record."""
    in_order = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (index.groupBy("file").agg(F.sum("n_tokens").alias("in_file"))
             .select("file", F.coalesce(F.sum("in_file").over(in_order), F.lit(0)).alias("earlier")))
    return (index.join(files, "file")
            .withColumn("start", F.col("earlier") + F.col("tokens_before")).drop("earlier"))
