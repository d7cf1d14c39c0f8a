"""Deletion of passages that documents repeat line by line.

All documents, one after the other, are one long sequence of line ids. Prefix
doubling ranks its suffixes: by their first line, then by two lines, four, and so
on, each ranking made from the one before it. Suffixes of equal rank form an
interval of the suffix array whose longest common prefix has that many lines.
Prefixes of any length between are two overlapping ranked ones. An interval whose
common prefix has enough words is a repeated passage; its first occurrence stays.

Of a passage, only the shortest parts with enough words are looked up: from each of
its lines on, and up to each of its lines. Every line of a repeated passage is in
such a part, and each part occurs wherever the passage does. So a passage is found
in its whole length, whichever earlier text it agrees with for longest.

Only suffixes that still have an equal are carried on, and doubling ends when the
prefixes have enough words, so the number of passes does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaloom.llm.ordering import running_total
from metaloom.llm.tables import keep

DOCUMENT = ["doc", "content"]


def _identified(documents: DataFrame) -> DataFrame:
    """Rows with equal id and text are one document; a null id is a value like others."""
    return documents.select("doc_id", F.coalesce("doc_id", F.lit(-1)).alias("doc"),
                            F.xxhash64("doc_id", "text").alias("content"), F.col("text").cast("binary"))


def _lines(documents: DataFrame, min_words: int) -> DataFrame:
    """One row per line that has words, numbered among those of its document.

    ``need`` is how many lines from here on have ``min_words`` words (0: too few).
    ``back`` is how many lines up to here have them (0: too few, or these lines are
    already the ``need`` of their first one).
    """
    schema = pa.schema([("doc", pa.int64()), ("content", pa.int64()), ("line", pa.int64()),
                        ("high", pa.int64()), ("low", pa.int64()), ("need", pa.int64()),
                        ("back", pa.int64())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in schema]
            for doc, content, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                          batch.column(2)):
                lines = [x for x in (text.as_py() or b"").split(b"\n") if x.strip()]
                if not lines:
                    continue
                ids = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, lines)), np.int64).reshape(-1, 2)
                total = np.cumsum([0] + [len(x.split()) for x in lines])
                number = np.arange(len(lines))
                need = np.searchsorted(total, total[:-1] + min_words) - number
                need[need + number > len(lines)] = 0
                first = np.searchsorted(total, total[1:] - min_words, "right") - 1
                back = number - first + 1
                back[(first < 0) | (need[first] == back)] = 0
                for column, values in zip(columns, (np.full(len(lines), doc), np.full(len(lines), content),
                                                    number, ids[:, 0], ids[:, 1], need, back)):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in columns],
                                             schema=schema)

    return (_identified(documents).select("doc", "content", "text")
            .mapInArrow(split, ", ".join(f"{n} bigint" for n in schema.names)))


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """pos and rank of the suffixes that share their keys with another one.

    The rank is the number of these suffixes with smaller keys.
    """
    classes = suffixes.groupBy(*keys).agg(F.count("*").alias("members")).where("members > 1")
    ranks = running_total(classes, keys, F.col("members"), "new_rank")
    return keep(suffixes.join(ranks, keys).select("pos", F.col("new_rank").alias("rank")), "ranks")


def repeated_runs(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of lines that occurred before: doc, content, first_line, n_lines.

    Each run has at least ``min_words`` words, and no more lines than that takes.
    Runs overlap; together they cover every longer run that occurred before.
    Documents count in the order of their ids; lines without words do not count.
    """
    lines = keep(_lines(documents, min_words).distinct(), "lines")
    docs = running_total(lines.groupBy(*DOCUMENT).agg(F.count("*").alias("n_lines")), DOCUMENT,
                         F.col("n_lines"), "start")
    placed = keep(lines.join(docs, DOCUMENT).withColumn("pos", F.col("start") + F.col("line")), "placed")
    starts = (placed.where("need > 0").select("pos", "need").union(
        placed.where("back > 0").select(F.col("pos") - F.col("back") + 1, "back")))
    longest = starts.agg(F.max("need")).first()[0] or 0

    ranks = _ranked(placed.select("pos", "high", "low"), ["high", "low"])
    length, found = 1, None
    while length <= longest:
        ends = ranks.select((F.col("pos") + length).alias("end"), F.col("rank").alias("rest"))
        prefixes = (starts.where((F.col("need") >= length) & (F.col("need") < 2 * length))
                    .join(ranks, "pos").withColumn("end", F.col("pos") + F.col("need")).join(ends, "end"))
        # Both sides of the next join are read from tables, so that Spark can split a passage with many copies.
        prefixes = keep(prefixes.select("pos", "need", "rank", "rest"), "prefixes")
        firsts = keep(prefixes.groupBy("need", "rank", "rest").agg(F.min("pos").alias("first")), "firsts")
        # Written each time, or the plan of all passes together would fill the driver.
        copies = keep(prefixes.join(firsts, ["need", "rank", "rest"]).where("pos > first")
                      .select("pos", "need"), "copies")
        found = copies if found is None else found.union(copies)
        if 2 * length <= longest:
            # Both halves must lie in one document.
            inside = placed.select("pos", (F.col("start") + F.col("n_lines") - F.col("pos")).alias("left"))
            after = ranks.select((F.col("pos") - length).alias("pos"), F.col("rank").alias("rest"))
            ranks = _ranked(ranks.join(after, "pos").join(inside.where(F.col("left") >= 2 * length), "pos")
                            .select("pos", "rank", "rest"), ["rank", "rest"])
        length *= 2
    if found is None:
        return placed.select(*DOCUMENT, F.col("line").alias("first_line"), F.col("need").alias("n_lines")).limit(0)
    return (found.join(placed.select(*DOCUMENT, "pos", "line"), "pos")
            .select(*DOCUMENT, F.col("line").alias("first_line"), F.col("need").alias("n_lines")))


def delete_repeated_runs(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Every document without the passages that earlier ones have: doc_id, text, n_deleted.

    A passage is a run of whole lines with ``min_words`` words or more; n_deleted is
    the number of lines deleted. All other lines stay as they are, empty ones too.
    Null text stays null. Rows that repeat a document are treated alike, so the
    first document with a passage keeps it in each of its rows.
    """
    runs = (repeated_runs(documents, min_words).groupBy(*DOCUMENT)
            .agg(F.collect_list(F.struct("first_line", "n_lines")).alias("runs")))
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_deleted", pa.int64())])

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                n_deleted = 0
                if runs:
                    gone = {run["first_line"] + i for run in runs for i in range(run["n_lines"])}
                    n_deleted, number, kept = len(gone), 0, []
                    for line in text.split(b"\n"):
                        has_words = bool(line.strip())
                        if not has_words or number not in gone:
                            kept.append(line)
                        number += has_words
                    text = b"\n".join(kept)
                rows.append((doc_id, None if text is None else text.decode(), n_deleted))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    return (_identified(documents).join(runs, DOCUMENT, "left").select("doc_id", "text", "runs")
            .mapInArrow(delete, "doc_id bigint, text string, n_deleted bigint"))
