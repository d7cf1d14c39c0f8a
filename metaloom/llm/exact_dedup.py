"""Exact deduplication that no single popular text can slow down.

Texts are equal when they are the same after white space is deleted. Equal texts
are combined three times: within each task, then across tasks in ``salts``
separate groups per digest, then across those groups. The grouping key always
holds the full content beside its digest, so no stage trusts the digest alone,
and a text that makes up a third of the corpus reaches the last stage as at most
``salts`` rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaloom.llm.tables import ROW, keep, numbered

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Above every doc_id, so that a longer text outranks any id.
ID_RANGE = Decimal(10) ** 19


def _keyed(documents: DataFrame, name: str = "doc_id") -> DataFrame:
    """Content and rank of each document; ``keep_id`` is what column ``name`` calls it."""
    text = F.coalesce(F.col("text"), F.lit(""))
    content = F.regexp_replace(text, WHITE_SPACE, "")
    rank = (F.length(text).cast("decimal(10,0)") * F.lit(ID_RANGE)
            - F.coalesce(F.col("doc_id"), F.lit(0)).cast("decimal(19,0)"))
    return (documents.select(F.col(name).alias("keep_id"), rank.alias("rank"), content.alias("content"))
            .withColumn("digest", F.sha2("content", 256))
            .withColumn("check", F.xxhash64("content")))


def _combine(rows: DataFrame, size: Column, *keys: str) -> DataFrame:
    return rows.groupBy("digest", "check", "content", *keys).agg(
        F.max_by("keep_id", "rank").alias("keep_id"), F.max("rank").alias("rank"),
        F.sum(size).alias("group_size"))


def _groups(keyed: DataFrame, salts: int) -> DataFrame:
    """One row per text, with the keep_id of the copy that stays."""
    # The partial aggregate of the first grouping is the combine within a task.
    by_salt = _combine(keyed.withColumn("salt", F.spark_partition_id() % salts), F.lit(1), "salt")
    return _combine(by_salt, F.col("group_size")).drop("rank", "content")


def deduplicate(documents: DataFrame, salts: int = 16) -> DataFrame:
    """Return one row per document saying which copy of its text stays.

    Columns: doc_id, keep_id, group_size, kept, text_sha256. The copy with the
    most code points stays, and of those the one with the smallest doc_id. Null
    text counts as empty text; empty texts are equal to each other. Rows that
    repeat a doc_id each give a row. Other columns are ignored.
    """
    keyed = _keyed(documents)
    return (keyed.select(F.col("keep_id").alias("doc_id"), "digest", "check")
            .join(_groups(keyed, salts), ["digest", "check"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_copies(documents: DataFrame, salts: int = 16) -> DataFrame:
    """One document of each text, with all its columns.

    The same copy stays as in ``deduplicate``, but as a row: a text whose doc_id is
    null or belongs to other rows too stays once as well.
    """
    rows = numbered(documents)
    # Written, so that a repeated task can't choose another one of equal rows.
    kept = keep(_groups(_keyed(rows, ROW), salts).select(F.col("keep_id").alias(ROW)), "kept")
    return rows.join(kept, ROW, "left_semi").select(documents.columns)
