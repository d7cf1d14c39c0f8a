"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and writes what it
returns, so a lost stage is repeated from its input alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metaloom.llm import decontaminate, exact_dedup, near_dedup, packing, quality
from metaloom.llm.jobs import tokenizer_definition
from metaloom.llm.tables import keep, read


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that both views of the quality classifier together accept."""
    return quality.drop_poor(docs, read(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the evaluation items."""
    return decontaminate.drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document's tokens go in the training sequences."""
    return packing.pack_documents(packing.count_tokens(docs, tokenizer_definition()))


STAGES = [
    ("quality classifier", drop_poor),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
