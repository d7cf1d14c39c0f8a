"""The corpus operators as jobs over a folder of tables.

Each job takes a session and a folder with one Parquet dataset per table
(``documents``, ``benchmark``, ``labels``, ``pages``) and returns its whole result.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaloom.llm import (credentials, decontaminate, exact_dedup, extraction, line_dedup, near_dedup, packing, quality,
                          records)
from metaloom.llm.tables import keep, read
from metaloom.session import run_folder

TOKENIZER = "word_bpe_49k.json"


def tokenizer_definition(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The JSON text of a tokenizer in ``folder`` (default: $TOKENIZER_DIR)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation passages of ten words or more in training documents."""
    return decontaminate.find_contamination(read(spark, tables_dir, "documents"),
                                            read(spark, tables_dir, "benchmark"))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens go in sequences of 2048, 4096 and 8192 tokens."""
    lengths = packing.count_tokens(read(spark, tables_dir, "documents"),
                                   tokenizer_definition(tokenizer_dir))
    return packing.pack_documents(lengths)


def deduplicate_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of each text stays, white space aside."""
    return exact_dedup.deduplicate(read(spark, tables_dir, "documents"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 in 100 of their four-word sequences."""
    return near_dedup.find_near_duplicates(read(spark, tables_dir, "documents"), length=4)


def write_token_records(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token records; return each one's place and checksum."""
    folder = run_folder(spark, "records")
    records.write_records(read(spark, tables_dir, "documents"), folder,
                          tokenizer_definition(tokenizer_dir))
    index = records.token_starts(keep(records.index_records(spark, folder), "record_index"))
    return index.select("doc_id", F.col("start").cast("bigint"), "n_tokens", "ids_crc32",
                        "file", "offset", "n_bytes")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return quality.score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_text(read(spark, tables_dir, "pages"))


def delete_repeated_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages of 50 words or more that earlier ones have."""
    return line_dedup.delete_repeated_runs(read(spark, tables_dir, "documents"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each look, and where all of them stand."""
    def spans(secrets: Column) -> Column:
        return F.concat_ws(",", F.transform(secrets, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    secrets = F.col("secrets")
    by_looks = F.filter(secrets, lambda s: s["kind"].isin(*credentials.LOOKS))
    return credentials.find_secrets(read(spark, tables_dir, "documents")).select(
        "doc_id", *map(count, credentials.LOOKS), F.sha2(spans(by_looks), 256).alias("base_sha256"),
        spans(secrets).alias("spans"), "secrets")
