import os

import pytest
from pyspark.sql import functions as F

from metaloom.operators import entities as ent
from metaloom.schemas import FINDING, SRC_TABLES
from metaloom.sinks.zones import (by_folder, count_files, merge_findings, read_entities, write_entities,
                                  write_findings, write_raw)


def test_write_raw_needs_root_and_replaces(spark, scratch):
    df = spark.createDataFrame([("def", "s", "t", "VIEW", None, None, None, None, "")] * 3, SRC_TABLES)
    with pytest.raises(FileNotFoundError):
        write_raw(df, f"{scratch}/missing", "table")
    stats = write_raw(df, scratch, "table")
    assert stats.record_count == 3 and stats.file_count >= 1
    assert spark.read.parquet(f"{scratch}/raw/table").count() == 3
    empty = write_raw(df.limit(0), scratch, "table")
    assert empty.record_count == 0
    assert spark.read.schema(SRC_TABLES).parquet(f"{scratch}/raw/table").count() == 0


def test_write_entities_keeps_nulls(spark, scratch):
    cols = spark.createDataFrame(
        [("def", "s", None, "c", 1, "YES", "int", "NO")],
        "table_catalog string, table_schema string, table_name string, column_name string, "
        "ordinal_position long, is_nullable string, data_type string, is_autoincrement string")
    entities = ent.column_entities(cols, ent.RunContext("conn"))
    stats = write_entities(entities, scratch, "COLUMN")
    assert stats.record_count == 1
    text = spark.read.text(f"{scratch}/transformed/COLUMN").first()[0]
    assert '"tableName":null' in text and '"qualifiedName":null' in text
    back = read_entities(spark, scratch, "COLUMN", entities.schema)
    assert back.collect() == entities.collect()


def test_findings_round_trip_ignores_other_files(spark, scratch):
    rows = [("g1", "q1", "n1", "Table", "u1"), ("g2", "q2", "n2", "View", "u1"),
            ("g1", "q1", "n1", "Table", "u1"), ("g3", "q3", "n3", "Table", "1234")]
    findings = spark.createDataFrame(rows, FINDING)
    stats = write_findings(findings, f"{scratch}/f")
    assert stats.record_count == 4
    with open(os.path.join(scratch, "f", "notes.txt"), "w") as fh:
        fh.write("not a findings chunk\n")
    back = merge_findings(spark, f"{scratch}/f", FINDING)
    assert sorted(tuple(r) for r in back.select(*FINDING.fieldNames()).collect()) == sorted(rows)


def test_files_are_counted_without_markers(spark, scratch):
    path = f"{scratch}/parts"
    # Partition values with characters that folder names escape, made up for the test.
    rows = spark.range(200).withColumn("k", F.concat(F.lit("a:b %/"), (F.col("id") % 20).cast("string")))
    by_folder(rows, "k").write.partitionBy("k").json(path)
    assert count_files(spark, path) == 20
    assert count_files(spark, path, f"{scratch}/missing", path) == 40


def test_only_large_folders_are_split(spark, scratch):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 2 == 0, F.col("id") % 10).alias("k"))
    by_folder(rows, "k", rows_per_file=150).write.partitionBy("k").parquet(scratch + "/t")
    files = {k: count_files(spark, f"{scratch}/t/k={k}") for k in (0, 2, 4, 6, 8, "__HIVE_DEFAULT_PARTITION__")}
    assert 1 < files.pop("__HIVE_DEFAULT_PARTITION__") <= 4 and set(files.values()) == {1}
    assert spark.read.parquet(scratch + "/t").select("id", "k").exceptAll(rows).count() == 0


@pytest.mark.parametrize("by_owner", [False, True])
def test_findings_keep_an_empty_owner(spark, scratch, by_owner):
    rows = [("g1", "q1", "n1", "Table", ""), ("g2", "q2", "n2", "View", None), ("g3", "q3", "n3", "View", "a/b")]
    write_findings(spark.createDataFrame(rows, FINDING), f"{scratch}/f", by_owner)
    back = merge_findings(spark, f"{scratch}/f", FINDING).select(*FINDING.fieldNames())
    assert sorted(map(tuple, back.collect())) == rows
