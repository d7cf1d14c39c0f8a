"""Raw, transformed and findings zones, with row and file counts of each write.

Row counts come from an ``Observation`` attached to the write itself, so no
second pass over the data is needed; file counts come from one summary of the
written folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class WriteStats:
    typename: str
    path: str
    record_count: int
    file_count: int

    def frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([T.StructField("typename", T.StringType()),
                               T.StructField("record_count", T.LongType()),
                               T.StructField("file_count", T.LongType())])
        return spark.createDataFrame([(self.typename, self.record_count, self.file_count)],
                                     schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def make_dirs(spark: SparkSession, path: str) -> str:
    """Create ``path`` (and parents) on its file system; return it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
    return path


def count_files(spark: SparkSession, *paths: str) -> int:
    """How many data files lie under written folders, from one summary call for each.

    No file names come to the driver, and no job runs. Missing folders count as empty.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    count = 0
    for path in paths:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(conf)
        if fs.exists(folder):
            # Spark leaves one marker beside what it has written.
            marker = fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))
            count += fs.getContentSummary(folder).getFileCount() - int(marker)
    return count


def by_folder(df: DataFrame, *keys: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Deal rows out for a write that makes a folder for each value of ``keys``.

    Each folder is filled by one task, so it gets one file, and different folders are written at
    the same time. Only folders with more than ``rows_per_file`` rows are split over several
    tasks. ``df`` is read twice, so it should be a stored table or a cheap scan.
    """
    spark = df.sparkSession
    sizes = df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("_rows"))
    total = sizes.agg(F.sum("_rows")).first()[0] or 0
    tasks = max(2 * spark.sparkContext.defaultParallelism, total // rows_per_file)
    if total <= rows_per_file:
        return df.repartition(tasks, *keys)
    # At most total / rows_per_file folders are that large.
    large = F.broadcast(sizes.where(F.col("_rows") > rows_per_file))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    part = F.pmod(F.xxhash64(*df.columns), F.ceil(F.col("_rows") / rows_per_file))
    return (df.join(large, same, "left").withColumn("_part", F.coalesce(part, F.lit(0)))
            .repartition(tasks, *keys, "_part").select(df.columns))


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _require_root(spark: SparkSession, root: str) -> None:
    if not path_exists(spark, root):
        raise FileNotFoundError(f"output root does not exist: {root}")


def write_raw(df: DataFrame, root: str, typename: str) -> WriteStats:
    """Land ``df`` as ``root/raw/<typename>`` Parquet, replacing the previous landing.

    The root must exist. Empty input still replaces the dataset (with no rows).
    """
    spark = df.sparkSession
    _require_root(spark, root)
    path = f"{root.rstrip('/')}/raw/{typename}"
    observed, obs = _observed(df, f"raw_{typename}")
    observed.write.mode("overwrite").parquet(path)
    rows = int(obs.get.get("rows", 0))
    return WriteStats(typename, path, rows, count_files(spark, path))


def write_entities(df: DataFrame, root: str, typename: str,
                   max_records_per_file: int = 1_000_000) -> WriteStats:
    """Write nested entities as JSON Lines to ``root/transformed/<typename>``.

    Null fields are written as null, not dropped; a rerun overwrites.
    """
    spark = df.sparkSession
    _require_root(spark, root)
    path = f"{root.rstrip('/')}/transformed/{typename}"
    observed, obs = _observed(df, f"entities_{typename}")
    (observed.write.mode("overwrite")
     .option("ignoreNullFields", False)
     .option("maxRecordsPerFile", max_records_per_file)
     .json(path))
    rows = int(obs.get.get("rows", 0))
    return WriteStats(typename, path, rows, count_files(spark, path))


def read_entities(spark: SparkSession, root: str, typename: str,
                  schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(f"{root.rstrip('/')}/transformed/{typename}")


def write_findings(findings: DataFrame, root: str, by_owner: bool = False) -> WriteStats:
    """Store findings as JSON chunks, on request in one folder per owner.

    Folders are named by a copy of the owner, and the owner itself stays in the
    rows: a folder name cannot tell an empty owner from a missing one. Owners are
    written in parallel, and one with very many findings by several tasks; for that,
    ``findings`` is read twice.
    """
    spark = findings.sparkSession
    if by_owner:
        findings = by_folder(findings.withColumn("owner_folder", F.col("owner")), "owner_folder")
    observed, obs = _observed(findings, "findings")
    writer = observed.write.mode("overwrite")
    (writer.partitionBy("owner_folder") if by_owner else writer).json(root)
    rows = int(obs.get.get("rows", 0))
    return WriteStats("findings", root, rows, count_files(spark, root))


def merge_findings(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Union all JSON chunks under ``root`` into one result; other files are ignored.

    Duplicates stay; order is unspecified. Folders per owner are read alike.
    """
    return (spark.read.schema(schema)
            .option("pathGlobFilter", "*.json").option("recursiveFileLookup", "true")
            .json(root))
