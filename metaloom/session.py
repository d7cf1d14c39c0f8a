"""Session settings and the shared work folder.

Jobs that write intermediate or output datasets place them under a folder that
every executor can reach. That folder is read from the session: an explicit
``spark.metaloom.workDir`` wins, otherwise the cluster's checkpoint directory
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``) is used. Nothing
here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.metaloom.workDir"

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# measured shuffle sizes: a side is broadcast only when its materialized size is
# under the runtime threshold (a checked size, not an estimate), skewed
# partitions are split, and small ones coalesced toward the advisory size.
# Scan splits and shuffle targets of 256 MB keep tasks large enough for a
# thousand-executor cluster without exceeding executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "metaloom", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if one is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """Base folder for datasets written by jobs."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "No shared folder for job output: set spark.checkpoint.dir (or "
            f"{WORK_DIR_CONF}) to a location every executor can reach.")
    return base.rstrip("/") + "/metaloom"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"
