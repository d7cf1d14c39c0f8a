"""Workflow-run and table-update jobs: finished runs, the archive, run health.

Jobs take a SparkSession and the folder holding ``workflow_runs`` and
``table_updates`` as Parquet. Time bounds are arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from metaloom.functions.times import date_literal_millis, iso_literal_millis
from metaloom.operators import incidents
from metaloom.operators import runs as rn
from metaloom.session import run_folder
from metaloom.sinks.archive import ArchiveStats, archive_runs as _archive, read_archive
from metaloom.sources.tables import read_table

DEFAULT_SINCE = "2024-01-01"
DEFAULT_AS_OF = "2024-02-01T00:00:00Z"


def _runs(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "workflow_runs")


def _finished(spark, tables_dir, since, as_of) -> DataFrame:
    return rn.finished_runs(_runs(spark, tables_dir),
                            date_literal_millis(since) if since else None,
                            iso_literal_millis(as_of) if as_of else None)


def finished_runs(spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE,
                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Runs that finished as SUCCESS or FAILED and started between since and as_of."""
    return _finished(spark, tables_dir, since, as_of).drop("polled_at")


def _statistics(spark: SparkSession, stats: ArchiveStats) -> DataFrame:
    return spark.createDataFrame(
        [(stats.record_count, stats.partition_count, stats.file_count)],
        "record_count bigint, partition_count bigint, file_count bigint")


@dataclass
class RunExport:
    root: str
    stats: ArchiveStats


def run_export(spark: SparkSession, tables_dir: str, root: str, since: str | None,
               as_of: str | None) -> RunExport:
    """Archive finished runs under ``root`` (merging by id) and report the write.

    The report is also stored in the archive, as ``_statistics``.
    """
    stats = _archive(_finished(spark, tables_dir, since, as_of), root,
                     run_folder(spark, "archive_staging"))
    _statistics(spark, stats).coalesce(1).write.mode("overwrite").json(f"{root.rstrip('/')}/_statistics")
    return RunExport(root, stats)


def export_runs(spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE,
                as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Archive finished runs and return the archive as stored."""
    root = root or run_folder(spark, "run_archive")
    run_export(spark, tables_dir, root, since, as_of)
    return read_archive(spark, root).select("id", "folder_status", "run_date", "started_at",
                                            "payload")


def archive_runs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Archive finished runs (default window) and return the stored entries."""
    root = root or run_folder(spark, "run_archive")
    run_export(spark, tables_dir, root, DEFAULT_SINCE, DEFAULT_AS_OF)
    return read_archive(spark, root).select("id", "run_date", "folder_status", "payload")


def archive_history(spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE,
                    as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Archive finished runs and list each stored (id, status) with the poll it came from.

    For auditing replays: whatever was replayed into the archive, each run is
    stored once per folder status, and ``polled_at`` shows which poll won.
    """
    root = root or run_folder(spark, "run_archive")
    run_export(spark, tables_dir, root, since, as_of)
    return read_archive(spark, root).select("id", "folder_status", "run_date", "started_at",
                                            "polled_at")


def run_export_statistics(spark: SparkSession, tables_dir: str,
                          root: str | None = None) -> DataFrame:
    """Row, folder and file counts of archiving finished runs (default window)."""
    root = root or run_folder(spark, "run_archive")
    stats = run_export(spark, tables_dir, root, DEFAULT_SINCE, DEFAULT_AS_OF).stats
    return _statistics(spark, stats)


def latest_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current status of every run seen by the poller."""
    return rn.latest_run_status(_runs(spark, tables_dir)).select(
        "id", "status", "started_at", "times_polled")


def run_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of runs by their latest status."""
    return rn.run_status_daily(rn.latest_run_status(_runs(spark, tables_dir)))


def late_runs(spark: SparkSession, tables_dir: str, lag_hours: int = 24) -> DataFrame:
    """Finished runs first polled more than ``lag_hours`` after they started."""
    return rn.late_runs(_runs(spark, tables_dir), lag_hours)


def latest_table_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table's latest update from the change events, repeats counted once."""
    return rn.latest_table_updates(read_table(spark, tables_dir, "table_updates"))


def stale_from_updates(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                       threshold_days: int = 30) -> DataFrame:
    """Tables whose latest update event is older than the threshold at ``as_of``."""
    latest = rn.latest_table_updates(
        read_table(spark, tables_dir, "table_updates").select("qualified_name", "update_time",
                                                              "received_at", "source"))
    return rn.stale_from_updates(latest, iso_literal_millis(as_of), threshold_days)

def stale_periods(spark: SparkSession, tables_dir: str, threshold_days: int = 30) -> DataFrame:
    """When and for how long each table was stale between two of its updates."""
    return rn.stale_periods(read_table(spark, tables_dir, "table_updates"), threshold_days)


def workflow_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health per workflow type: runs by latest status, retries and durations."""
    return rn.workflow_health_daily(rn.latest_run_status(_runs(spark, tables_dir), payload=True))


def workflow_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each workflow kept failing, from its first failed run to the next success."""
    return incidents.workflow_incidents(_runs(spark, tables_dir))


def workflow_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many runs each task queue handled at once, hour by hour."""
    return incidents.workflow_load(_runs(spark, tables_dir))


def overdue_tables(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, factor: float = 3,
                   min_updates: int = 5) -> DataFrame:
    """Tables silent for unusually long by their own update rhythm."""
    return incidents.overdue_tables(read_table(spark, tables_dir, "table_updates"), iso_literal_millis(as_of),
                                    factor, min_updates)
