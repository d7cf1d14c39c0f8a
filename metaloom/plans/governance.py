"""Governance jobs over catalog assets: freshness audit and description audit.

Jobs take a SparkSession and the folder holding ``catalog_assets`` (and, for
reminders, ``catalog_users`` and ``recipient_routes``) as Parquet. The clock is
an argument (``as_of``), never read from the machine, so reruns agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from metaloom.functions.times import iso_literal_millis
from metaloom.operators import governance as gov
from metaloom.schemas import FINDING
from metaloom.session import run_folder
from metaloom.sinks.zones import WriteStats, make_dirs, merge_findings, write_findings
from metaloom.sources.tables import read_table

DEFAULT_AS_OF = "2024-02-01T00:00:00Z"

# Columns the audits read from the wide asset table (pruned at the scan).
FRESHNESS_COLUMNS = ["guid", "type_name", "qualified_name", "name", "update_time",
                     "create_time"]
OWNERSHIP_COLUMNS = ["guid", "type_name", "qualified_name", "name", "description",
                     "user_description", "owner_users", "update_time"]


def _assets(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "catalog_assets")
    return df.select(*columns) if columns else df


def _tables(spark, tables_dir) -> DataFrame:
    return gov.table_assets(_assets(spark, tables_dir, FRESHNESS_COLUMNS))


# --- Freshness ------------------------------------------------------------------

def table_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets of type exactly 'Table'."""
    return _tables(spark, tables_dir)


def stale_tables(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                 threshold_days: int = 30) -> DataFrame:
    """Tables not updated for ``threshold_days`` days before ``as_of``."""
    return gov.stale_tables(_tables(spark, tables_dir), iso_literal_millis(as_of), threshold_days)


def stale_announcements(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                        threshold_days: int = 30) -> DataFrame:
    """One WARNING notice per stale table."""
    as_of_ms = iso_literal_millis(as_of)
    return gov.stale_announcements(
        gov.stale_tables(_tables(spark, tables_dir), as_of_ms, threshold_days), as_of_ms)


def upsert_notices(spark: SparkSession, tables_dir: str, notices: DataFrame,
                   root: str | None = None) -> tuple[str, DataFrame]:
    """Apply notices to the assets and write the new asset snapshot.

    Returns the snapshot folder and the per-notice outcomes (tagged or failed).
    """
    root = root or make_dirs(spark, run_folder(spark, "asset_snapshot"))
    snapshot, outcomes = gov.upsert_announcements(_assets(spark, tables_dir), notices)
    snapshot.write.mode("overwrite").parquet(f"{root}/assets")
    return f"{root}/assets", outcomes


def freshness_totals(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                     threshold_days: int = 30) -> DataFrame:
    """Totals of a freshness audit, computed without writing the snapshot."""
    as_of_ms = iso_literal_millis(as_of)
    tables = _tables(spark, tables_dir)
    notices = gov.stale_announcements(gov.stale_tables(tables, as_of_ms, threshold_days), as_of_ms)
    _, outcomes = gov.upsert_announcements(
        _assets(spark, tables_dir, ["qualified_name"]), notices)
    return gov.freshness_totals(tables, as_of_ms, threshold_days, outcomes)


@dataclass
class FreshnessAudit:
    totals: DataFrame
    snapshot_path: str


def run_freshness_audit(spark: SparkSession, tables_dir: str, as_of_ms: int,
                        threshold_days: int, root: str) -> FreshnessAudit:
    """Flag stale tables, write the announced asset snapshot, and total up.

    The snapshot holds every asset once, stale tables carrying their WARNING
    and all other assets keeping their earlier announcements; notices that
    found no asset are recorded as failed next to it.
    """
    tables = _tables(spark, tables_dir)
    notices = gov.stale_announcements(gov.stale_tables(tables, as_of_ms, threshold_days), as_of_ms)
    snapshot_path, outcomes = upsert_notices(spark, tables_dir, notices, root)
    outcomes.write.mode("overwrite").parquet(f"{root}/notice_outcomes")
    stored = spark.read.schema(outcomes.schema).parquet(f"{root}/notice_outcomes")
    totals = gov.freshness_totals(tables, as_of_ms, threshold_days, stored)
    return FreshnessAudit(totals, snapshot_path)


def audit_freshness(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                    threshold_days: int = 30, root: str | None = None) -> DataFrame:
    """Full freshness audit; returns the one-row totals."""
    root = root or make_dirs(spark, run_folder(spark, "audit_freshness"))
    return run_freshness_audit(spark, tables_dir, iso_literal_millis(as_of), threshold_days,
                               root).totals


def refresh_stale_notices(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                          threshold_days: int = 30, root: str | None = None) -> DataFrame:
    """Bring stale-table notices up to date from assets and update events.

    Writes the new asset snapshot to ``root/assets``; returns the assets that changed.
    """
    root = root or make_dirs(spark, run_folder(spark, "refresh_stale_notices"))
    snapshot, changes = gov.refresh_stale_notices(
        _assets(spark, tables_dir), read_table(spark, tables_dir, "table_updates"),
        iso_literal_millis(as_of), threshold_days)
    snapshot.write.mode("overwrite").parquet(f"{root}/assets")
    return changes


# --- Descriptions -----------------------------------------------------------------

def owned_assets(spark: SparkSession, tables_dir: str, owner: str | None = None) -> DataFrame:
    """Tables, views and databases paired with each of their owners."""
    return gov.owned_assets(_assets(spark, tables_dir, OWNERSHIP_COLUMNS), owner)


def missing_descriptions(spark: SparkSession, tables_dir: str,
                         owner: str | None = None) -> DataFrame:
    """Owned assets whose description and user description are both blank."""
    return gov.missing_descriptions(owned_assets(spark, tables_dir, owner))


def limit_per_owner(spark: SparkSession, tables_dir: str, n: int = 300) -> DataFrame:
    """The first ``n`` owned assets of each owner, by qualified name then guid."""
    return gov.limit_per_owner(owned_assets(spark, tables_dir), n).select(
        "owner", "guid", "qualified_name")


def owner_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner with undocumented assets: count, greeting and reminder header."""
    return gov.owner_digest(missing_descriptions(spark, tables_dir),
                            read_table(spark, tables_dir, "catalog_users"))


def fan_out_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outbox row per route and recipient, or a reject row for an empty list."""
    return gov.fan_out_recipients(read_table(spark, tables_dir, "recipient_routes"))


def user_directory(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """The first users by first name, with display names, for a recipient picker."""
    return gov.user_directory(read_table(spark, tables_dir, "catalog_users"), limit)


def owner_governance_summary(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                             threshold_days: int = 30) -> DataFrame:
    """Per owner: assets owned, undocumented ones and stale tables."""
    return gov.owner_governance_summary(_assets(spark, tables_dir, OWNERSHIP_COLUMNS),
                                        iso_literal_millis(as_of), threshold_days)


@dataclass
class DescriptionAudit:
    outbox: DataFrame
    findings_path: str
    findings_stats: WriteStats


def run_description_audit(spark: SparkSession, tables_dir: str, root: str,
                          owner: str | None = None, limit: int | None = None) -> DescriptionAudit:
    """Find undocumented assets per owner, store them, and build the reminder outbox.

    The findings are stored once as a table, so the assets are scanned once. From it
    come the digests and the findings by owner, written as JSON in one folder per owner;
    reading those back would mean opening a folder per owner. Digests are joined to
    users and routes; owners without a usable recipient get a reject row. No message is
    sent: the outbox table is the output.
    """
    owned = owned_assets(spark, tables_dir, owner)
    if limit is not None:
        owned = gov.limit_per_owner(owned, limit)
    stored, path = f"{root}/findings_table", f"{root}/findings"
    gov.missing_descriptions(owned).select(*FINDING.fieldNames()).write.mode("overwrite").parquet(stored)
    findings = spark.read.schema(FINDING).parquet(stored)
    stats = write_findings(findings, path, by_owner=True)
    digests = gov.owner_digest(findings, read_table(spark, tables_dir, "catalog_users"))
    outbox = gov.reminder_outbox(digests, read_table(spark, tables_dir, "recipient_routes"))
    return DescriptionAudit(outbox, path, stats)


def audit_descriptions(spark: SparkSession, tables_dir: str, owner: str | None = None,
                       root: str | None = None) -> DataFrame:
    """Full description audit; returns the outbox (one row per owner and recipient)."""
    root = root or make_dirs(spark, run_folder(spark, "audit_descriptions"))
    return run_description_audit(spark, tables_dir, root, owner).outbox


def follow_up_reminders(spark: SparkSession, tables_dir: str, reminded: DataFrame, root: str) -> DataFrame:
    """Compare the ``reminded`` findings of the last audit with what is undocumented now.

    The current findings are stored under ``root``; ``read_findings`` returns them as the
    ``reminded`` of the next follow-up.
    """
    write_findings(missing_descriptions(spark, tables_dir).select(*FINDING.fieldNames()), root)
    return gov.follow_up_reminders(reminded, read_findings(spark, root))


def read_findings(spark: SparkSession, root: str) -> DataFrame:
    """Stored findings under ``root``, every JSON chunk, other files ignored."""
    return merge_findings(spark, root, FINDING).select(
        "owner", "guid", "qualified_name", "name", "type_name")

