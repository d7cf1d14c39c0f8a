"""Catalog governance: stale tables, undocumented assets, owners and reminders.

Assets are one wide table. Every audit reads it with a pushed-down type filter
and a pruned column list, then works per asset or per owner. Owner-level
results are aggregates (counts), which combine partially on each task, so an
owner who holds a large share of all assets is not a hot spot; the per-owner
lists themselves are only ever written as partitioned files, never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaloom.functions.text import is_blank, join_name_parts, split_list
from metaloom.functions.times import DAY_MS, millis_to_iso

# Asset types the description audit covers.
DOCUMENTED_TYPES = ("Table", "View", "Database")

# Announcement set on stale tables.
STALE_TYPE = "WARNING"
STALE_TITLE = "Stale Data Detected"
STALE_MESSAGE = ("This table contains stale data. Last updated: %s. "
                 "Data freshness check performed on %s.")

# Reminder text: greeting line, then the count of undocumented assets.
WAVING_HAND = "\U0001F44B"
REMINDER_HEADER = "Hello %s! " + WAVING_HAND + "\n\nI noticed that %d of your assets are missing a description."


def table_assets(assets: DataFrame) -> DataFrame:
    """Assets of type exactly 'Table', with identity and update and create time."""
    return (assets.where(F.col("type_name") == "Table")
            .select("guid", "qualified_name", "name", "update_time", "create_time"))


def stale_condition(update_ms: Column, as_of_ms: int, threshold_days: int) -> Column:
    """Updated strictly before ``as_of - threshold``; null and 0 are unknown."""
    cutoff = as_of_ms - threshold_days * DAY_MS
    return update_ms.isNotNull() & (update_ms != 0) & (update_ms < F.lit(cutoff))


def _check_threshold(threshold_days: int) -> None:
    if not isinstance(threshold_days, int) or threshold_days < 0:
        raise ValueError(f"threshold_days must be an integer >= 0, got {threshold_days!r}")


def stale_tables(tables: DataFrame, as_of_ms: int, threshold_days: int = 30) -> DataFrame:
    """Tables not updated for ``threshold_days`` before ``as_of``.

    ``stale_since`` is the cutoff as ISO text; ``days_stale`` counts whole days
    since the update itself (not since the cutoff), from the ms difference.
    """
    _check_threshold(threshold_days)
    cutoff = as_of_ms - threshold_days * DAY_MS
    t = F.col("update_time")
    return (tables.where(stale_condition(t, as_of_ms, threshold_days))
            .select("guid", "qualified_name", "name", "update_time",
                    millis_to_iso(F.lit(cutoff)).alias("stale_since"),
                    F.floor((F.lit(as_of_ms) - t) / F.lit(DAY_MS)).cast("bigint")
                    .alias("days_stale")))


def stale_announcements(stale: DataFrame, as_of_ms: int) -> DataFrame:
    """One WARNING notice per stale table, naming its real update and the check date."""
    return stale.select(
        "guid", "qualified_name", "name",
        F.lit(STALE_TYPE).alias("announcement_type"),
        F.lit(STALE_TITLE).alias("announcement_title"),
        F.format_string(STALE_MESSAGE, millis_to_iso(F.col("update_time")),
                        millis_to_iso(F.lit(as_of_ms))).alias("announcement_message"))


ANNOUNCEMENT_FIELDS = ["announcement_type", "announcement_title", "announcement_message"]


def upsert_announcements(assets: DataFrame, notices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply notices to assets by qualified name.

    Returns ``(snapshot, outcomes)``. The snapshot holds every asset once;
    assets named by a notice carry its announcement, all others keep theirs.
    Outcomes give one row per notice name: 'tagged' when some asset has the
    name, else 'failed'. A failed notice does not affect the others.
    Notices sharing a name are reduced to one (the greatest by text) so that
    the join cannot multiply asset rows.
    """
    picked = (notices.groupBy("qualified_name")
              .agg(F.max(F.struct(*ANNOUNCEMENT_FIELDS)).alias("_n")))
    # The few notice names meet the assets, not every distinct name of these.
    asked = picked.select("qualified_name")
    known = assets.select("qualified_name").join(asked, "qualified_name", "left_semi").distinct()
    outcomes = (asked.join(known.withColumn("_known", F.lit(True)), "qualified_name", "left")
                .select("qualified_name", F.when(F.col("_known"), F.lit("tagged"))
                        .otherwise(F.lit("failed")).alias("outcome")))
    joined = assets.join(picked.withColumnRenamed("qualified_name", "_pqn"),
                         assets["qualified_name"] == F.col("_pqn"), "left")
    hit = F.col("_pqn").isNotNull()
    snapshot = joined.select(*[
        F.when(hit, F.col(f"_n.{c}")).otherwise(F.col(c)).alias(c) if c in ANNOUNCEMENT_FIELDS
        else F.col(c) for c in assets.columns])
    return snapshot, outcomes


def refresh_stale_notices(assets: DataFrame, updates: DataFrame, as_of_ms: int,
                          threshold_days: int = 30) -> tuple[DataFrame, DataFrame]:
    """Set missing stale-table notices and clear those of tables that are fresh again.

    A table's last update is the latest that any Table asset or update event of its
    qualified name gives (null and 0 are unknown); without one its announcement stays.
    Returns ``(snapshot, changes)``: every asset with its announcement as it should
    be, and one row per asset that differs. On that snapshot nothing is left to do.
    """
    _check_threshold(threshold_days)
    is_table = F.col("type_name") == "Table"
    times = (assets.where(is_table).select("qualified_name", F.timestamp_millis("update_time").alias("_last"))
             .unionByName(updates.select("qualified_name", F.col("update_time").alias("_last"))))
    latest = (times.where(F.unix_micros("_last") != 0).groupBy(F.col("qualified_name").alias("_qn"))
              .agg(F.max("_last").alias("_last")))
    stale = F.col("_last") < F.timestamp_millis(F.lit(as_of_ms - threshold_days * DAY_MS))
    noticed = F.coalesce((F.col("announcement_type") == STALE_TYPE)
                         & (F.col("announcement_title") == STALE_TITLE), F.lit(False))
    message = F.format_string(STALE_MESSAGE, millis_to_iso(F.unix_millis("_last")),
                              millis_to_iso(F.lit(as_of_ms)))
    decided = (assets.join(latest, is_table & (F.col("qualified_name") == F.col("_qn")), "left")
               .withColumn("_action", F.when(stale & ~noticed, "SET").when(~stale & noticed, "CLEAR")))
    to_set, changed = F.col("_action") == "SET", F.col("_action").isNotNull()
    notice = dict(zip(ANNOUNCEMENT_FIELDS, (F.lit(STALE_TYPE), F.lit(STALE_TITLE), message)))
    snapshot = decided.select(*[
        F.when(to_set, notice[c]).when(~changed, F.col(c)).alias(c) if c in notice else F.col(c)
        for c in assets.columns])
    changes = decided.where(changed).select(
        "guid", "qualified_name", F.col("_action").alias("action"), F.col("_last").alias("last_update_time"),
        F.when(to_set, message).alias("announcement_message"))
    return snapshot, changes


def freshness_totals(tables: DataFrame, as_of_ms: int, threshold_days: int,
                     outcomes: DataFrame) -> DataFrame:
    """One row: tables read, stale, tagged and failed, over the whole input.

    A stale table counts as tagged when its notice's outcome is 'tagged';
    repeated qualified names count once per asset row.
    """
    flagged = tables.select(
        "qualified_name",
        stale_condition(F.col("update_time"), as_of_ms, threshold_days).alias("_stale"))
    tagged = outcomes.where(F.col("outcome") == "tagged").select(
        F.col("qualified_name").alias("_tq"), F.lit(True).alias("_tagged"))
    joined = flagged.join(tagged, flagged["qualified_name"] == tagged["_tq"], "left")
    is_tagged = F.col("_stale") & F.coalesce(F.col("_tagged"), F.lit(False))
    return joined.agg(
        F.count(F.lit(1)).alias("tables_read"),
        F.count_if(F.col("_stale")).alias("stale_tables"),
        F.count_if(is_tagged).alias("tagged_count"),
        F.count_if(F.col("_stale") & ~is_tagged).alias("failed_count"))


def owners_of(col: str = "owner_users") -> Column:
    """Distinct non-null owners of an asset; an owner listed twice counts once."""
    return F.array_distinct(F.filter(F.col(col), lambda x: x.isNotNull()))


def owned_assets(assets: DataFrame, owner: str | None = None,
                 types: tuple[str, ...] | None = DOCUMENTED_TYPES) -> DataFrame:
    """One row per asset of the given types and per distinct owner.

    With ``owner`` set, the membership test runs before the explode so only
    that owner's assets are expanded.
    """
    df = assets
    if types:
        df = df.where(F.col("type_name").isin(*types))
    if owner is not None:
        df = df.where(F.array_contains(F.col("owner_users"), owner))
    out = df.select(F.explode(owners_of()).alias("owner"), "guid", "qualified_name", "name",
                    "type_name", "description", "user_description")
    if owner is not None:
        out = out.where(F.col("owner") == owner)
    return out


def undocumented() -> Column:
    return is_blank(F.col("description")) & is_blank(F.col("user_description"))


def missing_descriptions(owned: DataFrame) -> DataFrame:
    """Owned assets whose description and user description are both blank."""
    return (owned.where(undocumented())
            .select("owner", "guid", "qualified_name", "name", "type_name"))


def follow_up_reminders(reminded: DataFrame, still_open: DataFrame) -> DataFrame:
    """Per owner, what became of the assets they were reminded of.

    Both inputs have (owner, guid) pairs: those of the last reminders, and those that
    lack a description now. Returns owner, reminded, described, still_open and new_open.
    Repeated pairs count once.
    """
    pairs = (reminded.select("owner", "guid", F.lit(True).alias("before"), F.lit(False).alias("now"))
             .union(still_open.select("owner", "guid", F.lit(False), F.lit(True)))
             .groupBy("owner", "guid").agg(F.max("before").alias("before"), F.max("now").alias("now")))
    before, now = F.col("before"), F.col("now")
    return pairs.groupBy("owner").agg(
        F.count_if(before).alias("reminded"), F.count_if(before & ~now).alias("described"),
        F.count_if(before & now).alias("still_open"), F.count_if(~before & now).alias("new_open"))


def limit_per_owner(owned: DataFrame, n: int, salt_buckets: int = 64) -> DataFrame:
    """At most ``n`` assets per owner, first by qualified name, then guid.

    Exact two-phase top-n: the first n of each (owner, bucket) slice form a
    superset of each owner's first n, so the final ranking per owner sees at
    most ``n * salt_buckets`` rows, however many assets the owner holds. The
    bucket is a hash of the guid, which spreads a dominant owner across tasks.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    order = [F.col("qualified_name"), F.col("guid")]
    bucket = F.pmod(F.xxhash64("guid"), F.lit(salt_buckets))
    first = (owned.withColumn("_bucket", bucket)
             .withColumn("_r", F.row_number().over(
                 Window.partitionBy("owner", "_bucket").orderBy(*order)))
             .where(F.col("_r") <= n)
             .drop("_r", "_bucket"))
    return (first.withColumn("_r", F.row_number().over(
                Window.partitionBy("owner").orderBy(*order)))
            .where(F.col("_r") <= n)
            .drop("_r"))


def greeting_names(users: DataFrame) -> DataFrame:
    """username -> first and last name joined by a space, null parts skipped."""
    return users.select(
        F.col("username").alias("_user"),
        join_name_parts(F.col("first_name"), F.col("last_name")).alias("_full"))


def owner_digest(findings: DataFrame, users: DataFrame) -> DataFrame:
    """Per owner with findings: their count, a greeting name and the reminder header.

    The greeting falls back to the username when the user is unknown or has
    no name.
    """
    counts = findings.groupBy("owner").agg(F.count(F.lit(1)).alias("asset_count"))
    names = greeting_names(users)
    joined = counts.join(names, counts["owner"] == names["_user"], "left")
    greeting = F.coalesce(F.col("_full"), F.col("owner"))
    return joined.select(
        "owner", "asset_count", greeting.alias("greeting_name"),
        F.format_string(REMINDER_HEADER, greeting, F.col("asset_count")).alias("header"))


def fan_out_recipients(routes: DataFrame) -> DataFrame:
    """One outbox row per route and recipient; a reject row for an empty list.

    Items are split on commas and stripped; empty items are dropped; the
    position is 1-based among kept items. Duplicates and case are kept.
    """
    items = split_list(F.col("recipients"))
    exploded = routes.select("owner", F.posexplode_outer(items).alias("_pos", "recipient"))
    return exploded.select(
        "owner",
        (F.col("_pos") + 1).cast("bigint").alias("position"),
        "recipient",
        F.col("recipient").isNull().alias("rejected"))


def reminder_outbox(digests: DataFrame, routes: DataFrame) -> DataFrame:
    """Join owner digests to their recipients; owners without any get a reject row.

    A recipient that a route lists twice is reminded once.
    """
    fanned = (fan_out_recipients(routes).select(F.col("owner").alias("_route_owner"), "recipient")
              .distinct())
    joined = digests.join(fanned, digests["owner"] == fanned["_route_owner"], "left")
    return joined.select(
        "owner", "recipient", F.col("asset_count").alias("reminder_count"), "greeting_name",
        F.col("recipient").isNull().alias("rejected"))


def user_directory(users: DataFrame, limit: int = 100) -> DataFrame:
    """First ``limit`` users by first name (nulls last), then username.

    The sort is a top-k (``TakeOrderedAndProject``): each task keeps only its
    best ``limit`` rows.
    """
    return (users.select(
                "username", "email",
                join_name_parts(F.col("first_name"), F.col("last_name")).alias("display_name"),
                "first_name")
            .orderBy(F.col("first_name").asc_nulls_last(), F.col("username").asc())
            .limit(limit)
            .drop("first_name"))


def owner_governance_summary(assets: DataFrame, as_of_ms: int,
                             threshold_days: int = 30) -> DataFrame:
    """Per owner: distinct assets owned, undocumented ones, stale tables.

    One explode of each asset's distinct owners, flags computed per asset, then
    one aggregate per owner. Each guid must be one row, as in the asset table.
    """
    _check_threshold(threshold_days)
    t = F.col("type_name")
    per_asset = assets.select(
        F.explode(owners_of()).alias("owner"),
        (t.isin(*DOCUMENTED_TYPES) & undocumented()).alias("_undoc"),
        ((t == "Table") & stale_condition(F.col("update_time"), as_of_ms, threshold_days))
        .alias("_stale"))
    return per_asset.groupBy("owner").agg(
        F.count(F.lit(1)).alias("owned_assets"),
        F.count_if(F.col("_undoc")).alias("undocumented"),
        F.count_if(F.col("_stale")).alias("stale_tables"))
