"""What a history of runs and updates shows: failing workflows, busy queues, silent tables.

Each of these needs events in order of time. A key with most of all events would put
them into one task, so order is first made within each key and day (or hour), and only
what is left at a day's ends is then put in order per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaloom.functions.times import DAY_MS, iso_to_millis
from metaloom.operators.runs import FINISHED

HOUR_MS = 3_600_000


def _field(name: str, stored: str) -> Column:
    """A field of the JSON object ``payload`` if it has the type ``stored``, else null."""
    document, path = F.try_parse_json("payload"), f"$.{name}"
    value = F.try_variant_get(document, path, "variant")
    return F.when(F.schema_of_variant(value) == stored, F.try_variant_get(document, path, stored.lower()))


def _finished(runs: DataFrame, counts: Column, *fields: Column) -> DataFrame:
    """Of each run that finished, the latest record that ``counts``: id, status, start_ms and ``fields``.

    At a tie of polls, the greatest status, start and payload win.
    """
    start = iso_to_millis(F.col("started_at"))
    return (runs.where(F.col("status").isin(*FINISHED) & start.isNotNull() & counts).groupBy("id")
            .agg(F.max(F.struct("polled_at", "status", "started_at", "payload")).alias("_r"))
            .select("id", "_r.status", "_r.started_at", "_r.payload")
            .select("id", "status", start.alias("start_ms"), *fields))


def workflow_incidents(runs: DataFrame) -> DataFrame:
    """One row per unbroken series of failed runs of a workflow, up to its next success.

    Runs count in the order of their starts, then ids; those without a readable start
    or a text ``workflowId`` in their payload are left out. recovered_at is null while no
    success has followed.
    """
    workflow = _field("workflowId", "STRING")
    finished = (_finished(runs, workflow.isNotNull(), workflow.alias("workflow_id"))
                .withColumn("day", F.floor(F.col("start_ms") / DAY_MS)))
    succeeded = F.col("status") == "SUCCESS"
    in_day = Window.partitionBy("workflow_id", "day")
    # A series begins with a success, except for the one that a day begins with.
    series = (finished.withColumn("nth", F.count_if(succeeded).over(in_day.orderBy("start_ms", "id")))
              .groupBy("workflow_id", "day", "nth").agg(
                  F.min(F.when(succeeded, F.col("start_ms"))).alias("success_ms"),
                  F.count_if(~succeeded).alias("failed_runs"),
                  F.min(F.when(~succeeded, F.struct("start_ms", "id"))).alias("first"),
                  F.max(F.when(~succeeded, F.col("start_ms"))).alias("last_ms"))
              .withColumn("recovered_ms", F.lead("success_ms").over(in_day.orderBy("nth")))
              .withColumn("opens", F.row_number().over(in_day.orderBy("nth")) == 1))
    # Only a day's first and last series can go on in another day.
    at_ends = F.col("opens") | F.col("recovered_ms").isNull()
    of_workflow = Window.partitionBy("workflow_id")
    joined = (series.where(at_ends)
              .withColumn("nth", F.count("success_ms").over(of_workflow.orderBy("day", "nth")))
              .groupBy("workflow_id", "nth").agg(
                  F.min("success_ms").alias("success_ms"), F.sum("failed_runs").alias("failed_runs"),
                  F.min("first").alias("first"), F.max("last_ms").alias("last_ms"),
                  F.max("recovered_ms").alias("recovered_ms"))
              .withColumn("recovered_ms", F.coalesce("recovered_ms", F.lead("success_ms").over(of_workflow.orderBy("nth")))))
    columns = ["workflow_id", "first", "last_ms", "failed_runs", "recovered_ms"]
    return (joined.select(columns).union(series.where(~at_ends).select(columns)).where("failed_runs > 0")
            .select("workflow_id", F.col("first.id").alias("first_run_id"),
                    F.timestamp_millis("first.start_ms").alias("first_failed_at"),
                    F.timestamp_millis("last_ms").alias("last_failed_at"), "failed_runs",
                    F.timestamp_millis("recovered_ms").alias("recovered_at")))


def workflow_load(runs: DataFrame) -> DataFrame:
    """Per task queue and clock hour (UTC): runs active in it, most at once, and their active time.

    A run is active from its start for ``durationMs``, the end excluded. Runs without a readable
    start, a text ``taskQueue`` or a whole, positive duration are left out.
    """
    queue, duration = _field("taskQueue", "STRING"), _field("durationMs", "BIGINT")
    hours = (_finished(runs, queue.isNotNull() & (duration > 0), queue.alias("task_queue"), duration.alias("duration"))
             .withColumn("end_ms", F.col("start_ms") + F.col("duration"))
             .withColumn("hour", F.explode(F.sequence(F.floor(F.col("start_ms") / HOUR_MS),
                                                      F.floor((F.col("end_ms") - 1) / HOUR_MS)))))
    begins = F.greatest("start_ms", F.col("hour") * HOUR_MS)
    ends = F.least("end_ms", (F.col("hour") + 1) * HOUR_MS)
    # Changes at the same moment are added up first, so an hour has a bounded number of them.
    changes = (hours.select("task_queue", "hour", F.inline(F.array(
        F.struct(begins.alias("at"), F.lit(1).alias("change"), (ends - begins).alias("busy")),
        F.struct(ends.alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("busy")))))
        .groupBy("task_queue", "hour", "at").agg(F.sum("change").alias("change"), F.sum("busy").alias("busy"),
                                                 F.count_if(F.col("change") > 0).alias("runs")))
    active = F.sum("change").over(Window.partitionBy("task_queue", "hour").orderBy("at"))
    return (changes.withColumn("active", active).groupBy("task_queue", "hour")
            .agg(F.sum("runs").alias("runs"), F.max("active").alias("peak_runs"), F.sum("busy").alias("busy_ms"))
            .withColumn("hour", F.timestamp_millis(F.col("hour") * HOUR_MS)))


def overdue_tables(updates: DataFrame, as_of_ms: int, factor: float = 3, min_updates: int = 5) -> DataFrame:
    """Tables that have been silent for more than ``factor`` times their usual gap at ``as_of_ms``.

    The usual gap is the median time between consecutive different update times, late
    and repeated events included where they belong. Later updates don't count, and tables with
    fewer than ``min_updates`` of them have no rhythm to judge by.
    """
    if min_updates < 2:
        raise ValueError("a gap takes two updates")
    as_of = F.lit(as_of_ms * 1000)
    times = (updates.select("qualified_name", F.unix_micros("update_time").alias("at")).where(F.col("at") <= as_of)
             .distinct().withColumn("day", F.floor(F.col("at") / (DAY_MS * 1000))))
    in_day = Window.partitionBy("qualified_name", "day").orderBy("at")
    within = (times.withColumn("gap", F.lead("at").over(in_day) - F.col("at"))
              .groupBy("qualified_name", "gap").agg(F.count("*").alias("n"), F.max("at").alias("last")))
    days = times.groupBy("qualified_name", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    following = F.lead("first").over(Window.partitionBy("qualified_name").orderBy("day"))
    between = days.select("qualified_name", (following - F.col("last")).alias("gap"), F.lit(1).cast("bigint").alias("n"),
                          "last")
    gaps = within.where("gap IS NOT NULL").union(between)
    silent = (as_of - F.col("last")) / 1000
    return (gaps.groupBy("qualified_name").agg(
        (F.percentile("gap", F.lit(0.5), F.col("n")) / 1000).alias("usual_gap_ms"), F.max("last").alias("last"),
        F.sum("n").alias("updates"))
        .where((F.col("updates") >= min_updates) & (silent > factor * F.col("usual_gap_ms")))
        .select("qualified_name", F.timestamp_micros("last").alias("last_update_time"), "updates", "usual_gap_ms",
                silent.alias("silent_ms")))
