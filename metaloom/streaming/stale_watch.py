"""Stale-table watch: emit a table once it has gone quiet for the threshold.

Staleness is the absence of events, so it needs timers. Tables are dealt out over a
fixed number of buckets. Each bucket keeps the latest update time of its tables in a
map in the state store, and one timer for the earliest moment at which one of them
turns stale. When the watermark (latest event time seen minus the allowed delay) passes
that point, every table that is due is emitted once and leaves the map; a newer update
puts it back. So Python runs once per bucket and batch, not once per table. Events
older than the watermark are dropped by Spark before they reach the state, so a late
event can never resurrect an emitted table with an older time.

The stream agrees with the batch form (``stale_from_updates``) evaluated at
``as_of`` equal to the final watermark. An idle stream emits nothing, because
the watermark only moves when data arrives, and tables never seen on the
stream need the batch form.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from metaloom.functions.times import DAY_MS
from metaloom.schemas import TABLE_UPDATES
from metaloom.session import run_folder

OUTPUT = "qualified_name string, last_update_ms long, stale_at_ms long"
# Map state and timers need a state store that keeps several columns of state.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _latest_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        latest = (pa.Table.from_batches([batch]).group_by("qualified_name")
                  .aggregate([("update_time", "max")]))
        yield from (latest.select(["qualified_name", "update_time_max"])
                    .rename_columns(["qualified_name", "update_time"]).to_batches())


class StaleWatch(StatefulProcessor):
    """The tables of one bucket that are not yet stale, by their latest update."""

    def __init__(self, threshold_ms: int):
        self.threshold_ms = threshold_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.latest = handle.getMapState("latest", "qualified_name string", "last_update_ms long")

    def _emit(self, due: dict[str | None, int], waiting: int | None, now: int) -> Iterator[pd.DataFrame]:
        """Emit what is due; come back when the table last updated at ``waiting`` may be, too."""
        if waiting is not None:
            # A table is stale when more than the threshold has passed.
            following = waiting + self.threshold_ms + 1
            timers = [t for t in self.handle.listTimers() if t > now]
            if not timers or following < min(timers):
                for timer in timers:
                    self.handle.deleteTimer(timer)
                self.handle.registerTimer(following)
        yield pd.DataFrame({"qualified_name": pd.Series(list(due), dtype="object"),
                            "last_update_ms": pd.Series(list(due.values()), dtype="int64"),
                            "stale_at_ms": pd.Series([t + self.threshold_ms for t in due.values()], dtype="int64")})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        updates = pd.concat(rows).groupby("qualified_name", dropna=False)["update_ms"].max()
        now, due, waiting = timerValues.getCurrentWatermarkInMs(), {}, []
        for name, at in zip(updates.index, updates.tolist()):
            table = (None if pd.isna(name) else name,)
            known = self.latest.getValue(table) if self.latest.containsKey(table) else None
            at = max(at, known[0]) if known else at
            if at + self.threshold_ms < now:
                due[table[0]] = at
                if known:
                    self.latest.removeKey(table)
            else:
                self.latest.updateValue(table, (at,))
                waiting.append(at)
        yield from self._emit(due, min(waiting, default=None), now)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now, due, waiting = timerValues.getCurrentWatermarkInMs(), {}, []
        for (name,), (at,) in self.latest.iterator():
            if at + self.threshold_ms < now:
                due[name] = at
            else:
                waiting.append(at)
        for name in due:
            self.latest.removeKey((name,))
        yield from self._emit(due, min(waiting, default=None), now)


def read_update_stream(spark: SparkSession, path: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TABLE_UPDATES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_stale_tables(updates: DataFrame, threshold_days: int = 30, delay: str = "10 days",
                        buckets: int = 64) -> DataFrame:
    """Streaming DataFrame of tables as they turn stale by event time.

    Only the latest update of each table in each Arrow batch is shuffled, so a
    table with most of the events costs its bucket no more than others. ``buckets`` bounds
    the parallelism, and is fixed for the life of a checkpoint. Updates without a time are ignored.
    """
    updates.sparkSession.conf.set(*STATE_STORE)
    latest = (updates.where(F.col("update_time").isNotNull()).select("qualified_name", "update_time")
              .mapInArrow(_latest_per_batch, "qualified_name string, update_time timestamp"))
    events = (latest.withColumn("update_ms", F.unix_millis("update_time"))
              .withColumn("bucket", F.pmod(F.xxhash64("qualified_name"), F.lit(buckets)))
              .withWatermark("update_time", delay))
    stale = events.groupBy("bucket").transformWithStateInPandas(
        StaleWatch(threshold_days * DAY_MS), OUTPUT, "Append", "EventTime")
    return stale.select("qualified_name",
                        F.timestamp_millis("last_update_ms").alias("last_update_time"),
                        F.timestamp_millis("stale_at_ms").alias("stale_at"))


def start_stale_watch(updates: DataFrame, out_path: str, checkpoint: str,
                      threshold_days: int = 30, delay: str = "10 days",
                      available_now: bool = True) -> StreamingQuery:
    writer = (stream_stale_tables(updates, threshold_days, delay).writeStream
              .format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append")
              .queryName(f"stale_watch_{uuid.uuid4().hex[:8]}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_stale_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch ``table_updates`` read as a stream; return the tables emitted as stale."""
    root = run_folder(spark, "stream_stale_tables")
    query = start_stale_watch(read_update_stream(spark, tables_dir, glob="table_updates.parquet"),
                              f"{root}/stale", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(
        "qualified_name string, last_update_time timestamp, stale_at timestamp"
    ).parquet(f"{root}/stale")
