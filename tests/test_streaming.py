import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F
from metaloom.schemas import TABLE_UPDATES
from metaloom.streaming.stale_watch import _latest_per_batch, read_update_stream, start_stale_watch


def land_in_parts(df, order_col, folder, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order; yield after each part."""
    tagged = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col))).cache()
    for i in range(1, parts + 1):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1) \
            .write.mode("append").parquet(folder)
        yield i


def test_stale_watch_shuffles_the_latest_update_of_each_table():
    at = [dt.datetime(2024, 1, d) for d in (3, 9, 5, 1)]
    batch = pa.RecordBatch.from_pydict({"qualified_name": ["a", "a", "a", None], "update_time": at})
    (latest,) = _latest_per_batch(iter([batch]))
    assert latest.to_pydict() == {"qualified_name": ["a", None], "update_time": [at[1], at[3]]}
    assert list(_latest_per_batch(iter([batch.slice(0, 0)]))) == []


def test_stale_watch_emits_each_table_in_its_turn_across_restarts(spark, scratch):
    start = dt.datetime(2024, 1, 1)
    # Days of updates in each batch; "busy" moves the watermark on.
    batches = [[("a", 0), ("b", 0), (None, 1), ("busy", 20)], [("b", 35), ("busy", 45)], [("busy", 80)]]
    emitted = []
    for batch in batches:
        rows = [(name, start + dt.timedelta(days), start + dt.timedelta(days), "dml") for name, days in batch]
        spark.createDataFrame(rows, TABLE_UPDATES).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        start_stale_watch(read_update_stream(spark, f"{scratch}/landing"), f"{scratch}/stale",
                          f"{scratch}/ckpt").awaitTermination()
        emitted.append(sorted(((r["last_update_time"] - start).days, r["qualified_name"])
                              for r in spark.read.parquet(f"{scratch}/stale").collect()))
    assert emitted == [[], [(0, "a"), (1, None)], [(0, "a"), (1, None), (35, "b")]]
