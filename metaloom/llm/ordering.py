"""Running totals over data that no single task could sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaloom.llm.tables import keep


def running_total(df: DataFrame, order: list[str], weight: Column, name: str) -> DataFrame:
    """``df`` with column ``name``: the sum of ``weight`` over all rows before each.

    Rows are dealt out by ranges of ``order``, which should have few ties. Only one
    total per range meets in one place.
    """
    dealt = keep(df.withColumn("_weight", weight).repartitionByRange(*order)
                 .withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (dealt.groupBy("_range").agg(F.sum("_weight").alias("_sum"))
               .select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_earlier")))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("_inside", F.coalesce(F.sum("_weight").over(inside), F.lit(0)))
            .join(earlier, "_range").withColumn(name, F.col("_earlier") + F.col("_inside"))
            .drop("_range", "_weight", "_inside", "_earlier"))
