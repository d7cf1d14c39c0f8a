"""Joins on keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def own_shuffle(df: DataFrame, key: str) -> DataFrame:
    """``df``, aggregated by ``key``, as the small side of a join on a hot key.

    Adaptive execution splits a hot key over several tasks only where both sides are
    shuffled for the join, and a table just aggregated by the key would not be. So the
    key (an integer, text or bytes) is passed through an expression that keeps its value
    but that the planner does not take for the same column. The cost is one more
    shuffle of one row per key.
    """
    kind = df.schema[key].dataType.typeName()
    if kind in ("string", "binary"):
        return df.withColumn(key, F.concat(key, F.lit("" if kind == "string" else b"")))
    return df.withColumn(key, F.col(key).bitwiseXOR(F.lit(0)))
