"""Profiles of data tables, and the references between them that nobody declared.

Both read every table once. Rows become one small row per column and value, and
equal ones are counted within each task before they are shuffled. All else follows
from these counts, whose number is bounded by the distinct values: completeness, ranges and
identifiers of a column, and which columns hold the values of another table's key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaloom.functions.times import DAY_MS

VALUE = ["text", "whole", "number", "micros"]
COUNTED = "column_id int, table_name string, column_name string, kind string"


def _micros(c: Column, dtype: T.DataType) -> Column:
    """Microseconds since 1970; a time without a zone is read as UTC, whatever the session's zone."""
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    days = F.datediff(c, F.lit("1970-01-01").cast("date")).cast("bigint")
    if isinstance(dtype, T.DateType):
        return days * DAY_MS * 1000
    seconds = F.hour(c) * 3600 + F.minute(c) * 60
    return (days * DAY_MS + seconds * 1000) * 1000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def _value(name: str, dtype: T.DataType) -> tuple[str, dict[str, Column]]:
    """The kind of a column, and its value in the field that holds such values exactly."""
    c = F.col(f"`{name}`")
    if isinstance(dtype, T.IntegralType):
        return "whole", {"whole": c.cast("bigint")}
    if isinstance(dtype, T.NumericType):
        # Adding zero turns a negative zero into zero.
        return "number", {"number": F.nanvl(c.cast("double") + F.lit(0.0), F.lit(None).cast("double"))}
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "time", {"micros": _micros(c, dtype)}
    return "text" if isinstance(dtype, T.StringType) else "other", {"text": c.cast("string")}


def value_counts(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The columns of all tables, and how many rows hold each of their values.

    Returns (column_id, table_name, column_name, kind) and (column_id, text, whole,
    number, micros, n), where one of the four value fields is filled, or none for nulls.
    """
    columns, counted = [], []
    for table, df in tables.items():
        cells = []
        for field in df.schema.fields:
            kind, value = _value(field.name, field.dataType)
            nulls = {"text": F.lit(None).cast("string"), "whole": F.lit(None).cast("bigint"),
                     "number": F.lit(None).cast("double"), "micros": F.lit(None).cast("bigint")}
            cells.append(F.struct(F.lit(len(columns)).alias("column_id"),
                                  *[c.alias(name) for name, c in (nulls | value).items()]))
            columns.append((len(columns), table, field.name, kind))
        counted.append(df.select(F.inline(F.array(*cells))))
    rows = counted[0]
    for more in counted[1:]:
        rows = rows.union(more)
    spark = rows.sparkSession
    return spark.createDataFrame(columns, COUNTED), rows.groupBy("column_id", *VALUE).agg(F.count("*").alias("n"))


def _is_known() -> Column:
    return F.greatest(*[F.col(c).isNotNull() for c in VALUE])


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: counts, most frequent value, range, identifier or not.

    Repeated rows count each time. NaN counts as null, empty text does not. Distinct
    values are counted exactly. min_number and max_number are filled for numbers,
    min_time and max_time for times, and min_text, max_text (in code-point order) and
    mean_length for text. An identifier has a value of its own in every row.
    """
    columns, counts = value_counts(tables)
    known, text = _is_known(), F.col("kind") == "text"
    found = counts.groupBy("column_id").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~known, F.col("n"))).alias("null_count"),
        F.count_if(known).alias("distinct_count"), F.max(F.when(known, F.col("n"))).alias("top_count"),
        *[f(c).alias(f"{name}_{c}") for c in VALUE for name, f in (("min", F.min), ("max", F.max))],
        (F.sum(F.length("text") * F.col("n")) / F.sum(F.when(F.col("text").isNotNull(), F.col("n")))).alias("length"))
    zero = F.lit(0).cast("bigint")
    rows, nulls, top = (F.coalesce(c, zero) for c in ("row_count", "null_count", "top_count"))
    numbers = [F.coalesce(f"{end}_number", F.col(f"{end}_whole").cast("double")).alias(f"{end}_number")
               for end in ("min", "max")]
    return columns.join(found, "column_id", "left").select(
        "table_name", "column_name", rows.alias("row_count"), nulls.alias("null_count"),
        F.coalesce("distinct_count", zero).alias("distinct_count"), top.alias("top_count"),
        ((rows > 0) & (nulls == 0) & (top == 1)).alias("is_identifier"), *numbers,
        F.timestamp_micros("min_micros").alias("min_time"), F.timestamp_micros("max_micros").alias("max_time"),
        F.when(text, F.col("min_text")).alias("min_text"), F.when(text, F.col("max_text")).alias("max_text"),
        F.when(text, F.col("length")).alias("mean_length"))


def discover_references(tables: dict[str, DataFrame], max_orphans: float = 5) -> DataFrame:
    """Columns whose values are those of another table's key: likely foreign keys.

    A key is a column with a value of its own in every row. Whole numbers are compared
    by value, text exactly, other types not at all. Of the keys in other tables, a column's best
    one holds most of its distinct values (at a tie: the key with the fewest values,
    then the least name). The column refers to it if at most ``max_orphans`` percent
    of these values are missing from it. A column that shares no value with any
    key refers to none.

    Values meet by value: each one brings together the columns that hold it, which are at
    most as many as there are columns, however many rows they have.
    """
    columns, counts = value_counts(tables)
    columns = columns.where("kind IN ('whole', 'text')")
    per_column = counts.groupBy("column_id").agg(
        F.count_if(_is_known()).alias("values"), (F.count_if(~_is_known()) == 0).alias("filled"), F.max("n").alias("top"))
    facts = columns.join(per_column, "column_id").withColumn("is_key", F.col("filled") & (F.col("top") == 1)).drop(
        "filled", "top")
    holders = (counts.where("text IS NOT NULL OR whole IS NOT NULL").groupBy("text", "whole")
               .agg(F.collect_set("column_id").alias("holders")).groupBy("holders").agg(F.count("*").alias("shared")))
    pairs = (holders.select("shared", "holders", F.explode("holders").alias("column_id"))
             .select("shared", "column_id", F.explode("holders").alias("key_id"))
             .groupBy("column_id", "key_id").agg(F.sum("shared").alias("shared")))
    keys = facts.where("is_key").select(F.col("column_id").alias("key_id"), F.col("table_name").alias("ref_table"),
                                        F.col("column_name").alias("ref_column"), F.col("kind").alias("key_kind"),
                                        F.col("values").alias("key_values"))
    best = F.min(F.struct((-F.col("shared")).alias("rank"), "key_values", "ref_table", "ref_column"))
    orphans = F.col("distinct_values") + F.col("best.rank")
    return (pairs.join(facts.where("NOT is_key"), "column_id").join(keys, "key_id")
            .where((F.col("table_name") != F.col("ref_table")) & (F.col("kind") == F.col("key_kind")))
            .groupBy("table_name", "column_name", F.col("values").alias("distinct_values")).agg(best.alias("best"))
            .where(orphans * 100 <= F.col("distinct_values") * F.lit(max_orphans))
            .select("table_name", "column_name", "best.ref_table", "best.ref_column", "distinct_values",
                    orphans.alias("orphan_values"), "best.key_values"))
