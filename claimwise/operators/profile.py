"""Table profiles: shapes, null counts and class distributions.

Each profile is one aggregate pass over the table; per-column results are
unpivoted from the single aggregate row, so the work does not grow with the
number of columns beyond one counter each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, null_count, rows) for every column, in table order."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"),
                 F.lit(i).alias("column_position"))
        for i, c in enumerate(df.columns)])).alias("kv")
    return wide.select(pairs, F.col("__rows").alias("rows")).select("kv.*", "rows")


def null_profile(df: DataFrame) -> DataFrame:
    """Null count per column, listing only columns that have nulls."""
    return null_counts(df).filter(F.col("null_count") > 0).select(
        "column_name", F.col("null_count").cast("long").alias("null_count"))


def null_profile_with_share(df: DataFrame, table_name: str) -> DataFrame:
    """Null count and share of rows per column that has nulls, tagged by table."""
    return null_counts(df).filter(F.col("null_count") > 0).select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        (F.col("null_count") / F.col("rows")).cast("double").alias("null_share"))


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and column counts, split into numeric and other columns.

    Column counts come from the schema; the row count is one distributed count.
    """
    numeric = sum(1 for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES))
    total = len(df.columns)
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count",
        F.lit(total).cast("int").alias("column_count"),
        F.lit(numeric).cast("int").alias("numeric_columns"),
        F.lit(total - numeric).cast("int").alias("other_columns"))


def class_distribution(df: DataFrame, label: str, count_name: str = "rows",
                       by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per class and their share of all rows (per ``by`` group).

    The class counts are a distributed aggregate; the share is computed over
    that small result.
    """
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    return counts.withColumn("share", (F.col(count_name) / F.sum(count_name).over(w))
                             .cast("double"))


def column_range(df: DataFrame, cols: list[str]) -> DataFrame:
    """Global min and max of each column, in one pass."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)
