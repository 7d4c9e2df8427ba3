"""How far the distribution of each column moves from one period to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_drift(table: DataFrame, period: str, columns: list[str]) -> DataFrame:
    """Compare each period's rows with all earlier ones, column by column.

    ``drift`` is the largest gap between the two cumulative shares for a numeric column
    (the Kolmogorov-Smirnov distance; null counts as the lowest value), and half the summed
    difference in shares for a text column (the total variation distance; null is a value
    of its own). Columns: ``period``, ``feature``, ``drift``, ``n_rows``, ``n_earlier``.
    The first period has nothing before it and is left out, as are rows without a period.

    Rows are counted once, by column, value and period; all comparisons work on these
    counts. Only the list of periods reaches the driver.
    """
    numeric = {f.name for f in table.schema.fields if isinstance(f.dataType, T.NumericType)}
    values = F.array(*[
        F.struct(F.lit(c).alias("feature"),
                 (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("number"),
                 (F.lit(None).cast("string") if c in numeric else F.col(c).cast("string")).alias("text"))
        for c in columns])
    counts = (table.where(F.col(period).isNotNull()).select(F.col(period).alias("since"), F.explode(values).alias("x"))
              .groupBy("x.feature", "x.number", "x.text", "since").agg(F.count(F.lit(1)).alias("n")))
    periods = sorted(r[0] for r in table.select(period).distinct().collect() if r[0] is not None)
    if len(periods) < 2:
        later = F.array().cast(T.ArrayType(table.schema[period].dataType))
    else:
        later = F.filter(F.array(*[F.lit(p) for p in periods[1:]]), lambda p: p >= F.col("since"))
    is_now = F.col("since") == F.col("period")
    paired = (counts.withColumn("period", F.explode(later)).groupBy("feature", "period", "number", "text")
              .agg(F.sum(F.when(is_now, F.col("n")).otherwise(0)).alias("now"),
                   F.sum(F.when(is_now, 0).otherwise(F.col("n"))).alias("before")))
    group = Window.partitionBy("feature", "period")
    up_to = group.orderBy(F.col("number").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, 0)
    n_rows, n_earlier = F.sum("now").over(group), F.sum("before").over(group)
    gaps = paired.select("feature", "period", n_rows.alias("n_rows"), n_earlier.alias("n_earlier"),
                         F.abs(F.col("now") / n_rows - F.col("before") / n_earlier).alias("gap"),
                         F.abs(F.sum("now").over(up_to) / n_rows - F.sum("before").over(up_to) / n_earlier).alias("total_gap"))
    return gaps.groupBy("period", "feature").agg(
        F.when(F.col("feature").isin(list(numeric)), F.max("total_gap")).otherwise(F.sum("gap") / 2).alias("drift"),
        F.first("n_rows").alias("n_rows"), F.first("n_earlier").alias("n_earlier"))
