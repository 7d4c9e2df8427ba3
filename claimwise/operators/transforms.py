"""Fitted transforms: one aggregate pass, then a projection.

Each transform fits its statistics with a single ``agg`` over the whole frame
(partial aggregation on every partition, one small final merge) and applies
them as literals in a projection. Only the fitted statistics - a handful of
numbers per column - reach the driver; rows never do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.columns import flag


def exact_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact (interpolated) median of each column's non-null values.

    ``median`` keeps a count per distinct value, so memory follows the number
    of distinct values, not rows; for continuous columns with very many
    distinct values use ``approx_medians``.
    """
    if not cols:
        return {}
    row = df.agg(*[F.median(c).alias(c) for c in cols]).first()
    return {c: (None if row[c] is None else float(row[c])) for c in cols}


def approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10000
                   ) -> dict[str, float | None]:
    """Greenwald-Khanna medians with rank error at most n / accuracy."""
    if not cols:
        return {}
    row = df.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in cols]).first()
    return {c: (None if row[c] is None else float(row[c])) for c in cols}


def fill_with(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace NULLs of each column by its fitted value (kept as double)."""
    return df.select(*[
        F.coalesce(F.col(c).cast("double"), F.lit(values[c]).cast("double")).alias(c)
        if c in values else F.col(c) for c in df.columns])


def median_impute(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULLs with the exact median of the whole column."""
    return fill_with(df, exact_medians(df, cols))


def standardize_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column (non-null values), one pass.

    A constant (or all-null) column gets divisor 1, so it maps to 0.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    stats = {}
    for c in cols:
        mean = row[f"m_{c}"]
        sd = row[f"s_{c}"]
        stats[c] = (0.0 if mean is None else float(mean),
                    1.0 if (sd is None or sd == 0.0) else float(sd))
    return stats


def standardize_with(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - mean) / sd per column with fitted statistics; NULL stays NULL."""
    return df.select(*[
        ((F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c)
        if c in stats else F.col(c) for c in df.columns])


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Per-class row counts with ratio and balanced weights.

    ratio: class 1 weighs count(0) / count(1), class 0 weighs 1.
    balanced: n / (2 * count(class)). The per-class counts are aggregated on
    the executors; the two-row result is then finished with a window over
    that tiny table.
    """
    counts = df.groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(F.lit(0))
    n = F.sum("rows").over(w)
    n_pos = F.sum(F.when(F.col("label") == 1, F.col("rows"))).over(w)
    n_neg = F.sum(F.when(F.col("label") == 0, F.col("rows"))).over(w)
    return counts.select(
        "label", "rows",
        F.when(F.col("label") == 1, F.try_divide(F.coalesce(n_neg, F.lit(0)).cast("double"),
                                                 n_pos.cast("double")))
        .otherwise(F.when(F.coalesce(n_pos, F.lit(0)) > 0, F.lit(1.0))).alias("weight_ratio"),
        (n.cast("double") / (F.lit(2.0) * F.col("rows"))).alias("weight_balanced"),
    )


def one_hot_levels(df: DataFrame, cols: Sequence[str], drop_first: bool = True) -> DataFrame:
    """Indicator columns of a one-hot encoding, with the rows each marks.

    Levels of each column sort by code point (Spark compares strings by their
    UTF-8 bytes, which is code-point order); the first level of each column is
    dropped. Counting runs as one distributed aggregate over (column, level);
    only the level table, one row per distinct level, is ranked.
    """
    order = {c: i for i, c in enumerate(cols)}
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("source_column"), F.col(c).cast("string").alias("level"))
        for c in cols])).alias("kv")).select("kv.*")
    counts = stacked.filter(F.col("level").isNotNull()).groupBy("source_column", "level").agg(
        F.count(F.lit(1)).alias("rows_marked"))
    col_order = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    ranked = counts.withColumn("col_index", F.element_at(col_order, F.col("source_column")))
    ranked = ranked.withColumn(
        "level_rank", F.row_number().over(Window.partitionBy("source_column").orderBy("level")))
    if drop_first:
        ranked = ranked.filter(F.col("level_rank") > 1)
    pos = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("col_index", "level"))
    return ranked.select(
        pos.cast("int").alias("position"), "source_column", "level",
        F.concat(F.col("source_column"), F.lit("_"), F.col("level")).alias("indicator"),
        "rows_marked")


def apply_one_hot(df: DataFrame, levels: list[tuple[str, str, str]]) -> DataFrame:
    """Add one 0/1 indicator column per (source_column, level, indicator)."""
    return df.select("*", *[flag(F.col(src) == F.lit(level)).alias(name)
                            for src, level, name in levels])
