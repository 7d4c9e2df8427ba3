"""Running sums, ranks and neighbours over a global order, without one-task windows.

A plain ``Window.partitionBy(model).orderBy(score)`` sends every distinct score
of a model to one task. ``ordered_running_totals`` instead:

1. fits slice bounds per group - approximate quantiles of the order key, a
   table of (groups x slices) numbers - once, and fixes them as data, so every
   branch of the plan (and every retried task) assigns the same slice;
2. totals every slice (a table of slices x groups rows) and turns those into
   per-slice offsets with a window over that small table;
3. finishes each slice with a window partitioned by ``(slice, *by)`` and adds
   the offsets; the first row of the following slice is carried over the same
   way, so ``next_*`` neighbours are right across slice edges.

The number of slices is a parameter, so the largest window partition is about
rows / slices however the rows are spread over groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE = "__slice"
ORDER = "__order"
BOUNDS = "__bounds"
# Broadcast the fitted bounds only below this many (group x slice) values.
MAX_BROADCAST_BOUNDS = 2_000_000


def _slices(df: DataFrame, num_slices: int | None) -> int:
    if num_slices:
        return num_slices
    spark = df.sparkSession
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def with_slices(df: DataFrame, by: Sequence[str], order: Column, num_slices: int,
                accuracy: int = 10000) -> DataFrame:
    """Add a ``SLICE`` id: contiguous, balanced ranges of ``order`` within each
    group, from bounds fitted once and fixed as a literal table.

    The slice is a non-decreasing function of ``order`` (compared as double),
    so rows that tie on it share a slice and each slice is one contiguous run
    of the full order.
    """
    by = list(by)
    base = df.withColumn(ORDER, order.cast("double"))
    qs = [i / num_slices for i in range(1, num_slices)]
    if not qs:
        return df.withColumn(SLICE, F.lit(0))
    fitted = base.groupBy(*by).agg(
        F.array_distinct(F.percentile_approx(ORDER, qs, accuracy)).alias(BOUNDS)).collect()
    spark = df.sparkSession
    schema = T.StructType([df.schema[b] for b in by]
                          + [T.StructField(BOUNDS, T.ArrayType(T.DoubleType()))])
    bounds = spark.createDataFrame([tuple(r) for r in fitted], schema)
    if len(fitted) * len(qs) <= MAX_BROADCAST_BOUNDS:
        bounds = F.broadcast(bounds)
    if by:
        joined = base.join(bounds, on=by, how="left")
    else:
        joined = base.withColumn("__k", F.lit(0)).join(
            bounds.withColumn("__k", F.lit(0)), on="__k", how="left").drop("__k")
    slice_id = F.coalesce(F.size(F.filter(F.col(BOUNDS), lambda b: b < F.col(ORDER))), F.lit(0))
    return joined.withColumn(SLICE, slice_id).drop(BOUNDS)


def ordered_running_totals(df: DataFrame, by: Sequence[str],
                           key: Column | str | Sequence[Column | str],
                           values: Sequence[str], descending: bool = False,
                           num_slices: int | None = None) -> DataFrame:
    """Add running totals, group totals, rank and next-row values.

    ``key`` is one column or a list (compared in turn); rows must be unique per
    ``(*by, key)`` (aggregate ties first). The first key column must be
    numeric; ``descending`` needs numeric keys. For each row:

    * ``cum_<v>``: sum of ``v`` over rows of its group up to and including it,
      in ascending key order (descending when ``descending``);
    * ``total_<v>``: sum of ``v`` over its group;
    * ``rank``: 1-based position of the row in its group's order;
    * ``next_<v>``: ``v`` of the following row in the order (NULL for the last).
    """
    by = list(by)
    keys = list(key) if isinstance(key, (list, tuple)) else [key]
    keys = [F.col(k) if isinstance(k, str) else k for k in keys]
    if descending:
        keys = [-k for k in keys]
    order_names = [f"__o{i}" for i in range(len(keys))]
    keyed = df.select("*", *[k.alias(n) for k, n in zip(keys, order_names)])
    ranged = with_slices(keyed, by, F.col(order_names[0]), _slices(df, num_slices)).withColumn(
        "__one", F.lit(1))
    vals = list(values) + ["__one"]
    order_cols = [F.col(n) for n in order_names]

    # Per-slice totals and first rows: a table of (slices x groups) rows.
    first_w = Window.partitionBy(SLICE, *by).orderBy(*order_cols)
    slice_tot = ranged.groupBy(SLICE, *by).agg(
        *[F.sum(v).alias(f"__slice_{v}") for v in vals],
        F.min_by(F.struct(*[F.col(v) for v in vals]), F.struct(*order_cols)).alias("__first"))
    before = Window.partitionBy(*by).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    nxt = Window.partitionBy(*by).orderBy(SLICE)
    offsets = slice_tot.select(
        SLICE, *by,
        *[F.coalesce(F.sum(f"__slice_{v}").over(before), F.lit(0)).alias(f"__off_{v}")
          for v in vals],
        *[F.sum(f"__slice_{v}").over(whole).alias(f"total_{v}") for v in values],
        *[F.lead(F.col(f"__first.{v}")).over(nxt).alias(f"__nextslice_{v}") for v in values])

    running = first_w.rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.select(
        "*",
        *[F.sum(v).over(running).alias(f"__run_{v}") for v in vals],
        *[F.lead(v).over(first_w).alias(f"__lead_{v}") for v in values])
    joined = within.join(offsets, on=[SLICE, *by], how="inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"__off_{v}") + F.col(f"__run_{v}")).alias(f"cum_{v}") for v in values],
        *[F.col(f"total_{v}") for v in values],
        (F.col("__off___one") + F.col("__run___one")).cast("long").alias("rank"),
        *[F.coalesce(F.col(f"__lead_{v}"), F.col(f"__nextslice_{v}")).alias(f"next_{v}")
          for v in values])


def exact_quantile(df: DataFrame, by: Sequence[str], value: str, q: float,
                   num_slices: int | None = None) -> DataFrame:
    """Exact quantile per group with linear interpolation between order statistics.

    Position q * (n - 1), counted from 0 in ascending order. Values are first
    collapsed to (value, count) pairs, so ties cost nothing; the order is then
    taken with ``ordered_running_totals``. Returns ``(*by, quantile)``.
    """
    by = list(by)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(
        F.count(F.lit(1)).alias("cnt"))
    run = ordered_running_totals(counts, by, value, ["cnt"], num_slices=num_slices)
    pos = F.lit(float(q)) * (F.col("total_cnt") - 1)
    lo_pos = F.floor(pos)
    hi_pos = F.ceil(pos)
    start = F.col("cum_cnt") - F.col("cnt")  # first 0-based position holding this value

    def covers(p: Column) -> Column:
        return (start <= p) & (p < F.col("cum_cnt"))

    picked = run.select(
        *by, pos.alias("pos"),
        F.when(covers(lo_pos), F.col(value)).alias("lo"),
        F.when(covers(hi_pos), F.col(value)).alias("hi"))
    agg = picked.groupBy(*by).agg(F.max("lo").alias("lo"), F.max("hi").alias("hi"),
                                  F.max("pos").alias("pos"))
    frac = F.col("pos") - F.floor(F.col("pos"))
    return agg.select(*by, (F.col("lo") + (F.col("hi") - F.col("lo")) * frac)
                      .cast("double").alias("quantile"))
