"""Reproducible train / validation / test splits and cross-validation folds.

Rows are ordered by a seeded 64-bit hash of their key (ties broken by the key
itself), so the assignment depends only on the seed and the row keys - never
on partitioning, file order or the number of executors. Sizes are exact:

* test takes ceil(test_size * n) rows; in a stratified split each class gets
  its proportional share, rounded by largest remainder so shares add up;
* validation takes ceil(val_size * m) of the m remaining rows, shared the same
  way, and is the next run of the same order;
* folds deal each class's ordered rows round-robin, so per-class fold sizes
  differ by at most one.

The per-class counts and quotas are a handful of numbers computed on the
executors; the rank within each class is taken with
``ordering.ordered_running_totals``, so no class is ever sorted in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.operators.ordering import ordered_running_totals


def seeded_hash(key: str | Column, seed: int, salt: str = "split") -> Column:
    """A 64-bit hash of (seed, salt, key): the row's place in a shuffled order."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(f"{seed}:{salt}"), k.cast("string"))


def largest_remainder(total: int, counts: dict) -> dict:
    """Share ``total`` among classes in proportion to ``counts``.

    Each class gets floor(share); the units left go to the largest fractional
    remainders (ties to the smaller class label), so the shares add to total.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    exact = {c: total * k / n for c, k in counts.items()}
    quota = {c: min(counts[c], math.floor(v)) for c, v in exact.items()}
    left = total - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - math.floor(exact[c])), c))
    i = 0
    while left > 0 and order:
        c = order[i % len(order)]
        if quota[c] < counts[c]:
            quota[c] += 1
            left -= 1
        i += 1
    return quota


def _ranked(df: DataFrame, key: str, strata: str | None, seed: int,
            salt: str) -> DataFrame:
    """Rows with their 1-based rank in the seeded order within their stratum."""
    by = [strata] if strata else []
    ordered = df.withColumn("__h", seeded_hash(key, seed, salt)).withColumn("__n", F.lit(1))
    ranked = ordered_running_totals(ordered, by, [F.col("__h"), F.col(key)], ["__n"])
    return ranked.drop("__h", "__n", "cum___n", "total___n", "next___n")


def _class_counts(df: DataFrame, strata: str | None) -> dict:
    if not strata:
        return {None: df.count()}
    return {r[0]: r[1] for r in df.groupBy(strata).count().collect()}


def _quota_column(strata: str | None, quotas: dict) -> Column:
    if not strata:
        return F.lit(int(quotas[None]))
    expr = F.lit(0)
    for c, q in quotas.items():
        expr = F.when(F.col(strata) == F.lit(c), F.lit(int(q))).otherwise(expr)
    return expr


def train_val_test_split(df: DataFrame, key: str, strata: str | None = None,
                         test_size: float = 0.2, val_size: float = 0.1, seed: int = 42,
                         split_col: str = "split") -> DataFrame:
    """Add ``split`` = train, validation or test with exact, stratified sizes.

    ``val_size=0`` gives a plain train / test hold-out; ``strata=None`` an
    unstratified one.
    """
    counts = _class_counts(df, strata)
    n = sum(counts.values())
    n_test = math.ceil(test_size * n)
    test_q = largest_remainder(n_test, counts)
    remaining = {c: counts[c] - test_q[c] for c in counts}
    n_val = math.ceil(val_size * sum(remaining.values())) if val_size else 0
    val_q = largest_remainder(n_val, remaining)
    ranked = _ranked(df, key, strata, seed, "split")
    t = _quota_column(strata, test_q)
    v = _quota_column(strata, val_q)
    split = (F.when(F.col("rank") <= t, F.lit("test"))
             .when(F.col("rank") <= t + v, F.lit("validation"))
             .otherwise(F.lit("train")))
    return ranked.withColumn(split_col, split).drop("rank")


def stratified_folds(df: DataFrame, key: str, strata: str | None, k: int = 5, seed: int = 42,
                     fold_col: str = "fold") -> DataFrame:
    """Add ``fold`` in 0..k-1, dealing each class's seeded order round-robin.

    Each class starts where the previous class stopped, so overall fold sizes
    also differ by at most one.
    """
    counts = _class_counts(df, strata)
    offsets, acc = {}, 0
    for c in sorted(counts, key=lambda x: (x is None, x)):
        offsets[c] = acc % k
        acc += counts[c]
    ranked = _ranked(df, key, strata, seed, "fold")
    off = _quota_column(strata, offsets)
    return ranked.withColumn(fold_col, F.pmod(F.col("rank") - 1 + off, F.lit(k)).cast("int")
                             ).drop("rank")
