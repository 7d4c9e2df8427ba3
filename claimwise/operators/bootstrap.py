"""Bootstrap resamples of scored rows, drawn by counts instead of row by row.

A resample with replacement is a multinomial draw over the distinct (score, label) pairs.
These are numbered in order of score and form a tree: a node's draws are split among its
children, then theirs among their children. Every split is seeded by its place in the tree,
so a resample has exactly as many rows as the data and depends on nothing but the data and
the seed, and no task handles more than NODE_CHILDREN scores of a group at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.columns import safe_ratio
from claimwise.operators import evaluation as ev
from claimwise.operators.ordering import ordered_running_totals
from claimwise.session import materialize

NODE_CHILDREN = 1000


def _generator(seed: int, level: int, key: tuple) -> np.random.Generator:
    return np.random.default_rng([seed, level, zlib.crc32(repr(tuple(map(str, key))).encode())])


def _split_draws(nodes: DataFrame, draws: DataFrame, by: list[str], level: int, seed: int) -> DataFrame:
    """Share the draws of each node among its children: (*by, node, draws) of the children."""
    def split(key: tuple, children: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        children = children.sort_values("node")
        share = children["rows"].to_numpy(float)
        taken = _generator(seed, level, key).multinomial(np.asarray(parent["draws"].iloc[0]), share / share.sum())
        return children[[*by, "node"]].assign(draws=list(taken.T))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.select(*by).schema)
    children = nodes.withColumn("parent", F.floor(F.col("node") / NODE_CHILDREN))
    return children.groupBy(*by, "parent").cogroup(draws.withColumnRenamed("node", "parent").groupBy(*by, "parent")) \
        .applyInPandas(split, f"{schema}, node long, draws array<long>")


def resampled_metrics(df: DataFrame, by: Sequence[str], threshold: float, resamples: int = 1000,
                      seed: int = 42) -> DataFrame:
    """``auc``, ``accuracy``, ``recall``, ``precision``, ``f1`` and ``f2`` of each resample of each group.

    ``df`` has ``label`` and ``score``; a score of ``threshold`` or more is positive. ``auc``
    is null in resamples without both classes.
    """
    by = list(by)
    scores = materialize(ordered_running_totals(ev.distinct_score_counts(df, by), by, ev.SCORE, ["pos", "neg"])
                         .select(*by, ev.SCORE, "pos", "neg", F.floor((F.col("rank") - 1) / NODE_CHILDREN).alias("node")))
    levels = [scores.groupBy(*by, "node").agg(F.sum(F.col("pos") + F.col("neg")).alias("rows"))]
    most = scores.agg(F.max("node")).first()[0] or 0
    while most:
        levels.append(levels[-1].groupBy(*by, F.floor(F.col("node") / NODE_CHILDREN).alias("node"))
                      .agg(F.sum("rows").alias("rows")))
        most //= NODE_CHILDREN
    draws = levels[-1].select(*by, "node", F.array_repeat("rows", resamples).alias("draws"))
    for level in reversed(range(len(levels) - 1)):
        draws = _split_draws(levels[level], draws, by, level + 1, seed)

    def resample(key: tuple, cells: pd.DataFrame, node: pd.DataFrame) -> pd.DataFrame:
        """Class counts of one node's scores in each resample, and the pairs ranked right among them."""
        cells = cells.sort_values("score")
        share = np.concatenate([cells["pos"], cells["neg"]]).astype(float)
        taken = _generator(seed, 0, key).multinomial(np.asarray(node["draws"].iloc[0]), share / share.sum())
        pos, neg = taken[:, :len(cells)], taken[:, len(cells):]
        above = cells["score"].to_numpy() >= threshold
        below = np.cumsum(neg, axis=1) - neg
        out = pd.DataFrame({"resample": np.arange(resamples), "pos": pos.sum(axis=1), "neg": neg.sum(axis=1),
                            "tp": pos[:, above].sum(axis=1), "fp": neg[:, above].sum(axis=1),
                            "pairs": (pos * (below + neg / 2)).sum(axis=1)})
        return out.assign(**dict(zip([*by, "node"], key)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in scores.select(*by).schema)
    parts = scores.groupBy(*by, "node").cogroup(draws.groupBy(*by, "node")).applyInPandas(
        resample, f"{schema}, node long, resample long, pos long, neg long, tp long, fp long, pairs double")
    lower = Window.partitionBy(*by, "resample").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    pairs = F.col("pairs") + F.col("pos") * F.coalesce(F.sum("neg").over(lower), F.lit(0))
    totals = parts.withColumn("pairs", pairs).groupBy(*by, "resample").agg(
        F.sum("pairs").alias("pairs"), F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"))
    counts = totals.withColumn("fn", F.col("P") - F.col("tp")).withColumn("tn", F.col("N") - F.col("fp"))
    return counts.select(*by, "resample", safe_ratio(F.col("pairs"), F.col("P") * F.col("N")).alias("auc"),
                         *ev.metrics_from_counts())
