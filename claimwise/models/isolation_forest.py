"""Isolation forest (Liu, Ting and Zhou, 2008) as Spark jobs.

Fitting:

1. Each tree takes the ``psi`` training rows with the smallest tree-seeded hash,
   a sample without replacement from the whole table, at every table size.
   Only pairs of a row and a tree whose hash is small enough to matter are made.
2. ``groupBy("tree").applyInPandas`` grows one tree per group with NumPy:
   a random non-constant feature and a uniform cut per node, depth limit
   ceil(log2 psi). Trees come back as node rows; the forest (trees x at most
   2 * psi nodes) is the only thing collected.

Scoring broadcasts the forest and walks every row through all trees in a
``mapInArrow`` batch: score = 2 ** (-mean path length / c(psi)), where a leaf
of size m adds c(m) = 2 H(m - 1) - 2 (m - 1) / m to its depth.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.session import materialize

EULER = 0.5772156649
NODE_SCHEMA = ("tree int, node int, feature int, cut double, left int, right int, "
               "size long, depth int")


def average_path(n) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _grow(tree_id: int, X: np.ndarray, limit: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng([seed, tree_id])
    nodes: list[list] = []

    def build(rows: np.ndarray, depth: int) -> int:
        idx = len(nodes)
        nodes.append([tree_id, idx, -1, 0.0, -1, -1, len(rows), depth])
        if depth >= limit or len(rows) <= 1:
            return idx
        sub = X[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if varying.size == 0:
            return idx
        q = int(rng.choice(varying))
        cut = float(rng.uniform(lo[q], hi[q]))
        go_left = sub[:, q] < cut
        left = build(rows[go_left], depth + 1)
        right = build(rows[~go_left], depth + 1)
        nodes[idx][2:6] = [q, cut, left, right]
        return idx

    build(np.arange(len(X)), 0)
    return [tuple(n) for n in nodes]


class IsolationForestModel:
    def __init__(self, nodes: pd.DataFrame, features: list[str], psi: int):
        self.features = features
        self.psi = psi
        self.trees = {int(t): g.sort_values("node").reset_index(drop=True)
                      for t, g in nodes.groupby("tree")}

    def arrays(self):
        """Per-tree arrays (feature, cut, left, right, leaf adjustment)."""
        out = []
        for t in sorted(self.trees):
            g = self.trees[t]
            adj = g["depth"].to_numpy(float) + average_path(g["size"].to_numpy(float))
            out.append((g["feature"].to_numpy(), g["cut"].to_numpy(), g["left"].to_numpy(),
                        g["right"].to_numpy(), adj))
        return out

    def score(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """Add ``score`` (higher is more anomalous) to every row of ``df``."""
        spark = df.sparkSession
        forest = spark.sparkContext.broadcast(self.arrays())
        feats = list(self.features)
        norm = float(average_path(np.array([self.psi]))[0]) or 1.0
        fields = [df.schema[c] for c in keep]
        out_schema = T.StructType(fields + [T.StructField("score", T.DoubleType())])

        def run(batches):
            trees = forest.value
            for rb in batches:
                X = np.column_stack([rb.column(f).to_numpy(zero_copy_only=False)
                                     .astype(float) for f in feats])
                total = np.zeros(rb.num_rows)
                for feature, cut, left, right, adj in trees:
                    node = np.zeros(rb.num_rows, dtype=np.int64)
                    active = feature[node] >= 0
                    while active.any():
                        f = feature[node[active]]
                        go_left = X[np.flatnonzero(active), f] < cut[node[active]]
                        node[active] = np.where(go_left, left[node[active]],
                                                right[node[active]])
                        active = feature[node] >= 0
                    total += adj[node]
                mean_path = total / max(len(trees), 1)
                scores = np.power(2.0, -mean_path / norm)
                cols = [rb.column(k) for k in keep] + [pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(cols, names=keep + ["score"])

        return df.select(*keep, *feats).mapInArrow(run, out_schema)


def tree_samples(train: DataFrame, key: str, features: list[str], trees: int, psi: int, n: int,
                 seed: int) -> DataFrame:
    """``tree`` and the ``psi`` rows of ``train`` with the smallest hashes of (seed, tree, key)."""
    share = min(1.0, (2 * psi + 64) / max(n, 1))
    numbers = F.sequence(F.lit(0), F.lit(trees - 1))
    while True:
        bound = F.lit(min(int((share - 0.5) * 2.0 ** 64), 2 ** 63 - 1))
        small = F.filter(F.transform(numbers, lambda t: F.struct(
            F.xxhash64(F.lit(seed), t, F.col(key).cast("string")).alias("h"), t.alias("tree"))),
            lambda pick: pick["h"] <= bound)
        picks = materialize(train.select(key, *features, F.explode(small).alias("pick"))
                            .select("pick.tree", "pick.h", key, *features))
        full = picks.groupBy("tree").count().where(F.col("count") >= psi).count()
        if share == 1.0 or full == trees:
            break
        share = min(1.0, 2 * share)  # a tree found too few small hashes
    order = Window.partitionBy("tree").orderBy("h", key)
    return picks.withColumn("r", F.row_number().over(order)).where(F.col("r") <= psi).select("tree", key, *features)


def fit_isolation_forest(train: DataFrame, key: str, features: list[str], trees: int = 200,
                         max_samples: int = 256, seed: int = 42) -> IsolationForestModel:
    """Grow the forest on ``train`` (standardized features, no NULLs)."""
    n = train.count()
    psi = int(min(max_samples, n))
    limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    samples = tree_samples(train, key, features, trees, psi, n, seed)
    feats = list(features)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(key)
        X = pdf[feats].to_numpy(float)
        return pd.DataFrame(_grow(tree_id, X, limit, seed),
                            columns=["tree", "node", "feature", "cut", "left", "right", "size",
                                     "depth"])

    nodes = samples.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()
    return IsolationForestModel(nodes, feats, psi)
