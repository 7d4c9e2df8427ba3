"""A text quality classifier: naive Bayes scaled features under a linear hinge-loss model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.llm.common import map_texts, read_table

#: Labelled documents that the model is fitted on, at most; chosen by a hash of their ids.
SAMPLE_DOCUMENTS = 8000
THRESHOLD = 0.7
TRIGRAM_BITS = 16
SHAPES = 128
DIMENSIONS = (1 << TRIGRAM_BITS) + SHAPES + SHAPES * SHAPES

# Bits that say which kinds of bytes a word holds: lower case, upper case, digits,
# punctuation, non-ASCII.
KIND = np.array([0 if b <= 32 else 16 if b >= 127 else 1 if chr(b).islower() else 2 if chr(b).isupper()
                 else 4 if chr(b).isdigit() else 8 for b in range(256)], dtype=np.uint8)


def text_features(text: bytes | None, seen: np.ndarray) -> np.ndarray:
    """The n-grams that occur in a text, as sorted numbers below DIMENSIONS.

    They are the hashed byte trigrams, and single and paired word shapes. A shape says
    what kinds of bytes a word holds, whether it ends in punctuation, and whether it
    repeats the word before. ``seen`` is a scratch array of DIMENSIONS false values.
    """
    a = np.frombuffer(text or b"", dtype=np.uint8)
    if len(a) > 2:
        b = a.astype(np.uint32)
        code = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
        seen[code >> np.uint32(32 - TRIGRAM_BITS)] = True
    solid = a > 32
    start = np.flatnonzero(solid & ~np.concatenate([[False], solid[:-1]]))
    if len(start):
        kind = np.bitwise_or.reduceat(KIND[a], start).astype(np.int64)
        end = np.flatnonzero(solid & ~np.concatenate([solid[1:], [False]]))
        first = np.zeros(len(a), dtype=np.int64)
        first[start] = start
        place = np.arange(len(a)) - np.maximum.accumulate(first)
        weight = np.where(solid, (a.astype(np.int64) + 1) * (place % 61 * 2 + 1) ** 3, 0)
        word = np.add.reduceat(weight, start)
        same = np.concatenate([[False], (word[1:] == word[:-1])])
        shape = kind | (KIND[a[end]] == 8) * 32 | same * 64
        base = 1 << TRIGRAM_BITS
        seen[base + shape] = True
        seen[base + SHAPES + shape[:-1] * SHAPES + shape[1:]] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


@dataclass(frozen=True)
class QualityModel:
    """Weights of the n-grams and the scale that turns a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, found: np.ndarray) -> float:
        margin = self.bias + self.weights[found].sum() / max(1.0, len(found)) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def fit_hinge(rows: list[np.ndarray], sign: np.ndarray, ratio: np.ndarray, cost: np.ndarray,
              epochs: int, seed: int) -> tuple[np.ndarray, float]:
    """Weights of a linear support vector machine, by dual coordinate descent.

    Each row has the value ratio / sqrt(features) at its features and 1 for the bias.
    """
    weights, bias = np.zeros(len(ratio)), 0.0
    values = [ratio[r] / max(1, len(r)) ** 0.5 for r in rows]
    square = np.array([v @ v + 1 for v in values])
    dual = np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            gradient = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - gradient / square[i], 0.0), cost[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return weights * ratio, bias


def fit_scale(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through held-back margins (Platt's method)."""
    high, low = good.sum(), (~good).sum()
    target = np.where(good, (high + 1) / (high + 2), 1 / (low + 2))
    x, theta = np.stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(theta @ x, -30, 30)))
        hessian = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(hessian, x @ (p - target) + 1e-3 * theta), -5, 5)
    return float(theta[0]), float(theta[1])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS, epochs: int = 10,
                seed: int = 7) -> QualityModel:
    """Fit the classifier on at most ``sample`` documents of ``labels`` (doc_id, quality).

    Null labels and ids don't count, and a document labelled both ways is low quality.
    Log-count ratios and weights come from four fifths of the sample, the probability
    scale from the rest. Without documents of both classes, every score is the share of
    class 1 (a half if there are no labels).
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def kernel():
        seen = np.zeros(DIMENSIONS, dtype=bool)
        return lambda batch: [[text_features(t, seen).astype("<u4").tobytes() for t in batch]]

    found = (map_texts(texts, "text", T.StructType().add("found", "binary"), kernel, ["doc_id", "quality"])
             .orderBy(F.xxhash64("doc_id"), "found").limit(sample).collect())
    rows = [np.frombuffer(r["found"], dtype="<u4") for r in found]
    good = np.array([r["quality"] == 1 for r in found], dtype=bool)
    fit = np.arange(len(rows)) % 5 > 0
    if min(good[fit].sum(), (~good[fit]).sum()) == 0:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(DIMENSIONS), 0.0, 1.0, float(np.log(share / (1 - share))))
    counts = np.ones((2, DIMENSIONS))
    for i in np.flatnonzero(fit):
        counts[int(good[i]), rows[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    sign = np.where(good[fit], 1.0, -1.0)
    cost = np.where(sign > 0, 1.0, (sign > 0).sum() / (sign < 0).sum())
    weights, bias = fit_hinge([rows[i] for i in np.flatnonzero(fit)], sign, ratio, cost, epochs, seed)
    held = np.flatnonzero(~fit)
    margin = np.array([bias + weights[rows[i]].sum() / max(1, len(rows[i])) ** 0.5 for i in held])
    return QualityModel(weights, bias, *fit_scale(margin, good[held]))


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """Add ``score``, the probability that a text is of class 1, to the columns in ``keep``.

    Only the text counts. Null and empty texts have no n-grams and all get one score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kernel():
        seen = np.zeros(DIMENSIONS, dtype=bool)
        return lambda batch: [[shared.value.score(text_features(t, seen)) for t in batch]]

    return map_texts(docs, "text", T.StructType().add("score", "double"), kernel, keep)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the ids, whose labels are kept for measuring the classifier."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier fitted on the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return (score_quality(docs, fit_quality(docs, labels), ["doc_id"])
            .select("doc_id", is_held_out().alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
