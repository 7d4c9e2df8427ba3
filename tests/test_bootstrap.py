"""Bootstrap intervals: the right spread, exact sizes, and the same for any partitioning."""

from __future__ import annotations

import numpy as np
import pytest

from claimwise.operators import bootstrap
from claimwise.plans import scores

METRICS = ["auc", "recall", "precision", "f2"]


def plain_metrics(label: np.ndarray, score: np.ndarray) -> list[float]:
    order = np.argsort(score, kind="stable")
    _, first, count = np.unique(score[order], return_index=True, return_counts=True)
    rank = np.repeat(first + (count + 1) / 2, count)
    p, n = label.sum(), (1 - label).sum()
    auc = (rank[label[order] == 1].sum() - p * (p + 1) / 2) / (p * n)
    tp, fp = ((score >= 0.5) & (label == 1)).sum(), ((score >= 0.5) & (label == 0)).sum()
    return [auc, tp / p, tp / (tp + fp), 5 * tp / (5 * tp + 4 * (p - tp) + fp)]


@pytest.mark.parametrize("children", [1000, 7])
def test_resamples_are_spread_like_plain_ones(monkeypatch, spark, children):
    """Made-up scores of two models; with few children to a node the tree has several levels."""
    monkeypatch.setattr(bootstrap, "NODE_CHILDREN", children)
    rng = np.random.default_rng(3)
    label = (rng.random(600) < 0.3).astype(int)
    score = np.round(np.clip(0.35 + 0.2 * label + rng.normal(0, 0.2, 600), 0, 1), 2)
    frame = spark.createDataFrame([(m, int(y), float(s)) for m in "ab" for y, s in zip(label, score)],
                                  "model string, label int, score double")
    found = bootstrap.resampled_metrics(frame, ["model"], 0.5).toPandas().sort_values(["model", "resample"])
    again = bootstrap.resampled_metrics(frame.repartition(5, "score"), ["model"], 0.5).toPandas()
    assert found.reset_index(drop=True).equals(again.sort_values(["model", "resample"]).reset_index(drop=True))
    picks = [rng.integers(0, 600, 600) for _ in range(4000)]
    plain = np.array([plain_metrics(label[i], score[i]) for i in picks])
    for model in "ab":
        ours = found[found.model == model]
        assert len(ours) == 1000
        for column, name in zip(plain.T, METRICS):
            low, high = np.quantile(column, [0.025, 0.975])
            assert np.quantile(ours[name], [0.025, 0.975]) == pytest.approx([low, high], abs=0.12 * (high - low))


def test_intervals_hold_the_estimates(spark, sf0001):
    found = scores.metric_confidence_intervals(spark, sf0001).collect()
    compared = {(r.dataset, r.model): r.auc for r in scores.model_comparison(spark, sf0001).collect()}
    assert len(found) == 4 * len(compared)
    assert all(r.lower <= r.estimate <= r.upper for r in found if r.lower is not None)
    assert {(r.dataset, r.model): r.estimate for r in found if r.metric == "auc"} == pytest.approx(compared)
