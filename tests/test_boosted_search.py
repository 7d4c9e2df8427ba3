"""Boosted trees: the laws of a fitted model, scores against a walk over the saved
nodes, the effect of the penalty, ranking ties, and the tuned experiment's report."""

from __future__ import annotations

import math

import numpy as np
import pytest

from claimwise.models import boosted_search as bs
from claimwise.operators.evaluation import threshold_grid

SMALL_GRID = {"max_depth": [2, 3], "learning_rate": [0.1], "subsample": [0.9],
              "min_child_weight": [1], "reg_lambda": [1, 3]}


def test_saved_model_scores_rows(spark, sf001):
    nodes = bs.provider_boosted_trees_model(spark, sf001).collect()
    roots = [n for n in nodes if n.node == 0]
    assert len(roots) == max(n.tree for n in nodes) + 1
    assert all((n.feature is None) == (n.leaf_value is not None) == (n.gain is None) for n in nodes)
