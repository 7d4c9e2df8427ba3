"""The saved vehicle model, its streaming scores, and the yearly backtest."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimwise.models import backtest
from claimwise.models.saved_vehicle_model import VehicleModel
from claimwise.sources.tables import read_table
from claimwise.streaming.vehicle_scoring import streaming_vehicle_scoring


def test_new_claims_are_scored_once_by_the_saved_model(spark, sf0001, tmp_path):
    """Claims arrive in three parts; a made-up late one has a level that the model doesn't know."""
    claims = read_table(spark, sf0001, "vehicle_claims")
    path = f"{tmp_path}/vehicle_claims.parquet"
    claims.where("PolicyNumber % 3 <> 0").repartition(4).write.parquet(path)
    before = {r.PolicyNumber: r.score for r in streaming_vehicle_scoring(spark, str(tmp_path), 1).collect()}
    late = claims.where("PolicyNumber % 3 = 0").withColumn("Make", F.lit("A make from tomorrow"))
    late.withColumn("FraudFound_P", 1 - F.col("FraudFound_P")).write.mode("append").parquet(path)
    after = streaming_vehicle_scoring(spark, str(tmp_path)).collect()
    assert len(after) == claims.count() and len({r.PolicyNumber for r in after}) == len(after)
    assert {r.PolicyNumber: r.score for r in after if r.PolicyNumber in before} == before


def test_saved_model_comes_back_whole(spark, sf0001, tmp_path):
    assert VehicleModel.load(spark, str(tmp_path / "none")) is None
    model = VehicleModel.fit(read_table(spark, sf0001, "vehicle_claims"))
    model.save(spark, str(tmp_path / "model"))
    assert VehicleModel.load(spark, str(tmp_path / "model")) == model


def optimum(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Weights and intercept of the balanced logistic objective, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    s = c * np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    ridge = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (s * p * (1 - p))) @ x + ridge, x.T @ (s * (p - y)) + ridge @ w)
    return w


def test_later_labels_change_no_score(spark):
    """Made-up rows: labels from 2020 on are turned around."""
    rng = np.random.default_rng(1)
    data = [(i, int(rng.random() < 0.3), 2018.0 + i % 3, float(rng.normal()), 5.0) for i in range(300)]
    schema = "PolicyNumber long, label int, year double, a double, constant double"
    turned = [(i, 1 - y if when >= 2020 else y, when, a, c) for i, y, when, a, c in data]
    one, two = ({r.PolicyNumber: r.score for r in backtest.backtest_scores(
        spark.createDataFrame(rows, schema), "year", ["a", "constant"]).where("test_year = 2020").collect()}
        for rows in (data, turned))
    assert one == two and len(one) == 100
