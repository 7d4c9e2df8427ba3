"""Tests of the vehicle fraud model on each year, after training on earlier years only."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.models import inputs
from claimwise.models.balanced_logistic import fit_balanced_logistic
from claimwise.models.logistic_adam import score_rows
from claimwise.operators import evaluation as ev
from claimwise.operators import transforms


def growing_windows(rows: DataFrame, year: str, features: list[str]) -> list[tuple[int, int, int, dict]]:
    """(year, earlier rows, earlier positives, {feature: (mean, deviation)}) for each year but the first.

    One aggregate gives each year's moments; those of all earlier years are then put
    together year by year, so no row is read twice. Constant features have deviation 1.
    """
    moments = rows.groupBy(F.col(year).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("positives"),
        F.array(*[F.avg(c) for c in features]).alias("mean"),
        F.array(*[F.var_pop(c) for c in features]).alias("variance")).orderBy("year").collect()
    n, positives, mean, squares, windows = 0, 0, np.zeros(len(features)), np.zeros(len(features)), []
    for m in moments:
        if n:
            deviation = np.sqrt(squares / n)
            constant = deviation <= 1e-9 * np.maximum(1, np.abs(mean))
            windows.append((m["year"], n, positives, {
                c: (float(a), float(s)) for c, a, s in zip(features, mean, np.where(constant, 1.0, deviation))}))
        step = np.array(m["mean"]) - mean
        squares = squares + np.array(m["variance"]) * m["n"] + step ** 2 * n * m["n"] / (n + m["n"])
        mean = mean + step * m["n"] / (n + m["n"])
        n, positives = n + m["n"], positives + m["positives"]
    return windows


def backtest_scores(rows: DataFrame, year: str, features: list[str]) -> DataFrame | None:
    """(test_year, n_train, PolicyNumber, label, score) of every year with both classes before it.

    None if there is no such year.
    """
    scored = []
    for test_year, n, positives, stats in growing_windows(rows, year, features):
        if 0 < positives < n:
            earlier = transforms.standardize_with(rows.where(F.col(year) < test_year), stats).cache()
            model, _ = fit_balanced_logistic(earlier, features)
            earlier.unpersist()
            test = transforms.standardize_with(rows.where(F.col(year) == test_year), stats)
            params = np.append(model.coefficients.toArray(), model.intercept)
            scored.append(score_rows(test, features, params, ["PolicyNumber", "label"]).select(
                F.lit(test_year).alias("test_year"), F.lit(n).cast("long").alias("n_train"),
                "PolicyNumber", "label", "score"))
    return reduce(DataFrame.unionByName, scored) if scored else None


def vehicle_yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and average precision of the balanced logistic model on each year but the first.

    Fill values and category levels come from the whole table; means, deviations, class
    weights and coefficients from earlier years only. The year itself is no feature.
    """
    rows, cols, names = inputs.vehicle_table(spark, data_dir)
    year = cols[names.index("Year")]
    features = [c for c in cols if c != year]
    scored = backtest_scores(rows.dropna(subset=cols), year, features)
    if scored is None:
        return spark.createDataFrame([], "test_year int, n_train long, n_test long, test_positives long, "
                                         "auc double, average_precision double")
    scored, by = inputs.materialize(scored), ["test_year"]
    counts = scored.groupBy("test_year", "n_train").agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("label") == 1).alias("test_positives"))
    return (counts.join(ev.ranking_metrics(scored, by), by, "left")
            .select("test_year", "n_train", "n_test", "test_positives", "auc", "average_precision"))
