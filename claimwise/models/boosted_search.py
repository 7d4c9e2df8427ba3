"""Boosted-tree grid search by stratified five-fold cross-validation, the tuned
experiment on provider features, and the provider model saved as a table.

The tuning pool and folds are those of the neural search (train and validation rows of
the 72/8/20 split, five class-balanced folds). Every candidate is fitted on four folds,
its rounds kept by AUC on the fifth, where its best F2 over the 50-point threshold grid is
the fold score. All fits are tasks of one Spark job.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimwise.models import inputs, report
from claimwise.models.boosted_trees import (NODE_FIELDS, NODE_SCHEMA, START_MARGIN, BoostSettings,
                                            boost, fit_rows, fit_trees, score_with)
from claimwise.models.engine import run_fits
from claimwise.models.inputs import ModelTable
from claimwise.models.network_search import parameter_grid
from claimwise.models.tuning import CV_FOLDS, tuning_folds
from claimwise.operators import evaluation as ev
from claimwise.session import output_path

# The boosted-tree search grid: 3 x 2 x 2 x 3 x 2 = 72 candidates, last key fastest.
BOOSTED_TREES_GRID = {
    "max_depth": [4, 6, 8],
    "learning_rate": [0.05, 0.1],
    "subsample": [0.75, 0.9],
    "min_child_weight": [3, 5, 10],
    "reg_lambda": [1, 3],
}
CV_ROUNDS, CV_PATIENCE = 500, 30
REFIT_ROUNDS, REFIT_PATIENCE = 1000, 50


def best_grid_f(scored: DataFrame, beta: float) -> tuple[float, float]:
    """(threshold, F-beta) of the best 50-point grid threshold on (label, score)."""
    metric = "f2" if beta == 2.0 else "f1"
    best = ev.best_threshold(ev.threshold_sweep(scored, (), beta=beta, metric=metric),
                             (), metric).first()
    if best is None:
        return 0.5, 0.0
    return float(best.threshold), float(best[metric] or 0.0)


def best_fold_f(label: np.ndarray, score: np.ndarray, beta: float) -> float:
    """The best F-beta of one fold over the threshold grid."""
    flagged = score[:, None] >= np.array(ev.threshold_grid())
    hits = flagged[label == 1].sum(axis=0)
    of = beta ** 2 * (label == 1).sum() + flagged.sum(axis=0)
    return float(((1 + beta ** 2) * hits / np.maximum(of, 1)).max())


def boosted_cv_scores(table: ModelTable, beta: float = 2.0, grid: dict | None = None,
                      max_rounds: int = CV_ROUNDS, patience: int = CV_PATIENCE,
                      seed: int = inputs.SEED) -> DataFrame:
    """One row per (candidate, fold): ``score`` and ``best_round``."""
    candidates = [BoostSettings(**c) for c in parameter_grid(grid or BOOSTED_TREES_GRID)]
    rows = fit_rows(tuning_folds(table, CV_FOLDS, seed), table.features, "fold", seed)

    def fit(rows, i):
        candidate, fold = divmod(i, CV_FOLDS)
        held = rows.group == fold
        trees, score = boost(rows, held, candidates[candidate], max_rounds, patience, seed)
        return [{"candidate": candidate, "fold": fold, "score": best_fold_f(rows.label[held], score, beta),
                 "best_round": float(len(trees))}]

    return inputs.materialize(run_fits(table.df, rows, len(candidates) * CV_FOLDS,
                                       "candidate int, fold int, score double, best_round double", fit))


def rank_candidates(scores: DataFrame, candidates: list[dict], metric: str) -> DataFrame:
    """Mean, spread and rank of each candidate's fold scores; ties go to the lower candidate.

    The table is bounded by the size of the grid.
    """
    params = scores.sparkSession.createDataFrame(
        [(i, int(c["max_depth"]), *(float(c[k]) for k in list(BOOSTED_TREES_GRID)[1:]))
         for i, c in enumerate(candidates)],
        "candidate int, max_depth int, learning_rate double, subsample double, "
        "min_child_weight double, reg_lambda double")
    agg = scores.groupBy("candidate").agg(
        F.avg("score").alias("mean_score"), F.stddev_pop("score").alias("std_score"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        F.count(F.lit(1)).cast("int").alias("folds"), F.avg("best_round").alias("mean_best_round"))
    order = Window.orderBy(F.desc(F.round("mean_score", 12)), F.asc("candidate"))
    return agg.join(params, on="candidate").select(
        F.row_number().over(order).alias("rank"), "candidate", *BOOSTED_TREES_GRID,
        F.lit(metric).alias("metric"), "mean_score", "std_score", "min_score", "max_score", "folds",
        "mean_best_round")


def boosted_trees_cv_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boosted-tree grid candidate ranked by five-fold mean F2 on provider rows."""
    scores = boosted_cv_scores(inputs.provider_model_table(spark, data_dir))
    return rank_candidates(scores, parameter_grid(BOOSTED_TREES_GRID), "f2")


def boosted_trees_experiment(table: ModelTable, beta: float = 2.0, grid: dict | None = None,
                             seed: int = inputs.SEED) -> DataFrame:
    """Tune by five-fold mean F-beta, refit the winner on training rows keeping
    the rounds with the best validation AUC, take the best validation F-beta grid
    threshold and score the test rows once."""
    candidates = parameter_grid(grid or BOOSTED_TREES_GRID)
    ranked = rank_candidates(boosted_cv_scores(table, beta, grid, seed=seed), candidates, "f")
    chosen = candidates[ranked.where("rank = 1").first().candidate]
    trees = fit_trees(table.df, table.features, BoostSettings(**chosen), REFIT_ROUNDS, REFIT_PATIENCE, seed)
    threshold, _ = best_grid_f(score_with(table.part("validation"), table.features, trees, ["label"]), beta)
    test = score_with(table.part("test"), table.features, trees, ["label"])
    return report.supervised_report(table.df.sparkSession, "boosted_trees", report.split_sizes(table.df),
                                    threshold, report.test_summary(test, threshold))


def provider_boosted_trees_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on provider features: tuned by five-fold F2, refit for up to
    1000 rounds with patience 50 on validation AUC, reported on test rows."""
    return boosted_trees_experiment(inputs.provider_model_table(spark, data_dir), beta=2.0)


def provider_boosted_trees_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider fraud model as a table with one row per tree node, for audit and for
    scoring elsewhere; it replaces the model saved before.

    A row's log-odds are ``start_margin`` plus the values of the leaves that it reaches:
    values below ``cut`` go left, nulls as ``null_left`` says.
    """
    table = inputs.provider_model_table(spark, data_dir)
    trees = fit_trees(table.df, table.features, BoostSettings(), REFIT_ROUNDS, REFIT_PATIENCE)
    nodes = spark.createDataFrame([(t, *(tree[k][i].item() for k in NODE_FIELDS)) for t, tree in enumerate(trees)
                                   for i in range(len(tree["node"]))], NODE_SCHEMA)
    names = F.array(*[F.lit(n) for n in table.names])
    inner = F.col("feature") >= 0
    path = output_path(spark, data_dir, "provider_boosted_trees_model")
    nodes.select("tree", "node", F.when(inner, F.get(names, F.col("feature"))).alias("feature"),
                 *[F.when(inner, F.col(c)).alias(c) for c in ("cut", "left", "right", "null_left", "gain")],
                 "G", "H", F.when(~inner, F.col("leaf_value")).alias("leaf_value"),
                 F.lit(START_MARGIN).alias("start_margin")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
