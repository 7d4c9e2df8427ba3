"""Grid searches by stratified k-fold cross-validation, and the tuned experiments.

The tuning pool is the training and validation rows of the 72/8/20 split (test
rows never take part). It is dealt into five class-balanced folds; every grid
candidate is fitted once per fold on the other four folds, and its fold score
is the best F-beta over the 50-point threshold grid on the held-out fold. The
same fold drives early stopping, so fold scores are optimistic, as in the
usual "tune with early stopping" recipe. Candidates are ranked by the
unweighted mean of their fold scores, ties to the earlier candidate in grid
order.

The tuned experiment refits the winner on the training rows with early
stopping on the validation rows, keeps the threshold that was best at the
kept epoch, and scores the test rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.models import inputs, report
from claimwise.models.inputs import ModelTable
from claimwise.models.network_search import (NEURAL_GRID, NetworkRun, parameter_grid,
                                             score_rows, train_networks)
from claimwise.operators import splits

CV_FOLDS = 5
CV_EPOCHS, CV_PATIENCE = 500, 30

SEARCH_SCHEMA = ("rank int, candidate int, hidden_sizes string, dropout double, lr double, "
                 "weight_decay double, metric string, mean_score double, std_score double, "
                 "min_score double, max_score double, folds int, mean_best_epoch double")


def tuning_folds(table: ModelTable, k: int = CV_FOLDS, seed: int = inputs.SEED) -> DataFrame:
    """(label, fold, features) of the train and validation rows, ``k`` stratified folds."""
    pool = table.part("train", "validation")
    folded = splits.stratified_folds(pool, table.key, table.label, k, seed)
    return inputs.materialize(folded.select(F.col(table.label).alias("label"), "fold",
                                            *table.features))


def neural_cv_runs(table: ModelTable, beta: float, max_epochs: int = CV_EPOCHS,
                   patience: int = CV_PATIENCE, grid: dict | None = None,
                   seed: int = inputs.SEED) -> tuple[list[dict], list[NetworkRun]]:
    """Train one network per (candidate, fold); returns the candidates and the runs."""
    candidates = parameter_grid(grid or NEURAL_GRID)
    rows = tuning_folds(table, CV_FOLDS, seed)
    runs = [NetworkRun(run=c * CV_FOLDS + k, hidden=tuple(cand["hidden_sizes"]),
                       dropout=float(cand["dropout"]), lr=float(cand["lr"]),
                       weight_decay=float(cand["weight_decay"]), val_fold=k, seed=seed)
            for c, cand in enumerate(candidates) for k in range(CV_FOLDS)]
    train_networks(rows, table.features, runs, max_epochs, patience, beta)
    return candidates, runs


def rank_candidates(spark: SparkSession, candidates: list[dict], runs: list[NetworkRun],
                    metric: str) -> DataFrame:
    """Mean, spread and rank of each candidate's fold scores (one row per candidate).

    The fold scores are one number per fit, so the table is bounded by the
    grid size; the ranking is a window over that small table.
    """
    fold_rows = [(r.run // CV_FOLDS, r.val_fold, float(r.best or 0.0),
                  float(r.best_epoch or 0)) for r in runs]
    scores = spark.createDataFrame(fold_rows, "candidate int, fold int, score double, "
                                              "best_epoch double")
    params = spark.createDataFrame(
        [(i, str(tuple(c["hidden_sizes"])), float(c["dropout"]), float(c["lr"]),
          float(c["weight_decay"])) for i, c in enumerate(candidates)],
        "candidate int, hidden_sizes string, dropout double, lr double, weight_decay double")
    agg = scores.groupBy("candidate").agg(
        F.avg("score").alias("mean_score"), F.stddev_pop("score").alias("std_score"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.avg("best_epoch").alias("mean_best_epoch"))
    order = Window.orderBy(F.desc("mean_score"), F.asc("candidate"))
    return agg.join(params, on="candidate").select(
        F.row_number().over(order).alias("rank"), "candidate", "hidden_sizes", "dropout", "lr",
        "weight_decay", F.lit(metric).alias("metric"), "mean_score", "std_score", "min_score",
        "max_score", "folds", "mean_best_epoch")


def best_candidate(candidates: list[dict], runs: list[NetworkRun]) -> int:
    """Index of the candidate with the highest mean fold score (ties to the earliest)."""
    totals = [0.0] * len(candidates)
    for r in runs:
        totals[r.run // CV_FOLDS] += float(r.best or 0.0)
    means = [t / CV_FOLDS for t in totals]
    return max(range(len(means)), key=lambda i: (means[i], -i))


def neural_experiment(table: ModelTable, beta: float, max_epochs: int, patience: int,
                      seed: int = inputs.SEED, grid: dict | None = None) -> DataFrame:
    """Tune the neural grid by k-fold mean F-beta, refit the winner on the
    training rows with early stopping on validation F-beta, report on test."""
    spark = table.df.sparkSession
    sizes = report.split_sizes(table.df)
    candidates, runs = neural_cv_runs(table, beta, grid=grid, seed=seed)
    chosen = candidates[best_candidate(candidates, runs)]
    # One network: validation rows are fold 0, training rows fold 1.
    rows = inputs.materialize(table.part("train", "validation").select(
        F.col(table.label).alias("label"),
        F.when(F.col("split") == "validation", F.lit(0)).otherwise(F.lit(1)).alias("fold"),
        *table.features))
    model = NetworkRun(run=0, hidden=tuple(chosen["hidden_sizes"]),
                       dropout=float(chosen["dropout"]), lr=float(chosen["lr"]),
                       weight_decay=float(chosen["weight_decay"]), val_fold=0, seed=seed)
    stats = train_networks(rows, table.features, [model], max_epochs, patience, beta)
    threshold = float(model.best_threshold)
    test = score_rows(table.part("test").select(F.col(table.label).alias("label"),
                                                *table.features),
                      table.features, model, stats[0], ["label"])
    summary = report.test_summary(test, threshold)
    return report.supervised_report(spark, "neural", sizes, threshold, summary)


def neural_cv_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every neural grid candidate ranked by five-fold mean F2 on provider rows.

    Folds are dealt over the training and validation providers of the 72/8/20
    split; each fit runs up to 500 epochs with patience 30 on fold F2.
    """
    table = inputs.provider_model_table(spark, data_dir)
    candidates, runs = neural_cv_runs(table, beta=2.0)
    return rank_candidates(spark, candidates, runs, "f2")


def provider_neural_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neural scorer on provider features: tuned by five-fold F2, refit for up to
    1000 epochs with patience 50 on validation F2, reported on test rows."""
    return neural_experiment(inputs.provider_model_table(spark, data_dir), beta=2.0,
                             max_epochs=1000, patience=50)


def vehicle_neural_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neural scorer on encoded vehicle claims: tuned by five-fold F1, refit for
    up to 500 epochs with patience 30 on validation F1, reported on test rows."""
    return neural_experiment(inputs.vehicle_model_table(spark, data_dir), beta=1.0,
                             max_epochs=500, patience=30)
