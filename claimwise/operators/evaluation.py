"""Evaluation of scored rows: confusion counts, threshold sweeps, ROC and PR.

Every operator takes a frame with grouping columns ``by`` (for example
``model``), an integer ``label`` (1 positive, 0 negative) and a double
``score`` without NULL or NaN, and returns a DataFrame.

* Fixed-threshold counts and the 50-point sweep are single aggregates with
  conditional counts: partial aggregation on every partition, no sort, no
  per-row explode.
* Curves and exact AUC first collapse rows to one row per distinct score
  (ties become counts), then take the order with
  ``ordering.ordered_running_totals``, so no single task ever holds all scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.columns import f_beta, ratio_or_zero, safe_ratio
from claimwise.operators.ordering import ordered_running_totals
from claimwise.session import materialize

LABEL = "label"
SCORE = "score"


def threshold_grid(lo: float = 0.05, hi: float = 0.95, n: int = 50) -> list[float]:
    """``n`` evenly spaced thresholds, both ends included: i * ((hi - lo) / (n - 1)) + lo."""
    step = (hi - lo) / (n - 1)
    return [i * step + lo for i in range(n)]


def clean_scores(df: DataFrame) -> DataFrame:
    """Drop rows whose score is NULL or NaN (NaN compares as larger than 1)."""
    return df.filter(F.col(SCORE).isNotNull() & ~F.isnan(F.col(SCORE)))


# ---------------------------------------------------------------- fixed threshold

def confusion_matrix(df: DataFrame, threshold: float | Column, by: Sequence[str] = ()
                     ) -> DataFrame:
    """tn, fp, fn, tp per group; predicted positive when score >= threshold."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = F.col(SCORE) >= t
    pos = F.col(LABEL) == 1
    neg = F.col(LABEL) == 0
    return df.groupBy(*by).agg(
        F.count_if(neg & ~pred).alias("tn"), F.count_if(neg & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"), F.count_if(pos & pred).alias("tp"))


def metrics_from_counts(tn: str = "tn", fp: str = "fp", fn: str = "fn", tp: str = "tp"
                        ) -> list[Column]:
    """Accuracy, recall, precision, F1 and F2 from confusion counts (0 for 0/0)."""
    c = F.col
    return [
        ratio_or_zero(c(tp) + c(tn), c(tp) + c(tn) + c(fp) + c(fn)).alias("accuracy"),
        ratio_or_zero(c(tp), c(tp) + c(fn)).alias("recall"),
        ratio_or_zero(c(tp), c(tp) + c(fp)).alias("precision"),
        f_beta(c(tp), c(fp), c(fn), 1.0).alias("f1"),
        f_beta(c(tp), c(fp), c(fn), 2.0).alias("f2"),
    ]


def classification_metrics(df: DataFrame, threshold: float, by: Sequence[str] = ()
                           ) -> DataFrame:
    return confusion_matrix(df, threshold, by).select(*by, *metrics_from_counts())


# ---------------------------------------------------------------- threshold sweep

def threshold_sweep(df: DataFrame, by: Sequence[str] = (), grid: Sequence[float] | None = None,
                    beta: float = 2.0, metric: str | None = None) -> DataFrame:
    """tp, fp, fn and F-beta at every grid threshold, one row per (group, index).

    One aggregate computes all 2 x len(grid) conditional counts in a single
    pass; the wide result (one row per group) is then unpivoted.
    """
    grid = list(grid) if grid is not None else threshold_grid()
    metric = metric or ("f2" if beta == 2 else "f1" if beta == 1 else "f_beta")
    # Built as SQL expression text: one call per expression instead of one per
    # operator keeps plan construction cheap for the 100 conditional counts.
    # Thresholds are written as double literals (``D``) with round-trip precision.
    aggs = [F.expr(f"count_if({LABEL} = 1)").alias("__p")]
    for i, t in enumerate(grid):
        aggs += [F.expr(f"count_if({LABEL} = 1 AND {SCORE} >= {t!r}D)").alias(f"__tp{i}"),
                 F.expr(f"count_if({LABEL} = 0 AND {SCORE} >= {t!r}D)").alias(f"__fp{i}")]
    wide = df.groupBy(*by).agg(*aggs)
    points = ", ".join(
        f"named_struct('threshold_index', {i}, 'threshold', {t!r}D, 'tp', __tp{i}, "
        f"'fp', __fp{i}, 'fn', __p - __tp{i})" for i, t in enumerate(grid))
    long = wide.select(*by, F.expr(f"inline(array({points}))"))
    return long.select(*by, F.col("threshold_index").cast("int").alias("threshold_index"),
                       "threshold", "tp", "fp", "fn",
                       f_beta("tp", "fp", "fn", beta).alias(metric))


def best_threshold(sweep: DataFrame, by: Sequence[str] = (), metric: str = "f2") -> DataFrame:
    """The grid point with the greatest metric per group; ties to the lowest threshold."""
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    ranked = sweep.withColumn("__r", F.row_number().over(
        w.orderBy(F.col(metric).desc(), F.col("threshold").asc())))
    return ranked.filter(F.col("__r") == 1).drop("__r")


# ---------------------------------------------------------------- ranking metrics

def distinct_score_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (group, distinct score) with its positive and negative counts."""
    return df.groupBy(*by, SCORE).agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg"))


def _descending_run(df: DataFrame, by: Sequence[str], num_slices: int | None) -> DataFrame:
    """Running class counts by falling score; ``df`` is read once, for the counts per score."""
    return ordered_running_totals(materialize(distinct_score_counts(df, by)), by, SCORE, ["pos", "neg"],
                                  descending=True, num_slices=num_slices)


def ranking_metrics(df: DataFrame, by: Sequence[str] = (), num_slices: int | None = None
                    ) -> DataFrame:
    """``auc`` and ``average_precision`` per group, from one pass over the ordered scores."""
    run = _descending_run(df, by, num_slices)
    agg = run.groupBy(*by).agg(F.sum(_ranked_pairs()).alias("__pairs"), F.sum(_weighted_precision()).alias("__s"),
                               F.max("total_pos").alias("P"), F.max("total_neg").alias("N"))
    return agg.select(*by, safe_ratio(F.col("__pairs"), F.col("P") * F.col("N")).alias("auc"),
                      safe_ratio("__s", "P").alias("average_precision"))


def _ranked_pairs() -> Column:
    """Per distinct score, the pairs of a positive here and a negative below; ties count half."""
    return F.col("pos") * (F.col("total_neg") - F.col("cum_neg") + F.col("neg") / 2.0)


def _weighted_precision() -> Column:
    return F.col("pos") * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))


def roc_auc(df: DataFrame, by: Sequence[str] = (), num_slices: int | None = None
            ) -> DataFrame:
    """Exact AUC per group: P(score_pos > score_neg) + P(tie) / 2.

    Per distinct score s (descending), its positives beat every negative below
    s and tie with the negatives at s. NULL when a class is absent.
    """
    run = _descending_run(df, by, num_slices)
    agg = run.groupBy(*by).agg(F.sum(_ranked_pairs()).alias("__pairs"), F.max("total_pos").alias("P"),
                               F.max("total_neg").alias("N"))
    return agg.select(*by, safe_ratio(F.col("__pairs"), F.col("P") * F.col("N")).alias("auc"))


def roc_points(df: DataFrame, by: Sequence[str] = (), num_slices: int | None = None
               ) -> DataFrame:
    """All ROC points (one per distinct score, descending) with a keep flag.

    A point is redundant when the step into it equals the step out of it in
    both FP and TP (both second differences zero); the start point (0, 0) and
    the last point are always kept.
    """
    run = _descending_run(df, by, num_slices)
    redundant = (F.col("next_neg").isNotNull() & (F.col("next_neg") == F.col("neg"))
                 & (F.col("next_pos") == F.col("pos")))
    return run.select(*by, F.col(SCORE).alias("threshold"), "rank", "pos", "neg",
                      F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
                      "total_pos", "total_neg", (~redundant).alias("keep"))


def roc_curve(df: DataFrame, by: Sequence[str] = (), num_slices: int | None = None
              ) -> DataFrame:
    """ROC points per group after dropping collinear ones, numbered from 0."""
    pts = roc_points(df, by, num_slices).filter("keep").select(
        *by, "threshold", "tp", "fp", "total_pos", "total_neg")
    numbered = ordered_running_totals(pts.withColumn("__k", F.lit(1)), by, "threshold",
                                      ["__k"], descending=True, num_slices=num_slices)
    curve = numbered.select(*by, F.col("rank").cast("int").alias("point"), "threshold",
                            safe_ratio("fp", "total_neg").alias("fpr"),
                            safe_ratio("tp", "total_pos").alias("tpr"))
    totals = df.groupBy(*by).agg(F.count_if(F.col(LABEL) == 1).alias("P"),
                                 F.count_if(F.col(LABEL) == 0).alias("N"))
    start = totals.select(*by, F.lit(0).alias("point"), F.lit(None).cast("double")
                          .alias("threshold"),
                          F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                          F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return start.unionByName(curve)


def curve_area(curve: DataFrame, by: Sequence[str] = (), x: str = "fpr", y: str = "tpr",
               order: str = "point", num_slices: int | None = None) -> DataFrame:
    """Trapezoid area under a curve given as numbered points."""
    run = ordered_running_totals(curve.select(*by, order, x, y), by, order, [x, y],
                                 num_slices=num_slices)
    piece = (F.col(f"next_{x}") - F.col(x)) * (F.col(f"next_{y}") + F.col(y)) / 2.0
    return run.groupBy(*by).agg(F.sum(piece).alias("area"))


def pr_curve(df: DataFrame, by: Sequence[str] = (), num_slices: int | None = None
             ) -> DataFrame:
    """Precision-recall points: the end point (0, 1), then one per distinct score."""
    run = _descending_run(df, by, num_slices)
    base_rate = safe_ratio("total_pos", F.col("total_pos") + F.col("total_neg"))
    pts = run.select(*by, F.col("rank").cast("int").alias("point"),
                     F.col(SCORE).alias("threshold"),
                     safe_ratio("cum_pos", "total_pos").alias("recall"),
                     safe_ratio("cum_pos", F.col("cum_pos") + F.col("cum_neg"))
                     .alias("precision"),
                     base_rate.alias("base_rate"))
    totals = df.groupBy(*by).agg(F.count_if(F.col(LABEL) == 1).alias("P"),
                                 F.count(F.lit(1)).alias("n"))
    end = totals.select(*by, F.lit(0).alias("point"), F.lit(None).cast("double")
                        .alias("threshold"), F.lit(0.0).alias("recall"),
                        F.lit(1.0).alias("precision"), safe_ratio("P", "n").alias("base_rate"))
    return end.unionByName(pts)


def average_precision(df: DataFrame, by: Sequence[str] = (), num_slices: int | None = None
                      ) -> DataFrame:
    """Step-wise area under the PR curve: sum of delta-recall x precision."""
    run = _descending_run(df, by, num_slices)
    agg = run.groupBy(*by).agg(F.sum(_weighted_precision()).alias("__s"),
                               F.max("total_pos").alias("P"))
    return agg.select(*by, safe_ratio("__s", "P").alias("average_precision"))


def recall_priority_threshold(df: DataFrame, by: Sequence[str] = (), target: float = 0.91,
                              num_slices: int | None = None) -> DataFrame:
    """Among distinct scores whose recall reaches ``target``, the best precision
    (ties to the higher threshold), with recall, precision and F2 there."""
    run = _descending_run(df, by, num_slices)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    fn = F.col("total_pos") - tp
    cand = run.filter(F.col("total_pos") > 0).select(
        *by, F.col(SCORE).alias("threshold"), (tp / F.col("total_pos")).alias("recall"),
        (tp / (tp + fp)).alias("precision"),
        f_beta(tp, fp, fn, 2.0).alias("f2")).filter(F.col("recall") >= F.lit(float(target)))
    best = cand.groupBy(*by).agg(F.max_by(F.struct("threshold", "recall", "precision", "f2"),
                                          F.struct("precision", "threshold")).alias("b"))
    return best.select(*by, "b.*")


def binned_roc_auc(df: DataFrame, by: Sequence[str] = (), bins: int = 10000) -> DataFrame:
    """AUC from per-bin class counts (bins over each group's score range).

    Scores are mapped to ``bins`` equal-width bins; rows in one bin count as
    ties. One aggregate builds the bin table, so the order is taken over at
    most ``bins`` rows per group instead of over all scores.
    """
    by = list(by)
    if not by:
        df, by = df.withColumn("__all", F.lit(0)), ["__all"]
    rng = df.groupBy(*by).agg(F.min(SCORE).alias("__lo"), F.max(SCORE).alias("__hi"))
    width = F.col("__hi") - F.col("__lo")
    pos_in = F.when(width > 0, (F.col(SCORE) - F.col("__lo")) / width).otherwise(F.lit(0.0))
    binned = df.join(rng, on=by, how="inner").withColumn(
        "__bin", F.least(F.floor(pos_in * bins), F.lit(bins - 1)))
    counts = binned.groupBy(*by, "__bin").agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg"))
    w = Window.partitionBy(*by)
    below = F.coalesce(F.sum("neg").over(w.orderBy("__bin").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    pairs = counts.select(*by, (F.col("pos") * (below + F.col("neg") / 2.0)).alias("pairs"),
                          F.sum("pos").over(w).alias("P"), F.sum("neg").over(w).alias("N"))
    agg = pairs.groupBy(*by).agg(F.sum("pairs").alias("pairs"), F.max("P").alias("P"),
                                 F.max("N").alias("N"))
    out = agg.filter((F.col("P") > 0) & (F.col("N") > 0)).select(
        *by, (F.col("pairs") / (F.col("P") * F.col("N"))).alias("auc"))
    return out.drop("__all")
