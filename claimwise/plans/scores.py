"""Score evaluation jobs over stored model scores.

Vehicle scores are joined to their claims for the fraud label; healthcare
scores to the provider labels. Rows with a NULL or NaN score are left out of
evaluation (``score_validation`` lists them with a reason).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.columns import equals_flag, flag
from claimwise.operators import evaluation as ev
from claimwise.operators.bootstrap import resampled_metrics
from claimwise.operators.ordering import exact_quantile
from claimwise.session import materialize, output_path
from claimwise.sources.files import parquet_sink
from claimwise.sources.tables import read_table

BY = ["model"]
FIXED_THRESHOLD = 0.5
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def vehicle_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, PolicyNumber, label, score) for usable vehicle scores with a claim."""
    scores = ev.clean_scores(read_table(spark, data_dir, "vehicle_scores"))
    claims = read_table(spark, data_dir, "vehicle_claims").select(
        "PolicyNumber", F.col("FraudFound_P").cast("int").alias("label"))
    return scores.join(claims, on="PolicyNumber", how="inner").select(
        "model", "PolicyNumber", "label", "score")


def provider_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, Provider, label, score) for usable healthcare scores with a label."""
    scores = ev.clean_scores(read_table(spark, data_dir, "provider_scores"))
    labels = read_table(spark, data_dir, "provider_labels").select(
        "Provider", equals_flag("PotentialFraud", "Yes").alias("label"))
    return scores.join(labels, on="Provider", how="inner").select(
        "model", "Provider", "label", "score")


def score_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp per model at threshold 0.5 (score >= 0.5 is positive)."""
    return ev.confusion_matrix(vehicle_scored(spark, data_dir), FIXED_THRESHOLD, BY)


def score_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, recall, precision, F1 and F2 per model at threshold 0.5."""
    return ev.classification_metrics(vehicle_scored(spark, data_dir), FIXED_THRESHOLD, BY)


def f2_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """F2 of every model at each of the 50 grid thresholds from 0.05 to 0.95."""
    return ev.threshold_sweep(vehicle_scored(spark, data_dir), BY, beta=2.0)


def best_f2_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the grid threshold with the highest F2 (ties to the lowest)."""
    sweep = ev.threshold_sweep(vehicle_scored(spark, data_dir), BY, beta=2.0)
    return ev.best_threshold(sweep, BY, "f2").select("model", "threshold_index", "threshold",
                                                     "f2")


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the grid threshold with the highest F1 (ties to the lowest)."""
    sweep = ev.threshold_sweep(vehicle_scored(spark, data_dir), BY, beta=1.0)
    return ev.best_threshold(sweep, BY, "f1").select("model", "threshold_index", "threshold",
                                                     "f1")


def score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per model, ties counting half."""
    return ev.roc_auc(vehicle_scored(spark, data_dir), BY)


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per model with collinear points dropped."""
    return ev.roc_curve(vehicle_scored(spark, data_dir), BY)


def roc_curve_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under each model's ROC curve."""
    return ev.curve_area(ev.roc_curve(vehicle_scored(spark, data_dir), BY), BY)


def score_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points per model with the positive base rate."""
    return ev.pr_curve(vehicle_scored(spark, data_dir), BY)


def score_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision (step-wise PR area) per model."""
    return ev.average_precision(vehicle_scored(spark, data_dir), BY)


def score_roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUC per model from 10,000 equal-width score bins."""
    return ev.binned_roc_auc(vehicle_scored(spark, data_dir), BY)


def score_quantiles_approx(spark: SparkSession, data_dir: str,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate score deciles per model (rank error at most n / accuracy)."""
    scores = ev.clean_scores(read_table(spark, data_dir, "vehicle_scores"))
    qs = scores.groupBy("model").agg(
        F.percentile_approx("score", DECILES, accuracy).alias("values"))
    return qs.select("model", F.posexplode("values").alias("i", "value")).select(
        "model", F.element_at(F.array(*[F.lit(q) for q in DECILES]), F.col("i") + 1)
        .alias("q"), F.col("value").cast("double").alias("value"))


def recall_priority_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the best-precision threshold whose recall is at least 91%."""
    return ev.recall_priority_threshold(vehicle_scored(spark, data_dir), BY, 0.91)


def score_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of min-max scaled model scores per claim, and how many models it used.

    Per-model minimum and maximum are one small aggregate joined back by model;
    the per-claim mean is a grouped aggregate on PolicyNumber.
    """
    scores = read_table(spark, data_dir, "vehicle_scores").select(
        "PolicyNumber", "model",
        F.when(~F.isnan("score"), F.col("score")).alias("score"))
    rng = scores.groupBy("model").agg(F.min("score").alias("lo"), F.max("score").alias("hi"))
    scaled = scores.join(rng, on="model", how="inner").select(
        "PolicyNumber",
        F.when(F.col("score").isNull(), F.lit(None).cast("double"))
        .when(F.col("hi") == F.col("lo"), F.lit(0.0))
        .otherwise((F.col("score") - F.col("lo")) / (F.col("hi") - F.col("lo"))).alias("s"))
    return scaled.groupBy("PolicyNumber").agg(
        F.avg("s").alias("ensemble"), F.count("s").cast("int").alias("models_used"))


def contamination_flags(spark: SparkSession, data_dir: str, model: str = "isolation_forest",
                        contamination: float = 0.06) -> DataFrame:
    """Flag scores strictly above the exact (1 - contamination) quantile."""
    scores = ev.clean_scores(read_table(spark, data_dir, "vehicle_scores")).filter(
        F.col("model") == model).select("PolicyNumber", "model", "score")
    cut = exact_quantile(scores, ["model"], "score", 1.0 - contamination)
    return scores.join(cut, on="model", how="inner").select(
        "PolicyNumber", "score", F.col("quantile").alias("cut"),
        flag(F.col("score") > F.col("quantile")).alias("flag"))


def all_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """(dataset, model, label, score) of all usable scores of both datasets."""
    return vehicle_scored(spark, data_dir).select(
        F.lit("vehicle").alias("dataset"), "model", "label", "score").unionByName(
        provider_scored(spark, data_dir).select(
            F.lit("healthcare").alias("dataset"), "model", "label", "score"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, average precision, rows and positives per (dataset, model)."""
    rows = materialize(all_scored(spark, data_dir))
    by = ["dataset", "model"]
    counts = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                                   F.count_if(F.col("label") == 1).alias("positives"))
    return (counts.withColumn("base_rate", F.col("positives") / F.col("rows"))
            .join(ev.ranking_metrics(rows, by), on=by, how="left")
            .select(*by, "rows", "positives", "base_rate", "auc", "average_precision"))


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, recall, precision and F2 of every scorer with bootstrap 95% confidence intervals."""
    rows, by = materialize(all_scored(spark, data_dir)), ["dataset", "model"]
    metrics = ["auc", "recall", "precision", "f2"]
    exact = ev.classification_metrics(rows, FIXED_THRESHOLD, by).join(ev.roc_auc(rows, by), by, "left")
    resampled = resampled_metrics(rows, by, FIXED_THRESHOLD)
    bounds = resampled.unpivot(by, metrics, "metric", "value").groupBy(*by, "metric").agg(
        F.percentile("value", F.lit(0.025)).alias("lower"), F.percentile("value", F.lit(0.975)).alias("upper"))
    return exact.unpivot(by, metrics, "metric", "estimate").join(bounds, [*by, "metric"]).select(
        *by, "metric", "estimate", "lower", "upper")


def provider_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per healthcare scorer: best-F2 grid threshold, the confusion matrix and
    metrics there, and AUC."""
    rows = provider_scored(spark, data_dir)
    best = ev.best_threshold(ev.threshold_sweep(rows, BY, beta=2.0), BY, "f2").select(
        "model", "threshold")
    at = rows.join(best, on="model", how="inner")
    pred = F.col("score") >= F.col("threshold")
    pos, neg = F.col("label") == 1, F.col("label") == 0
    counts = at.groupBy("model", "threshold").agg(
        F.count_if(neg & ~pred).alias("tn"), F.count_if(neg & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"), F.count_if(pos & pred).alias("tp"))
    return counts.select("model", "threshold", "tn", "fp", "fn", "tp",
                         *ev.metrics_from_counts()).join(ev.roc_auc(rows, BY), "model", "left")


def score_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows unusable for evaluation, with the first failing reason.

    Rejected rows go to the table ``vehicle_score_quarantine``, the others to
    ``vehicle_scores_valid``, which evaluations can start from. Both replace earlier versions.
    """
    scores = read_table(spark, data_dir, "vehicle_scores")
    claims = read_table(spark, data_dir, "vehicle_claims").select(
        "PolicyNumber", F.lit(True).alias("__known"))
    s = F.col("score")
    reason = (F.when(s.isNull() | F.isnan(s), F.lit("null_score"))
              .when((s < 0) | (s > 1), F.lit("out_of_range"))
              .when(F.col("__known").isNull(), F.lit("unknown_claim")))
    checked = materialize(scores.join(claims, on="PolicyNumber", how="left")
                          .select(*scores.columns, reason.alias("reason")))
    parquet_sink(checked.where("reason IS NULL").drop("reason"), output_path(spark, data_dir, "vehicle_scores_valid"))
    path = output_path(spark, data_dir, "vehicle_score_quarantine")
    parquet_sink(checked.where("reason IS NOT NULL").select("PolicyNumber", "model", "score", "reason"), path)
    return spark.read.parquet(path)
