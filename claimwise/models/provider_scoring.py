"""Fraud scores for providers without a label, and the reasons behind every provider's score.

Both use the balanced logistic model of ``balanced_logistic``, fitted on the labelled
providers, with the feature means and deviations of that fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.models import inputs
from claimwise.models.balanced_logistic import fit_balanced_logistic
from claimwise.operators import transforms
from claimwise.plans.healthcare import HealthcareTables, provider_feature_table
from claimwise.session import materialize


@dataclass
class ProviderModel:
    """A fitted linear model: per feature its coefficient, and its mean and deviation in the fit."""

    intercept: float
    terms: dict[str, tuple[float, float, float]]

    def contribution(self, feature: str) -> Column:
        """What a feature adds to the log-odds of fraud; null if its value is null."""
        coefficient, mean, deviation = self.terms[feature]
        return (F.col(feature).cast("double") - F.lit(mean)) / F.lit(deviation) * F.lit(coefficient)

    def score(self) -> Column:
        """The probability of fraud; null if any feature is null."""
        odds = sum((self.contribution(f) for f in self.terms), F.lit(self.intercept))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def fit_provider_model(spark: SparkSession, data_dir: str) -> tuple[ProviderModel, DataFrame]:
    """The model, and the labelled providers without null features that it was fitted on."""
    rows, cols, names = inputs.provider_table(spark, data_dir)
    complete = rows.select("Provider", "label", *[F.col(c).alias(n) for c, n in zip(cols, names)]).dropna(subset=names)
    stats = transforms.standardize_stats(complete, names)
    data = transforms.standardize_with(complete, stats).cache()
    fitted, _ = fit_balanced_logistic(data, names)
    data.unpersist()
    terms = {n: (float(w), *stats[n]) for n, w in zip(names, fitted.coefficients.toArray())}
    return ProviderModel(float(fitted.intercept), terms), complete


def unlabelled_provider_features(tables: HealthcareTables) -> DataFrame:
    """The feature table's columns for providers that have claims but no label row.

    Claims of labelled providers are dropped first, so only the others are rolled up.
    """
    labelled = tables.labels.select("Provider")
    tables.inpatient, tables.outpatient = (
        claims.where("Provider IS NOT NULL").join(labelled, "Provider", "left_anti")
        for claims in (tables.inpatient, tables.outpatient))
    tables.labels = (tables.inpatient.select("Provider").unionAll(tables.outpatient.select("Provider")).distinct()
                     .withColumn("PotentialFraud", F.lit(None).cast("string")))
    return provider_feature_table(tables).drop("PotentialFraud")


def unlabelled_provider_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud scores of the providers that bill claims but carry no label.

    One with a null feature stays, with a null score.
    """
    model, _ = fit_provider_model(spark, data_dir)
    return unlabelled_provider_features(HealthcareTables(spark, data_dir)).select(
        "Provider", model.score().alias("score"), "total_claims", "total_reimbursed")


def score_reasons(providers: DataFrame, model: ProviderModel) -> DataFrame:
    """One row per provider and feature, ranked by what the feature adds to the score.

    The features of a provider are sorted within its row, so nothing is shuffled.
    """
    reasons = F.array(*[
        F.struct((-model.contribution(f)).alias("order"), F.lit(f).alias("feature"),
                 F.col(f).cast("double").alias("value"), F.lit(mean).alias("fit_mean"),
                 model.contribution(f).alias("contribution"))
        for f, (_, mean, _) in model.terms.items()])
    return (providers.select("Provider", F.posexplode(F.sort_array(reasons)).alias("place", "reason"))
            .select("Provider", "reason.feature", "reason.value", "reason.fit_mean", "reason.contribution",
                    (F.col("place") + 1).alias("reason_rank")))


def provider_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every feature raises or lowers the fraud score of each provider, labelled or not."""
    model, labelled = fit_provider_model(spark, data_dir)
    names = list(model.terms)
    others = materialize(unlabelled_provider_features(HealthcareTables(spark, data_dir))).dropna(subset=names)
    return score_reasons(labelled.select("Provider", *names).unionByName(others.select("Provider", *names)), model)
