"""A vehicle fraud model that is fitted once, saved with all it learned, and applied anywhere."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.columns import sigmoid
from claimwise.models import inputs
from claimwise.models.balanced_logistic import fit_balanced_logistic
from claimwise.operators import transforms
from claimwise.plans.vehicle import VehicleFit, vehicle_feature_table


@dataclass(frozen=True)
class Term:
    """One feature of the model: where it comes from, how it is standardized, and its weight."""

    source: str
    level: str | None
    mean: float
    deviation: float
    weight: float

    def column(self) -> Column:
        """Its part of the log-odds; a missing value counts as the mean."""
        z = (inputs.encoded(self.source, self.level) - F.lit(self.mean)) / F.lit(self.deviation)
        return F.coalesce(z * F.lit(self.weight), F.lit(0.0))


@dataclass(frozen=True)
class VehicleModel:
    """Balanced logistic regression on vehicle claims with its fill values and category levels."""

    fills: dict
    terms: list[Term]
    intercept: float

    @classmethod
    def fit(cls, claims: DataFrame) -> VehicleModel:
        """Fit on labelled claims; the driver gets statistics and weights only."""
        fills = VehicleFit.fit(claims)
        features = vehicle_feature_table(claims, fills)
        encoding = inputs.vehicle_encoding(features)
        cols = inputs.positional(len(encoding))
        rows = inputs.materialize(features.select(
            F.col("FraudFound_P").alias("label"),
            *[inputs.encoded(src, level).alias(c) for (src, level, _), c in zip(encoding, cols)]).dropna())
        stats = transforms.standardize_stats(rows, cols)
        model, _ = fit_balanced_logistic(transforms.standardize_with(rows, stats).cache(), cols)
        return cls(vars(fills), [Term(src, level, *stats[c], float(w)) for (src, level, _), c, w
                                 in zip(encoding, cols, model.coefficients.toArray())], float(model.intercept))

    def score(self, claims: DataFrame) -> DataFrame:
        """``PolicyNumber`` and fraud probability of each claim, by itself; works on streams too.

        Labels aren't used, and a category level that the model hasn't seen sets no indicator.
        """
        features = vehicle_feature_table(claims, VehicleFit(**self.fills))
        odds = reduce(Column.__add__, [t.column() for t in self.terms], F.lit(self.intercept))
        return features.select("PolicyNumber", sigmoid(odds).alias("score"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON object, replacing an earlier one."""
        spark.createDataFrame([(json.dumps(asdict(self)),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VehicleModel | None:
        """The model saved at ``path``, or None if there is none yet."""
        try:
            row = spark.read.text(path).first()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        if row is None:
            return None
        saved = json.loads(row.value)
        return cls(saved["fills"], [Term(**t) for t in saved["terms"]], saved["intercept"])
