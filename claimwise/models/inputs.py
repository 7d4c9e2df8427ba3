"""Model-ready tables: key, integer label, split, and ordered numeric features.

* Provider rows: every column of the provider feature table but the key and
  label is a feature.
* Vehicle rows: every numeric column of the vehicle feature table (but key and
  label), then one 0/1 indicator per one-hot level of the nine categorical
  columns (first level of each dropped), in indicator order.

Splits come from ``operators.splits`` (exact, seeded, partition-independent).
Standardization statistics are fitted on training rows only and applied to
every split; missing feature values become 0 after standardization, which is
the training mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.operators import splits, transforms
from claimwise.plans.healthcare import provider_features_frame
from claimwise.plans.vehicle import CATEGORICAL, vehicle_claims, vehicle_feature_table
from claimwise.session import materialize

SEED = 42
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


@dataclass
class ModelTable:
    """Rows with ``key``, ``label``, ``split`` and the feature columns in order.

    Feature columns carry positional names (``f0``, ``f1``, ...); ``names`` holds
    the readable names. One-hot indicators may differ only in letter case,
    which Spark's case-insensitive name resolution would treat as one column.
    """

    df: DataFrame
    key: str
    label: str
    features: list[str]
    names: list[str]

    def part(self, *names: str) -> DataFrame:
        return self.df.filter(F.col("split").isin(list(names)))


def positional(n: int) -> list[str]:
    return [f"f{i}" for i in range(n)]


def provider_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], list[str]]:
    """(rows, feature columns, feature names) of the provider feature table."""
    features = provider_features_frame(spark, data_dir)
    names = [c for c in features.columns if c not in ("Provider", "PotentialFraud")]
    cols = positional(len(names))
    rows = features.select("Provider", F.col("PotentialFraud").cast("int").alias("label"),
                           *[F.col(n).cast("double").alias(c) for n, c in zip(names, cols)])
    return materialize(rows), cols, names


def vehicle_indicators(features: DataFrame) -> list[tuple[str, str, str]]:
    """(source column, level, indicator name) of the one-hot encoding, in order.

    The level table has one row per distinct categorical level, so collecting
    it is bounded by the encoding's width, not by the number of claims.
    """
    levels = transforms.one_hot_levels(features, CATEGORICAL).orderBy("position").collect()
    return [(r.source_column, r.level, r.indicator) for r in levels]


def vehicle_encoding(features: DataFrame) -> list[tuple[str, str | None, str]]:
    """(source column, level, name) of every model feature; numeric ones have no level."""
    numeric = [f.name for f in features.schema.fields
               if isinstance(f.dataType, NUMERIC) and f.name not in ("PolicyNumber",
                                                                     "FraudFound_P")]
    return [(n, None, n) for n in numeric] + vehicle_indicators(features)


def encoded(source: str, level: str | None) -> Column:
    """The value of one model feature: a number, or 1 where a category has the given level."""
    if level is None:
        return F.col(source).cast("double")
    return F.when(F.col(source) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))


def vehicle_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], list[str]]:
    """(rows, feature columns, feature names) of the encoded vehicle claims."""
    features = vehicle_feature_table(vehicle_claims(spark, data_dir))
    encoding = vehicle_encoding(features)
    cols = positional(len(encoding))
    rows = features.select("PolicyNumber", F.col("FraudFound_P").cast("int").alias("label"),
                           *[encoded(src, level).alias(c) for (src, level, _), c in zip(encoding, cols)])
    return materialize(rows), cols, [name for _, _, name in encoding]


def with_split(rows: DataFrame, key: str, stratified: bool = True, val_size: float = 0.1,
               seed: int = SEED) -> DataFrame:
    """Assign the split once and keep the result, so later passes read it back."""
    return materialize(splits.train_val_test_split(rows, key, "label" if stratified else None,
                                                   0.2, val_size, seed))


def standardized(table: ModelTable, fit_on: tuple[str, ...] = ("train",)) -> ModelTable:
    """Standardize features with statistics of the ``fit_on`` splits; NULL -> 0."""
    stats = transforms.standardize_stats(table.part(*fit_on), table.features)
    out = materialize(table.df.select(
        table.key, table.label, "split",
        *[F.coalesce((F.col(c) - F.lit(m)) / F.lit(s), F.lit(0.0)).alias(c)
          for c, (m, s) in stats.items()]))
    return ModelTable(out, table.key, table.label, table.features, table.names)


def provider_model_table(spark: SparkSession, data_dir: str, stratified: bool = True,
                         val_size: float = 0.1) -> ModelTable:
    rows, cols, names = provider_table(spark, data_dir)
    return ModelTable(with_split(rows, "Provider", stratified, val_size), "Provider", "label",
                      cols, names)


def vehicle_model_table(spark: SparkSession, data_dir: str, stratified: bool = True,
                        val_size: float = 0.1) -> ModelTable:
    rows, cols, names = vehicle_table(spark, data_dir)
    return ModelTable(with_split(rows, "PolicyNumber", stratified, val_size), "PolicyNumber",
                      "label", cols, names)
