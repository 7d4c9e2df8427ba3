"""Model inputs: splits, folds, class weights, standardized features, matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators import splits, transforms
from claimwise.plans.healthcare import (HealthcareTables, labelled_providers_with_claims,
                                        provider_features_frame)
from claimwise.plans.vehicle import KEY as VEHICLE_KEY
from claimwise.plans.vehicle import LABEL as VEHICLE_LABEL
from claimwise.plans.vehicle import vehicle_claims

PROVIDER_KEY = "Provider"
PROVIDER_LABEL = "PotentialFraud"
SEED = 42


def _vehicle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_claims(spark, data_dir).select(
        VEHICLE_KEY, F.col(VEHICLE_LABEL).cast("int").alias(VEHICLE_LABEL))


def provider_train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified 72/8/20 split of the labelled providers, reproducible from seed 42."""
    rows = labelled_providers_with_claims(HealthcareTables(spark, data_dir))
    return splits.train_val_test_split(rows, PROVIDER_KEY, PROVIDER_LABEL, 0.2, 0.1, SEED)


def vehicle_train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified 72/8/20 split of the vehicle claims, reproducible from seed 42."""
    return splits.train_val_test_split(_vehicle_rows(spark, data_dir), VEHICLE_KEY,
                                       VEHICLE_LABEL, 0.2, 0.1, SEED)


def provider_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unstratified 80/20 train/test split of the labelled providers."""
    rows = labelled_providers_with_claims(HealthcareTables(spark, data_dir))
    return splits.train_val_test_split(rows, PROVIDER_KEY, None, 0.2, 0.0, SEED)


def provider_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-balanced folds over the labelled providers."""
    rows = labelled_providers_with_claims(HealthcareTables(spark, data_dir))
    return splits.stratified_folds(rows, PROVIDER_KEY, PROVIDER_LABEL, 5, SEED)


def vehicle_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-balanced folds over the vehicle claims."""
    return splits.stratified_folds(_vehicle_rows(spark, data_dir), VEHICLE_KEY, VEHICLE_LABEL,
                                   5, SEED)


def provider_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio and balanced class weights over the labelled providers."""
    rows = labelled_providers_with_claims(HealthcareTables(spark, data_dir))
    return transforms.class_weights(rows, PROVIDER_LABEL)


def vehicle_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio and balanced class weights over the vehicle claims."""
    return transforms.class_weights(_vehicle_rows(spark, data_dir), VEHICLE_LABEL)


def provider_feature_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in (PROVIDER_KEY, PROVIDER_LABEL)]


def provider_feature_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every provider feature as (x - mean) / population sd over the whole table."""
    features = provider_features_frame(spark, data_dir).cache()
    cols = provider_feature_columns(features)
    stats = transforms.standardize_stats(features, cols)
    return transforms.standardize_with(features, stats).select(PROVIDER_KEY, *cols,
                                                                PROVIDER_LABEL)


def provider_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, ordered feature array (NULLs kept as NULL elements) and integer label."""
    features = provider_features_frame(spark, data_dir)
    cols = provider_feature_columns(features)
    return features.select(PROVIDER_KEY, F.array(*[F.col(c).cast("double") for c in cols])
                           .alias("features"), F.col(PROVIDER_LABEL).alias("label"))
