"""Input profiles of the healthcare tables: shapes, null counts, class balance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.columns import equals_flag
from claimwise.operators import profile
from claimwise.plans.healthcare import provider_features_frame
from claimwise.sources.tables import read_table

HEALTHCARE_TABLES = ["provider_labels", "beneficiaries", "inpatient_claims",
                     "outpatient_claims"]


def healthcare_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and numeric / other column counts of the four healthcare tables."""
    shapes = [profile.table_shape(read_table(spark, data_dir, t), t) for t in HEALTHCARE_TABLES]
    return reduce(DataFrame.unionByName, shapes)


def beneficiary_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per member-table column that has nulls."""
    return profile.null_profile(read_table(spark, data_dir, "beneficiaries"))


def claims_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per column that has nulls, for each claim table."""
    return reduce(DataFrame.unionByName, [
        profile.null_profile_with_share(read_table(spark, data_dir, t), t)
        for t in ("inpatient_claims", "outpatient_claims")])


def provider_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud / non-fraud provider counts and shares among all labels and among
    the providers kept in the feature table."""
    labels = read_table(spark, data_dir, "provider_labels").select(
        F.lit("labels").alias("stage"), equals_flag("PotentialFraud", "Yes").alias("is_fraud"))
    kept = provider_features_frame(spark, data_dir).select(
        F.lit("features").alias("stage"), equals_flag("PotentialFraud", 1).alias("is_fraud"))
    both = labels.unionByName(kept)
    return profile.class_distribution(both, "is_fraud", count_name="providers",
                                      by=("stage",)).select(
        "stage", F.col("is_fraud").cast("int").alias("is_fraud"), "providers", "share")
