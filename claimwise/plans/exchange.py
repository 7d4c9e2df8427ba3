"""Tables that come from or go to other tools as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwise.plans.healthcare import provider_features_frame
from claimwise.session import output_path
from claimwise.sources.files import csv_import, csv_sink, csv_source, parquet_sink
from claimwise.sources.tables import DECLARED_TYPES


def import_vehicle_claims(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load vehicle claims from CSV files; returns the typed table.

    The table, and that of malformed records as raw text, replace those of an earlier
    import of the same path.
    """
    rows, malformed = csv_import(spark, csv_path, DECLARED_TYPES["vehicle_claims"])
    parquet_sink(malformed, malformed_claims_path(spark, csv_path))
    path = output_path(spark, csv_path, "vehicle_claims")
    parquet_sink(rows, path)
    return spark.read.parquet(path)


def malformed_claims_path(spark: SparkSession, csv_path: str) -> str:
    """Where ``import_vehicle_claims`` puts the records that it sets aside."""
    return output_path(spark, csv_path, "vehicle_claims_malformed")


def provider_features_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled provider feature table as CSV; returns what a reader of the files gets."""
    table = provider_features_frame(spark, data_dir)
    path = output_path(spark, data_dir, "provider_features_csv")
    csv_sink(table, path)
    return csv_source(spark, path, table.schema)
