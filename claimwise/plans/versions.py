"""Batch claim-version reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwise.operators.versions import claim_rows, duplicate_report
from claimwise.sources.tables import read_table


def claim_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims submitted more than once, with row and version counts and arrival times."""
    rows = claim_rows([(read_table(spark, data_dir, "inpatient_claims"), "IP"),
                       (read_table(spark, data_dir, "outpatient_claims"), "OP")])
    return duplicate_report(rows)
