"""Streaming ingestion of claim files into one typed table with a quarantine.

Both claim tables are read as streams and unioned. Each row is checked
(ClaimID and BeneID present; claim dates - and for inpatient rows admission
and discharge dates - valid ``YYYY-MM-DD``). Valid rows are appended to the
typed claims table; invalid rows, with the first failing reason, to the
quarantine table. Both sinks are file sinks whose commit log sits beside the
data, and each query keeps its offsets in its own checkpoint, so a stop and
restart neither loses nor duplicates rows.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.columns import is_valid_date, parse_date_lenient
from claimwise.streaming.sources import job_state_root, run_to_completion, table_stream

TYPED_COLUMNS = ["ClaimID", "ClaimType", "BeneID", "Provider", "ClaimStartDt", "ClaimEndDt",
                 "AdmissionDt", "DischargeDt", "InscClaimAmtReimbursed", "DeductibleAmtPaid",
                 "AttendingPhysician", "OperatingPhysician", "ReceivedTs"]


def _shared_layout(df: DataFrame, claim_type: str) -> DataFrame:
    admission = F.col("AdmissionDt") if "AdmissionDt" in df.columns else F.lit(None)
    discharge = F.col("DischargeDt") if "DischargeDt" in df.columns else F.lit(None)
    return df.select(
        "ClaimID", F.lit(claim_type).alias("ClaimType"), "BeneID", "Provider",
        "ClaimStartDt", "ClaimEndDt", admission.cast("string").alias("AdmissionDt"),
        discharge.cast("string").alias("DischargeDt"), "InscClaimAmtReimbursed",
        "DeductibleAmtPaid", "AttendingPhysician", "OperatingPhysician", "ReceivedTs")


def rejection_reason() -> Column:
    """The first failing check of a claim row, or NULL when the row is valid."""
    is_ip = F.col("ClaimType") == "IP"
    return (F.when(F.col("ClaimID").isNull(), F.lit("missing_claim_id"))
            .when(F.col("BeneID").isNull(), F.lit("missing_bene_id"))
            .when(~is_valid_date("ClaimStartDt"), F.lit("invalid_claim_start"))
            .when(~is_valid_date("ClaimEndDt"), F.lit("invalid_claim_end"))
            .when(is_ip & ~is_valid_date("AdmissionDt"), F.lit("invalid_admission"))
            .when(is_ip & ~is_valid_date("DischargeDt"), F.lit("invalid_discharge")))


def checked_claims(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Both claim tables on one layout, with a ``reason`` column (NULL if valid)."""
    rows = _shared_layout(inpatient, "IP").unionByName(_shared_layout(outpatient, "OP"))
    return rows.withColumn("reason", rejection_reason())


def typed_claims(checked: DataFrame) -> DataFrame:
    """Valid rows with dates as dates."""
    dates = ["ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt"]
    return checked.filter(F.col("reason").isNull()).select(
        *[parse_date_lenient(c).alias(c) if c in dates else F.col(c) for c in TYPED_COLUMNS])


def claims_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion stream over all available claim files; return the typed table."""
    root = job_state_root(spark, "claims_stream_ingest", data_dir)
    checked = checked_claims(table_stream(spark, data_dir, "inpatient_claims"),
                             table_stream(spark, data_dir, "outpatient_claims"))
    typed_path = posixpath.join(root, "claims")
    quarantine_path = posixpath.join(root, "quarantine")
    valid = (typed_claims(checked).writeStream.format("parquet")
             .option("path", typed_path)
             .option("checkpointLocation", posixpath.join(root, "_checkpoints", "claims"))
             .trigger(availableNow=True).start())
    rejected = (checked.filter(F.col("reason").isNotNull()).writeStream.format("parquet")
                .option("path", quarantine_path)
                .option("checkpointLocation", posixpath.join(root, "_checkpoints", "quarantine"))
                .trigger(availableNow=True).start())
    run_to_completion(valid)
    run_to_completion(rejected)
    return spark.read.schema(typed_claims(checked).schema).parquet(typed_path)


def quarantined_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table written by ``claims_stream_ingest``."""
    root = job_state_root(spark, "claims_stream_ingest", data_dir)
    return spark.read.parquet(posixpath.join(root, "quarantine"))
