"""Claim versions: the latest submission of each claim, and resubmission reports.

A claim may arrive several times: exact repeats, and corrected versions with a
later ``ReceivedTs``. Both operators are one grouped aggregate on ``ClaimID``
(each claim has a handful of rows, so the key is never hot) with partial
aggregation before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.sources.tables import DECLARED_TYPES

KEY = "ClaimID"
TS = "ReceivedTs"
CLAIM_COLUMNS = ["ClaimID", "ClaimType", "BeneID", "ClaimStartDt", "ClaimEndDt", "Provider",
                 "InscClaimAmtReimbursed", "AttendingPhysician", "OperatingPhysician",
                 "OtherPhysician", "AdmissionDt", "DischargeDt", "ClmAdmitDiagnosisCode",
                 "DeductibleAmtPaid", "DiagnosisGroupCode",
                 *[f"ClmDiagnosisCode_{i}" for i in range(1, 11)],
                 *[f"ClmProcedureCode_{i}" for i in range(1, 7)], "ReceivedTs"]


def claim_rows(tables: list[tuple[DataFrame, str]]) -> DataFrame:
    """UNION ALL of claim tables on the full claim layout, tagged by type.

    Columns a table lacks (outpatient rows have no admission dates or
    diagnosis group) are NULL of the declared type.
    """
    types = DECLARED_TYPES["inpatient_claims"]
    frames = []
    for df, claim_type in tables:
        cols = []
        for c in CLAIM_COLUMNS:
            if c == "ClaimType":
                cols.append(F.lit(claim_type).alias(c))
            elif c in df.columns:
                cols.append(F.col(c))
            else:
                cols.append(F.lit(None).cast(types[c]).alias(c))
        frames.append(df.select(*cols))
    return reduce(DataFrame.unionByName, frames)


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per ClaimID: the row with the greatest ReceivedTs, plus how many
    rows (repeats included) the claim had.

    Few claims repeat within one part of the input, so whole rows go to their claim's
    partition first and are sorted only there, not in every part of the input as well.
    """
    payload = [c for c in rows.columns if c not in (KEY, "versions")]
    agg = rows.repartition(KEY).groupBy(KEY).agg(
        F.max_by(F.struct(*payload), F.col(TS)).alias("__row"),
        F.count(F.lit(1)).alias("versions"))
    return agg.select(KEY, *[F.col(f"__row.{c}").alias(c) for c in payload], "versions")


def merge_versions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` latest versions into ``current``: per ClaimID the
    newer ReceivedTs wins and the version counts add up."""
    both = current.unionByName(incoming)
    payload = [c for c in both.columns if c not in (KEY, "versions")]
    agg = both.groupBy(KEY).agg(
        F.max_by(F.struct(*payload), F.col(TS)).alias("__row"),
        F.sum("versions").alias("versions"))
    return agg.select(KEY, *[F.col(f"__row.{c}").alias(c) for c in payload],
                      F.col("versions").cast("long").alias("versions"))


def duplicate_report(rows: DataFrame) -> DataFrame:
    """Claims submitted more than once: rows, distinct versions, first and last arrival."""
    agg = rows.groupBy(KEY).agg(
        F.min("ClaimType").alias("ClaimType"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(TS).alias("distinct_versions"),
        F.min(TS).alias("first_received"), F.max(TS).alias("last_received"))
    return agg.filter(F.col("row_count") > 1)
