"""Typed readers for the claim tables.

Each table is read from ``<data_dir>/<name>.parquet`` and its known columns are
cast by name to the declared type, so a file written with a slightly different
physical type (int32 against int64, say) still yields the declared schema.
Columns that are not declared, such as further ``ChronicCond_`` members, pass
through unchanged and keep the file's column order. Casting is a projection, so
Catalyst still prunes unread columns and pushes filters into the parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                  T.TimestampNTZType())

_CLAIM_COMMON = {
    "ClaimID": S, "BeneID": S, "ClaimStartDt": S, "ClaimEndDt": S, "Provider": S,
    "InscClaimAmtReimbursed": D, "AttendingPhysician": S, "OperatingPhysician": S,
    "OtherPhysician": S, "ClmAdmitDiagnosisCode": S, "DeductibleAmtPaid": D,
    **{f"ClmDiagnosisCode_{i}": S for i in range(1, 11)},
    **{f"ClmProcedureCode_{i}": S for i in range(1, 7)},
    "ReceivedTs": TS,
}

DECLARED_TYPES: dict[str, dict[str, T.DataType]] = {
    "provider_labels": {"Provider": S, "PotentialFraud": S},
    "beneficiaries": {
        "BeneID": S, "DOB": S, "DOD": S, "Gender": I, "Race": I,
        "RenalDiseaseIndicator": S, "State": I, "County": I,
        "NoOfMonths_PartACov": I, "NoOfMonths_PartBCov": I,
        "IPAnnualReimbursementAmt": D, "IPAnnualDeductibleAmt": D,
        "OPAnnualReimbursementAmt": D, "OPAnnualDeductibleAmt": D,
    },
    "inpatient_claims": {**_CLAIM_COMMON, "AdmissionDt": S, "DischargeDt": S,
                         "DiagnosisGroupCode": S},
    "outpatient_claims": dict(_CLAIM_COMMON),
    "vehicle_claims": {
        "PolicyNumber": L, "Month": S, "WeekOfMonth": I, "DayOfWeek": S, "Make": S,
        "AccidentArea": S, "DayOfWeekClaimed": S, "MonthClaimed": S,
        "WeekOfMonthClaimed": I, "Sex": S, "MaritalStatus": S, "Age": S, "Fault": S,
        "PolicyType": S, "VehicleCategory": S, "VehiclePrice": S, "FraudFound_P": I,
        "RepNumber": I, "Deductible": S, "DriverRating": I, "Days_Policy_Accident": S,
        "Days_Policy_Claim": S, "PastNumberOfClaims": S, "AgeOfVehicle": S,
        "AgeOfPolicyHolder": S, "PoliceReportFiled": S, "WitnessPresent": S,
        "AgentType": S, "NumberOfSuppliments": S, "AddressChange_Claim": S,
        "NumberOfCars": S, "Year": I, "BasePolicy": S,
    },
    "vehicle_scores": {"PolicyNumber": L, "model": S, "score": D, "scored_at": TS},
    "provider_scores": {"Provider": S, "model": S, "score": D, "scored_at": TS},
}

# Families of repeated columns found by name prefix, in file order.
PREFIX_FAMILIES = ("ChronicCond_",)


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def apply_declared_types(df: DataFrame, name: str) -> DataFrame:
    """Cast declared columns by name; keep undeclared ones as they are.

    ``ChronicCond_*`` columns are integer codes wherever they appear.
    """
    declared = DECLARED_TYPES.get(name, {})
    cols = []
    for field in df.schema.fields:
        target = declared.get(field.name)
        if target is None and field.name.startswith("ChronicCond_"):
            target = I
        if target is None or field.dataType == target:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(target).alias(field.name))
    missing = [c for c in declared if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks declared columns {missing}")
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one claim table with its declared column types."""
    return apply_declared_types(spark.read.parquet(table_path(data_dir, name)), name)


def file_schema(spark: SparkSession, data_dir: str, name: str) -> T.StructType:
    """Schema of a table after type declaration (reads only the footer)."""
    return read_table(spark, data_dir, name).schema


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """The columns of a family, in table order (``ChronicCond_`` and the like)."""
    return [c for c in df.columns if c.startswith(prefix)]
