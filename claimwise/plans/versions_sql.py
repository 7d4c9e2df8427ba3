"""Reference SQL (DuckDB dialect) for the claim-version jobs."""

_CODES = ", ".join([f"ClmDiagnosisCode_{i}" for i in range(1, 11)]
                   + [f"ClmProcedureCode_{i}" for i in range(1, 7)])

CLAIM_ROWS_SQL = f"""
SELECT ClaimID, 'IP' AS ClaimType, BeneID, ClaimStartDt, ClaimEndDt, Provider,
       InscClaimAmtReimbursed, AttendingPhysician, OperatingPhysician, OtherPhysician,
       AdmissionDt, DischargeDt, ClmAdmitDiagnosisCode, DeductibleAmtPaid, DiagnosisGroupCode,
       {_CODES}, ReceivedTs
FROM inpatient_claims
UNION ALL
SELECT ClaimID, 'OP', BeneID, ClaimStartDt, ClaimEndDt, Provider,
       InscClaimAmtReimbursed, AttendingPhysician, OperatingPhysician, OtherPhysician,
       NULL, NULL, ClmAdmitDiagnosisCode, DeductibleAmtPaid, NULL,
       {_CODES}, ReceivedTs
FROM outpatient_claims
"""

CLAIM_CURRENT_VERSIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(count(*) OVER (PARTITION BY ClaimID) AS BIGINT) AS versions,
           row_number() OVER (PARTITION BY ClaimID ORDER BY ReceivedTs DESC) AS rn
    FROM ({CLAIM_ROWS_SQL}))
WHERE rn = 1
"""

CLAIM_DUPLICATE_REPORT_SQL = f"""
SELECT ClaimID, min(ClaimType) AS ClaimType, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT ReceivedTs) AS BIGINT) AS distinct_versions,
       min(ReceivedTs) AS first_received, max(ReceivedTs) AS last_received
FROM ({CLAIM_ROWS_SQL}) GROUP BY ClaimID HAVING count(*) > 1
"""
