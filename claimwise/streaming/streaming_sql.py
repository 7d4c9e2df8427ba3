"""Reference SQL (DuckDB dialect): what the streaming jobs hold after all input."""

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _valid(col: str) -> str:
    return f"(regexp_full_match({col}, '{_DATE}') AND try_strptime({col}, '%Y-%m-%d') IS NOT NULL)"


CLAIMS_STREAM_INGEST_SQL = f"""
SELECT ClaimID, ClaimType, BeneID, Provider, CAST(ClaimStartDt AS DATE) AS ClaimStartDt,
       CAST(ClaimEndDt AS DATE) AS ClaimEndDt, CAST(AdmissionDt AS DATE) AS AdmissionDt,
       CAST(DischargeDt AS DATE) AS DischargeDt, InscClaimAmtReimbursed, DeductibleAmtPaid,
       AttendingPhysician, OperatingPhysician, ReceivedTs
FROM (
    SELECT *, 'IP' AS ClaimType FROM (
        SELECT ClaimID, BeneID, Provider, ClaimStartDt, ClaimEndDt, AdmissionDt, DischargeDt,
               InscClaimAmtReimbursed, DeductibleAmtPaid, AttendingPhysician,
               OperatingPhysician, ReceivedTs FROM inpatient_claims)
    WHERE ClaimID IS NOT NULL AND BeneID IS NOT NULL AND {_valid('ClaimStartDt')}
      AND {_valid('ClaimEndDt')} AND {_valid('AdmissionDt')} AND {_valid('DischargeDt')}
    UNION ALL
    SELECT ClaimID, BeneID, Provider, ClaimStartDt, ClaimEndDt, NULL, NULL,
           InscClaimAmtReimbursed, DeductibleAmtPaid, AttendingPhysician, OperatingPhysician,
           ReceivedTs, 'OP' FROM outpatient_claims
    WHERE ClaimID IS NOT NULL AND BeneID IS NOT NULL AND {_valid('ClaimStartDt')}
      AND {_valid('ClaimEndDt')}
)
"""

STREAMING_PROVIDER_VOLUME_SQL = """
WITH claims AS (
    SELECT 'IP' AS ClaimType, Provider, BeneID, AttendingPhysician, OperatingPhysician,
           InscClaimAmtReimbursed, DeductibleAmtPaid FROM inpatient_claims
    UNION ALL
    SELECT 'OP', Provider, BeneID, AttendingPhysician, OperatingPhysician,
           InscClaimAmtReimbursed, DeductibleAmtPaid FROM outpatient_claims
),
joined AS (
    SELECT c.* FROM claims c LEFT JOIN (SELECT BeneID FROM beneficiaries) m
        ON c.BeneID = m.BeneID
    WHERE c.Provider IN (SELECT Provider FROM provider_labels)
)
SELECT Provider, CAST(count(*) AS BIGINT) AS total_claims,
       CAST(count_if(ClaimType = 'IP') AS BIGINT) AS ip_claims,
       CAST(count_if(ClaimType = 'OP') AS BIGINT) AS op_claims,
       sum(InscClaimAmtReimbursed) AS total_reimbursed,
       avg(InscClaimAmtReimbursed) AS avg_claim_reimbursed,
       max(InscClaimAmtReimbursed) AS max_claim_reimbursed,
       coalesce(sum(DeductibleAmtPaid), 0.0) AS total_deductible,
       CAST(count(DISTINCT BeneID) AS BIGINT) AS unique_benes,
       CAST(count(DISTINCT AttendingPhysician) AS BIGINT) AS unique_attending,
       CAST(count(DISTINCT OperatingPhysician) AS BIGINT) AS unique_operating
FROM joined WHERE Provider IS NOT NULL GROUP BY Provider
"""
