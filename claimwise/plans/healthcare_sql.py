"""Reference SQL (DuckDB dialect) for the healthcare jobs.

Each constant states what one job returns over the tables registered as views
under their own names. The test suite runs them in DuckDB and compares the
results with the Spark jobs row by row.
"""

CHRONIC = ["Alzheimer", "Heartfailure", "KidneyDisease", "Cancer", "ObstrPulmonary",
           "Depression", "Diabetes", "IschemicHeart", "Osteoporasis",
           "rheumatoidarthritis", "stroke"]


def _present_count(prefix: str, n: int) -> str:
    return " + ".join(f"(CASE WHEN {prefix}{i} IS NOT NULL THEN 1 ELSE 0 END)"
                      for i in range(1, n + 1))


_CHRONIC_FLAGS = ",\n    ".join(
    f"CASE WHEN ChronicCond_{c} = 1 THEN 1 ELSE 0 END AS ChronicCond_{c}" for c in CHRONIC)
_CHRONIC_COUNT = " + ".join(f"(CASE WHEN ChronicCond_{c} = 1 THEN 1 ELSE 0 END)"
                            for c in CHRONIC)

MEMBER_FIELDS_SQL = f"""
SELECT BeneID,
    CAST(floor(date_diff('day', CAST(DOB AS DATE), DATE '2009-12-31') / 365.25) AS INTEGER) AS Age,
    CASE WHEN regexp_full_match(DOD, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              AND try_strptime(DOD, '%Y-%m-%d') IS NOT NULL THEN 1 ELSE 0 END AS Is_Deceased,
    CAST({_CHRONIC_COUNT} AS INTEGER) AS Chronic_Count,
    CASE WHEN RenalDiseaseIndicator = 'Y' THEN 1 ELSE 0 END AS RenalDiseaseIndicator,
    NoOfMonths_PartACov, NoOfMonths_PartBCov, IPAnnualReimbursementAmt, IPAnnualDeductibleAmt,
    OPAnnualReimbursementAmt, OPAnnualDeductibleAmt,
    {_CHRONIC_FLAGS}
FROM beneficiaries
"""

_CLAIM_COLUMNS = """ClaimID, Provider, BeneID,
    CAST(ClaimStartDt AS DATE) AS ClaimStartDt, CAST(ClaimEndDt AS DATE) AS ClaimEndDt,
    CAST(date_diff('day', CAST(ClaimStartDt AS DATE), CAST(ClaimEndDt AS DATE)) AS INTEGER)
        AS ClaimDuration"""

_CLAIM_TAIL = f"""InscClaimAmtReimbursed, DeductibleAmtPaid,
    AttendingPhysician, OperatingPhysician, OtherPhysician,
    CAST({_present_count('ClmDiagnosisCode_', 10)} AS INTEGER) AS DiagnosisCount,
    CAST({_present_count('ClmProcedureCode_', 6)} AS INTEGER) AS ProcedureCount,
    CASE WHEN AttendingPhysician IS NOT NULL AND AttendingPhysician = OperatingPhysician
         THEN 1 ELSE 0 END AS SamePhysician"""

CLAIM_UNION_SQL = f"""
SELECT 'IP' AS ClaimType, {_CLAIM_COLUMNS},
    CAST(date_diff('day', CAST(AdmissionDt AS DATE), CAST(DischargeDt AS DATE)) AS INTEGER)
        AS HospitalStay,
    {_CLAIM_TAIL}
FROM inpatient_claims
UNION ALL
SELECT 'OP' AS ClaimType, {_CLAIM_COLUMNS},
    CAST(NULL AS INTEGER) AS HospitalStay,
    {_CLAIM_TAIL}
FROM outpatient_claims
"""

JOINED_CLAIMS_CTE = f"""
WITH members AS ({MEMBER_FIELDS_SQL}),
claims AS ({CLAIM_UNION_SQL}),
joined AS (
    SELECT c.*, m.* EXCLUDE (BeneID)
    FROM claims c LEFT JOIN members m ON c.BeneID = m.BeneID
),
labelled AS (
    SELECT Provider, CASE WHEN PotentialFraud = 'Yes' THEN 1 ELSE 0 END AS PotentialFraud
    FROM provider_labels
)
"""

_VOLUME_AGGS = """
        CAST(count(*) AS BIGINT) AS total_claims,
        CAST(count_if(ClaimType = 'IP') AS BIGINT) AS ip_claims,
        CAST(count_if(ClaimType = 'OP') AS BIGINT) AS op_claims,
        sum(InscClaimAmtReimbursed) AS total_reimbursed,
        avg(InscClaimAmtReimbursed) AS avg_claim_reimbursed,
        max(InscClaimAmtReimbursed) AS max_claim_reimbursed,
        coalesce(sum(DeductibleAmtPaid), 0.0) AS total_deductible,
        avg(ClaimDuration) AS avg_claim_duration,
        max(ClaimDuration) AS max_claim_duration,
        CAST(count(DISTINCT BeneID) AS BIGINT) AS unique_benes,
        CAST(count(DISTINCT AttendingPhysician) AS BIGINT) AS unique_attending,
        CAST(count(DISTINCT OperatingPhysician) AS BIGINT) AS unique_operating,
        avg(SamePhysician) AS pct_same_physician,
        avg(DiagnosisCount) AS avg_diagnosis_count,
        avg(ProcedureCount) AS avg_procedure_count"""

_STAY_AGGS = """
        coalesce(avg(CASE WHEN ClaimType = 'IP' THEN HospitalStay END), 0.0) AS avg_hospital_stay,
        coalesce(CAST(max(CASE WHEN ClaimType = 'IP' THEN HospitalStay END) AS DOUBLE), 0.0)
            AS max_hospital_stay"""

_DEMOGRAPHIC_AGGS = """
        avg(Age) AS avg_bene_age,
        avg(Is_Deceased) AS pct_deceased,
        avg(Chronic_Count) AS avg_chronic_count,
        avg(RenalDiseaseIndicator) AS pct_renal_disease,
        avg(IPAnnualReimbursementAmt) AS avg_ip_annual_reimb,
        avg(OPAnnualReimbursementAmt) AS avg_op_annual_reimb,
        avg(NoOfMonths_PartACov) AS avg_months_partA,
        avg(NoOfMonths_PartBCov) AS avg_months_partB"""

_CHRONIC_AGGS = ",".join(f"\n        avg(ChronicCond_{c}) AS pct_ChronicCond_{c}"
                         for c in CHRONIC)


def _rollup(aggs: str, select: str) -> str:
    return f"""{JOINED_CLAIMS_CTE},
rolled AS (
    SELECT Provider, {aggs}
    FROM joined WHERE Provider IS NOT NULL GROUP BY Provider
)
SELECT {select} FROM rolled JOIN labelled USING (Provider)
"""


PROVIDER_CLAIM_VOLUME_SQL = _rollup(_VOLUME_AGGS, "rolled.*, labelled.PotentialFraud")
PROVIDER_INPATIENT_STAYS_SQL = _rollup(_STAY_AGGS, "rolled.*")
PROVIDER_DEMOGRAPHICS_SQL = _rollup(_DEMOGRAPHIC_AGGS, "rolled.*")
PROVIDER_CHRONIC_PREVALENCE_SQL = _rollup(_CHRONIC_AGGS.lstrip(","), "rolled.*")

PROVIDER_FEATURES_SQL = _rollup(
    ",".join([_VOLUME_AGGS, _STAY_AGGS, _DEMOGRAPHIC_AGGS]) + "," + _CHRONIC_AGGS.lstrip(","),
    """Provider, total_claims, ip_claims, op_claims, total_reimbursed, avg_claim_reimbursed,
    max_claim_reimbursed, total_deductible, avg_claim_duration, max_claim_duration,
    unique_benes, unique_attending, unique_operating, pct_same_physician,
    avg_diagnosis_count, avg_procedure_count, avg_hospital_stay, max_hospital_stay,
    CAST(ip_claims AS DOUBLE) / nullif(total_claims, 0) AS ip_ratio,
    CAST(total_claims AS DOUBLE) / nullif(unique_benes, 0) AS claims_per_bene,
    total_reimbursed / nullif(unique_benes, 0) AS reimbursed_per_bene,
    CAST(unique_attending AS DOUBLE) / nullif(unique_benes, 0) AS physicians_per_bene,
    avg_bene_age, pct_deceased, avg_chronic_count, pct_renal_disease, avg_ip_annual_reimb,
    avg_op_annual_reimb, avg_months_partA, avg_months_partB, """
    + ", ".join(f"pct_ChronicCond_{c}" for c in CHRONIC) + ", PotentialFraud")

CLAIM_ENRICHMENT_SQL = f"""
WITH members AS ({MEMBER_FIELDS_SQL}),
claims AS ({CLAIM_UNION_SQL})
SELECT c.ClaimID, c.ClaimType, c.Provider, c.BeneID, c.ClaimStartDt, c.ClaimEndDt,
    c.ClaimDuration, c.HospitalStay, c.InscClaimAmtReimbursed, c.DeductibleAmtPaid,
    c.AttendingPhysician, c.OperatingPhysician, c.OtherPhysician, c.DiagnosisCount,
    c.ProcedureCount, c.SamePhysician, m.* EXCLUDE (BeneID)
FROM claims c LEFT JOIN members m ON c.BeneID = m.BeneID
"""

BENEFICIARY_FEATURES_SQL = f"""
SELECT DISTINCT BeneID, Age, Is_Deceased, Chronic_Count, RenalDiseaseIndicator
FROM ({MEMBER_FIELDS_SQL})
"""

BENEFICIARY_AGE_RANGE_SQL = f"""
SELECT min(Age) AS min_age, max(Age) AS max_age,
       CAST(count(DISTINCT BeneID) AS BIGINT) AS members_with_age
FROM ({MEMBER_FIELDS_SQL}) WHERE Age IS NOT NULL
"""

ORPHAN_CLAIMS_SQL = """
SELECT ClaimID, ClaimType, BeneID, Provider, ReceivedTs FROM (
    SELECT ClaimID, 'IP' AS ClaimType, BeneID, Provider, ReceivedTs FROM inpatient_claims
    UNION ALL
    SELECT ClaimID, 'OP' AS ClaimType, BeneID, Provider, ReceivedTs FROM outpatient_claims
) c
WHERE NOT EXISTS (SELECT 1 FROM beneficiaries b WHERE b.BeneID = c.BeneID)
"""

UNLABELLED_PROVIDER_CLAIMS_SQL = """
SELECT Provider, CAST(count(*) AS BIGINT) AS claims,
       CAST(sum(is_ip) AS BIGINT) AS ip_claims,
       coalesce(sum(InscClaimAmtReimbursed), 0.0) AS total_reimbursed
FROM (
    SELECT Provider, InscClaimAmtReimbursed, 1 AS is_ip FROM inpatient_claims
    UNION ALL
    SELECT Provider, InscClaimAmtReimbursed, 0 AS is_ip FROM outpatient_claims
) c
WHERE Provider IS NOT NULL
  AND Provider NOT IN (SELECT Provider FROM provider_labels)
GROUP BY Provider
"""

PROVIDER_CLASS_DISTRIBUTION_SQL = f"""{JOINED_CLAIMS_CTE},
kept AS (
    SELECT DISTINCT j.Provider FROM joined j JOIN provider_labels l ON j.Provider = l.Provider
),
stages AS (
    SELECT 'labels' AS stage, CASE WHEN PotentialFraud = 'Yes' THEN 1 ELSE 0 END AS is_fraud
    FROM provider_labels
    UNION ALL
    SELECT 'features' AS stage, CASE WHEN l.PotentialFraud = 'Yes' THEN 1 ELSE 0 END
    FROM kept JOIN provider_labels l USING (Provider)
)
SELECT stage, CAST(is_fraud AS INTEGER) AS is_fraud, CAST(count(*) AS BIGINT) AS providers,
       count(*) / sum(count(*)) OVER (PARTITION BY stage) AS share
FROM stages GROUP BY stage, is_fraud
"""
