"""What the jobs of ``provider_signals`` return, as SQL (DuckDB dialect)."""

OVERLAPPING_HOSPITAL_STAYS_SQL = """
WITH stays AS (
    SELECT DISTINCT ClaimID, BeneID, Provider, CAST(AdmissionDt AS DATE) AS a, CAST(DischargeDt AS DATE) AS d
    FROM inpatient_claims
    QUALIFY ReceivedTs = max(ReceivedTs) OVER (PARTITION BY ClaimID)
)
SELECT x.BeneID, x.ClaimID AS first_claim, y.ClaimID AS second_claim, x.Provider AS first_provider,
       y.Provider AS second_provider, y.a AS overlap_start, CAST(least(x.d, y.d) - y.a AS INTEGER) AS overlap_days
FROM stays x JOIN stays y ON x.BeneID = y.BeneID AND x.Provider <> y.Provider AND x.ClaimID <> y.ClaimID
WHERE (x.a < y.a OR (x.a = y.a AND x.ClaimID < y.ClaimID)) AND least(x.d, y.d) > y.a
"""

PROVIDER_FRAUD_EXPOSURE_SQL = """
WITH visits AS (
    SELECT Provider, BeneID FROM inpatient_claims WHERE Provider IS NOT NULL
    UNION SELECT Provider, BeneID FROM outpatient_claims WHERE Provider IS NOT NULL
), judged AS (
    SELECT v.*,
           EXISTS (SELECT 1 FROM visits o WHERE o.BeneID = v.BeneID AND o.Provider <> v.Provider) AS shared,
           EXISTS (SELECT 1 FROM visits o JOIN provider_labels l ON l.Provider = o.Provider
                   WHERE o.BeneID = v.BeneID AND o.Provider <> v.Provider AND l.PotentialFraud = 'Yes') AS exposed
    FROM visits v
)
SELECT Provider, count(*) AS patients, count(*) FILTER (shared) AS shared_patients,
       count(*) FILTER (exposed) AS exposed_patients, count(*) FILTER (exposed) / count(*) AS exposure
FROM judged GROUP BY Provider
"""

PROVIDER_MONTHLY_BILLING_SQL = """
WITH claims AS (
    SELECT ClaimID, Provider, ClaimStartDt, InscClaimAmtReimbursed AS amount, ReceivedTs FROM inpatient_claims
    UNION ALL SELECT ClaimID, Provider, ClaimStartDt, InscClaimAmtReimbursed, ReceivedTs FROM outpatient_claims
), latest AS (
    SELECT DISTINCT * FROM claims QUALIFY ReceivedTs = max(ReceivedTs) OVER (PARTITION BY ClaimID)
), months AS (
    SELECT Provider, CAST(date_trunc('month', CAST(ClaimStartDt AS DATE)) AS DATE) AS month,
           count(*) AS claims, sum(coalesce(amount, 0)) AS reimbursed
    FROM latest WHERE Provider IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT Provider, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM months GROUP BY Provider
), filled AS (
    SELECT Provider, month, coalesce(claims, 0) AS claims, coalesce(reimbursed, 0) AS reimbursed
    FROM calendar LEFT JOIN months USING (Provider, month)
)
SELECT f.Provider, f.month, f.claims, f.reimbursed,
       CASE WHEN count(b.month) = 3 THEN avg(b.reimbursed) END AS baseline,
       CASE WHEN count(b.month) = 3 AND avg(b.reimbursed) <> 0 THEN f.reimbursed / avg(b.reimbursed) END AS change
FROM filled f LEFT JOIN filled b
  ON b.Provider = f.Provider AND b.month < f.month AND b.month >= f.month - INTERVAL 3 MONTH
GROUP BY f.Provider, f.month, f.claims, f.reimbursed
"""

CLAIM_DATE_VIOLATIONS_SQL = """
WITH claims AS (
    SELECT ClaimID, 'IP' AS ClaimType, ReceivedTs, BeneID, Provider, ClaimStartDt, ClaimEndDt, AdmissionDt, DischargeDt
    FROM inpatient_claims
    UNION SELECT ClaimID, 'OP', ReceivedTs, BeneID, Provider, ClaimStartDt, ClaimEndDt, NULL, NULL FROM outpatient_claims
), dated AS (
    SELECT c.*, TRY_CAST(ClaimStartDt AS DATE) AS s, TRY_CAST(ClaimEndDt AS DATE) AS e, TRY_CAST(AdmissionDt AS DATE) AS a,
           TRY_CAST(DischargeDt AS DATE) AS d, TRY_CAST(m.DOB AS DATE) AS born, TRY_CAST(m.DOD AS DATE) AS died
    FROM claims c LEFT JOIN (SELECT DISTINCT BeneID, DOB, DOD FROM beneficiaries) m USING (BeneID)
), broken AS (
    SELECT *, 'ends_before_start' AS rule, s - e AS days FROM dated
    UNION ALL SELECT *, 'discharged_before_admission', a - d FROM dated
    UNION ALL SELECT *, 'starts_before_birth', born - s FROM dated
    UNION ALL SELECT *, 'starts_after_death', s - died FROM dated
)
SELECT ClaimID, ClaimType, ReceivedTs, rule, CAST(days AS INTEGER) AS days, BeneID, Provider FROM broken WHERE days > 0
"""

PROVIDER_PEER_COSTS_SQL = """
WITH claims AS (
    SELECT DISTINCT ClaimID, Provider, DiagnosisGroupCode AS code, InscClaimAmtReimbursed AS amount
    FROM inpatient_claims
    QUALIFY ReceivedTs = max(ReceivedTs) OVER (PARTITION BY ClaimID)
), own AS (
    SELECT Provider, code, count(*) AS n, sum(amount) AS amount FROM claims
    WHERE Provider IS NOT NULL AND code IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT x.Provider, x.code, x.n, x.amount, sum(y.amount) / sum(y.n) AS peer_mean
    FROM own x JOIN own y ON x.code = y.code AND x.Provider <> y.Provider GROUP BY ALL
)
SELECT Provider, CAST(sum(n) AS BIGINT) AS claims, sum(amount) AS reimbursed, sum(n * peer_mean) AS expected,
       sum(amount) / nullif(sum(n * peer_mean), 0) AS ratio
FROM compared GROUP BY Provider
"""
