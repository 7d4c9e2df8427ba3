"""Reference SQL (DuckDB dialect) for the vehicle jobs, over the raw table."""

from claimwise.functions import lookups as lk


def _case(col: str, mapping: dict, default) -> str:
    arms = " ".join(f"WHEN '{k}' THEN {float(v)}" for k, v in mapping.items())
    tail = "NULL" if default is None else f"{float(default)}"
    return f"(CASE {col} {arms} ELSE {tail} END)"


_NUM = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*'"


def _num(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match(CAST({col} AS VARCHAR), {_NUM}) "
            f"THEN TRY_CAST(trim(CAST({col} AS VARCHAR)) AS DOUBLE) END)")


_FILL = ["Deductible", "DriverRating", "WeekOfMonth", "WeekOfMonthClaimed", "Year"]

VEHICLE_PARSED_CTE = f"""
WITH v AS (
    SELECT *,
        {_num('Age')} AS age_p,
        {_case('AgeOfPolicyHolder', lk.AGE_BANDS, None)} AS holder_d,
        {", ".join(f"{_num(c)} AS {c}_p" for c in _FILL)}
    FROM vehicle_claims
),
stats AS (
    SELECT count(age_p) AS n_age,
        median(CASE WHEN age_p <> 0 THEN age_p END) AS age_med,
        median(holder_d) AS holder_med,
        {", ".join(f"median({c}_p) AS {c}_med" for c in _FILL)}
    FROM v
),
p AS (
    SELECT v.*,
        CASE WHEN stats.n_age > 0 THEN
                 CASE WHEN age_p IS NULL OR age_p = 0 THEN stats.age_med ELSE age_p END
             ELSE {_case('Age', lk.AGE_BANDS, lk.AGE_BAND_DEFAULT)} END AS Age_Numeric,
        coalesce(holder_d, stats.holder_med) AS PolicyHolderAge_Numeric,
        {_case('VehiclePrice', lk.VEHICLE_PRICE, lk.VEHICLE_PRICE_DEFAULT)} AS VehiclePrice_Numeric,
        {_case('AgeOfVehicle', lk.VEHICLE_AGE, lk.VEHICLE_AGE_DEFAULT)} AS VehicleAge_Numeric,
        {_case('Days_Policy_Accident', lk.POLICY_DAYS, lk.POLICY_DAYS_DEFAULT)}
            AS DaysPolicyAccident_Numeric,
        {_case('Days_Policy_Claim', lk.POLICY_DAYS, lk.POLICY_DAYS_DEFAULT)}
            AS DaysPolicyClaim_Numeric,
        {_case('PastNumberOfClaims', lk.PAST_CLAIMS, lk.PAST_CLAIMS_DEFAULT)} AS PastClaims_Numeric,
        {_case('NumberOfSuppliments', lk.SUPPLEMENTS, lk.SUPPLEMENTS_DEFAULT)}
            AS NumSupplements_Numeric,
        {_case('AddressChange_Claim', lk.ADDRESS_CHANGE, lk.ADDRESS_CHANGE_DEFAULT)}
            AS AddressChangeClaim_Numeric,
        {_case('NumberOfCars', lk.NUMBER_OF_CARS, lk.NUMBER_OF_CARS_DEFAULT)} AS NumCars_Numeric,
        {", ".join(f"coalesce({c}_p, stats.{c}_med) AS {c}_f" for c in _FILL)},
        {_case('Month', lk.MONTHS, lk.MONTH_DEFAULT)} AS m_n,
        {_case('MonthClaimed', lk.MONTHS, lk.MONTH_DEFAULT)} AS mc_n,
        {_case('DayOfWeek', lk.WEEKDAYS, lk.WEEKDAY_DEFAULT)} AS d_n,
        {_case('DayOfWeekClaimed', lk.WEEKDAYS, lk.WEEKDAY_DEFAULT)} AS dc_n
    FROM v, stats
)
"""

_CALENDAR = """
    sin(2 * pi() * m_n / 12) AS Month_Sin, cos(2 * pi() * m_n / 12) AS Month_Cos,
    sin(2 * pi() * mc_n / 12) AS MonthClaimed_Sin, cos(2 * pi() * mc_n / 12) AS MonthClaimed_Cos,
    sin(2 * pi() * d_n / 7) AS DayOfWeek_Sin, cos(2 * pi() * d_n / 7) AS DayOfWeek_Cos,
    sin(2 * pi() * dc_n / 7) AS DayOfWeekClaimed_Sin,
    cos(2 * pi() * dc_n / 7) AS DayOfWeekClaimed_Cos"""

_WEEKEND = """
    CASE WHEN DayOfWeek IN ('Saturday', 'Sunday') THEN 1 ELSE 0 END AS Accident_Weekend,
    CASE WHEN DayOfWeekClaimed IN ('Saturday', 'Sunday') THEN 1 ELSE 0 END AS Claim_Weekend"""

_CATEGORICAL = ["Make", "AccidentArea", "Sex", "MaritalStatus", "Fault", "PolicyType",
                "VehicleCategory", "AgentType", "BasePolicy"]

VEHICLE_CLAIM_FEATURES_SQL = f"""{VEHICLE_PARSED_CTE}
SELECT PolicyNumber, CAST(FraudFound_P AS INTEGER) AS FraudFound_P,
    Age_Numeric, PolicyHolderAge_Numeric, VehiclePrice_Numeric, VehicleAge_Numeric,
    DaysPolicyAccident_Numeric, DaysPolicyClaim_Numeric, PastClaims_Numeric,
    NumSupplements_Numeric, AddressChangeClaim_Numeric, NumCars_Numeric,
    {", ".join(f"{c}_f AS {c}" for c in _FILL)},
    Age_Numeric - VehicleAge_Numeric AS Driver_Vehicle_Age_Diff,
    PolicyHolderAge_Numeric - Age_Numeric AS PolicyHolder_Driver_Age_Diff,
    DaysPolicyClaim_Numeric - DaysPolicyAccident_Numeric AS Days_Accident_to_Claim,
    CASE WHEN DaysPolicyClaim_Numeric - DaysPolicyAccident_Numeric < 0 THEN 1 ELSE 0 END
        AS Claim_Before_Accident,
    {_CALENDAR},
    CASE WHEN PoliceReportFiled = 'Yes' THEN 1 ELSE 0 END AS PoliceReportFiled_Binary,
    CASE WHEN WitnessPresent = 'Yes' THEN 1 ELSE 0 END AS WitnessPresent_Binary,
    CASE WHEN PastClaims_Numeric > 0 THEN 1 ELSE 0 END AS Has_Past_Claims,
    CASE WHEN AgeOfVehicle = 'new' THEN 1 ELSE 0 END AS New_Vehicle,
    CASE WHEN Age_Numeric < 25 THEN 1 ELSE 0 END AS Young_Driver,
    CASE WHEN VehiclePrice_Numeric > 50000 THEN 1 ELSE 0 END AS High_Value_Vehicle,
    {_WEEKEND},
    {", ".join(f"coalesce(CAST({c} AS VARCHAR), 'Unknown') AS {c}" for c in _CATEGORICAL)}
FROM p
"""

VEHICLE_RANGE_DECODE_SQL = f"""{VEHICLE_PARSED_CTE}
SELECT PolicyNumber, VehiclePrice_Numeric, VehicleAge_Numeric, DaysPolicyAccident_Numeric,
       DaysPolicyClaim_Numeric FROM p
"""

VEHICLE_COUNT_DECODE_SQL = f"""{VEHICLE_PARSED_CTE}
SELECT PolicyNumber, PastClaims_Numeric, NumSupplements_Numeric, AddressChangeClaim_Numeric,
       NumCars_Numeric FROM p
"""

VEHICLE_AGE_FILL_SQL = f"""{VEHICLE_PARSED_CTE}
SELECT PolicyNumber, Age_Numeric, PolicyHolderAge_Numeric FROM p
"""

VEHICLE_NUMERIC_FILL_SQL = f"""{VEHICLE_PARSED_CTE}
SELECT PolicyNumber, {", ".join(f"{c}_f AS {c}" for c in _FILL)} FROM p
"""

VEHICLE_CALENDAR_FEATURES_SQL = f"""{VEHICLE_PARSED_CTE}
SELECT PolicyNumber, {_CALENDAR}, {_WEEKEND} FROM p
"""

VEHICLE_CLASS_DISTRIBUTION_SQL = """
SELECT CAST(FraudFound_P AS INTEGER) AS FraudFound_P, CAST(count(*) AS BIGINT) AS claims,
       count(*) / sum(count(*)) OVER () AS share
FROM vehicle_claims GROUP BY FraudFound_P
"""

REP_CLAIM_COUNT_SQL = """
SELECT PolicyNumber, RepNumber,
       CASE WHEN RepNumber IS NULL THEN NULL
            ELSE CAST(count(*) OVER (PARTITION BY RepNumber) AS BIGINT) END AS Rep_Claim_Count
FROM vehicle_claims
"""

VEHICLE_FEATURE_PREVIEW_SQL = f"""
SELECT * FROM ({VEHICLE_CLAIM_FEATURES_SQL}) ORDER BY PolicyNumber LIMIT 5
"""

VEHICLE_ONE_HOT_LEVELS_SQL = f"""
WITH f AS ({VEHICLE_CLAIM_FEATURES_SQL}),
stacked AS (
    {" UNION ALL ".join(
        f"SELECT {i} AS ci, '{c}' AS source_column, {c} AS level FROM f"
        for i, c in enumerate(_CATEGORICAL))}
),
levels AS (
    SELECT ci, source_column, level, CAST(count(*) AS BIGINT) AS rows_marked,
           row_number() OVER (PARTITION BY source_column ORDER BY level COLLATE "binary") AS lr
    FROM stacked GROUP BY ci, source_column, level
)
SELECT CAST(row_number() OVER (ORDER BY ci, level COLLATE "binary") AS INTEGER) AS position,
       source_column, level, source_column || '_' || level AS indicator, rows_marked
FROM levels WHERE lr > 1
"""
