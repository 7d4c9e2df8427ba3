"""Reference SQL (DuckDB dialect) for the table profiles."""


def _null_profile(table: str) -> str:
    return f"""
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (
    UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL) FROM {table})
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
WHERE null_count > 0
"""


def _null_share(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count,
       null_count / (SELECT count(*) FROM {table}) AS null_share FROM (
    UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL) FROM {table})
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
WHERE null_count > 0
"""


BENEFICIARY_NULL_PROFILE_SQL = _null_profile("beneficiaries")
VEHICLE_NULL_PROFILE_SQL = _null_profile("vehicle_claims")
CLAIMS_NULL_PROFILE_SQL = (_null_share("inpatient_claims") + " UNION ALL "
                           + _null_share("outpatient_claims"))


def _shape(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST((SELECT count(*) FROM {table}) AS BIGINT) AS row_count,
       CAST(count(*) AS INTEGER) AS column_count,
       CAST(count_if(data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT',
                                   'DOUBLE') OR data_type LIKE 'DECIMAL%') AS INTEGER)
           AS numeric_columns,
       CAST(count_if(NOT (data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT',
                                        'DOUBLE') OR data_type LIKE 'DECIMAL%')) AS INTEGER)
           AS other_columns
FROM information_schema.columns WHERE table_name = '{table}'
"""


HEALTHCARE_TABLE_SHAPES_SQL = " UNION ALL ".join(
    _shape(t) for t in ("provider_labels", "beneficiaries", "inpatient_claims",
                        "outpatient_claims"))
