"""Vehicle encoding and table profiles against reference SQL, plus hand cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.plans import healthcare_sql, profiles, profiles_sql, vehicle
from claimwise.plans import vehicle_sql as q

from support import assert_matches_sql

CASES = [
    (vehicle.vehicle_claim_features, q.VEHICLE_CLAIM_FEATURES_SQL),
    (vehicle.vehicle_range_decode, q.VEHICLE_RANGE_DECODE_SQL),
    (vehicle.vehicle_count_decode, q.VEHICLE_COUNT_DECODE_SQL),
    (vehicle.vehicle_age_fill, q.VEHICLE_AGE_FILL_SQL),
    (vehicle.vehicle_numeric_fill, q.VEHICLE_NUMERIC_FILL_SQL),
    (vehicle.vehicle_calendar_features, q.VEHICLE_CALENDAR_FEATURES_SQL),
    (vehicle.vehicle_class_distribution, q.VEHICLE_CLASS_DISTRIBUTION_SQL),
    (vehicle.rep_claim_count, q.REP_CLAIM_COUNT_SQL),
    (vehicle.vehicle_feature_preview, q.VEHICLE_FEATURE_PREVIEW_SQL),
    (vehicle.vehicle_one_hot_levels, q.VEHICLE_ONE_HOT_LEVELS_SQL),
    (vehicle.vehicle_null_profile, profiles_sql.VEHICLE_NULL_PROFILE_SQL),
    (profiles.beneficiary_null_profile, profiles_sql.BENEFICIARY_NULL_PROFILE_SQL),
    (profiles.claims_null_profile, profiles_sql.CLAIMS_NULL_PROFILE_SQL),
    (profiles.healthcare_table_shapes, profiles_sql.HEALTHCARE_TABLE_SHAPES_SQL),
    (profiles.provider_class_distribution, healthcare_sql.PROVIDER_CLASS_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def _claims(spark, ages, holders=None):
    rows = []
    for i, a in enumerate(ages):
        rows.append((i, a, (holders or [None] * len(ages))[i]))
    schema = T.StructType([T.StructField("PolicyNumber", T.LongType()),
                           T.StructField("Age", T.StringType()),
                           T.StructField("AgeOfPolicyHolder", T.StringType())])
    df = spark.createDataFrame(rows, schema)
    for c in vehicle.NUMERIC_FILL:
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def test_age_fill_numeric_table(spark):
    df = _claims(spark, ["20", "0", "31", "over 65"])
    fit = vehicle.VehicleFit.fit(df)
    got = [r[1] for r in df.select("PolicyNumber", vehicle.age_numeric(fit)).orderBy("PolicyNumber").collect()]
    assert got == [20.0, 25.5, 31.0, 25.5]


def test_age_fill_label_table(spark):
    df = _claims(spark, ["over 65", "16 to 17", "junk", None])
    fit = vehicle.VehicleFit.fit(df)
    got = [r[1] for r in df.select("PolicyNumber", vehicle.age_numeric(fit)).orderBy("PolicyNumber").collect()]
    assert got == [70.0, 16.5, 35.0, 35.0]
