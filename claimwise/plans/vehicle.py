"""Vehicle insurance claims: cleaning, decoding and encoding, one row per claim.

Plan shape: one aggregate pass fits every table-level statistic at once (the
driver-age choice and median, the policy-holder median and the five numeric
medians), then a single projection derives all 45 feature columns. Claim rows
are never shuffled; the only exchange is the tiny final merge of the fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions import lookups as lk
from claimwise.functions.columns import (coerce_numeric, compare_flag, cyclical, equals_flag,
                                         fill_unknown, flag, map_lookup, membership_flag)
from claimwise.operators import profile, transforms
from claimwise.operators.drift import column_drift
from claimwise.session import output_path
from claimwise.sources.files import distribution_json_sink, parquet_sink
from claimwise.sources.tables import read_table

KEY = "PolicyNumber"
LABEL = "FraudFound_P"
NUMERIC_FILL = ["Deductible", "DriverRating", "WeekOfMonth", "WeekOfMonthClaimed", "Year"]
CATEGORICAL = ["Make", "AccidentArea", "Sex", "MaritalStatus", "Fault", "PolicyType",
               "VehicleCategory", "AgentType", "BasePolicy"]

RANGE_DECODES = [  # (output, input, table, default)
    ("VehiclePrice_Numeric", "VehiclePrice", lk.VEHICLE_PRICE, lk.VEHICLE_PRICE_DEFAULT),
    ("VehicleAge_Numeric", "AgeOfVehicle", lk.VEHICLE_AGE, lk.VEHICLE_AGE_DEFAULT),
    ("DaysPolicyAccident_Numeric", "Days_Policy_Accident", lk.POLICY_DAYS,
     lk.POLICY_DAYS_DEFAULT),
    ("DaysPolicyClaim_Numeric", "Days_Policy_Claim", lk.POLICY_DAYS, lk.POLICY_DAYS_DEFAULT),
]
COUNT_DECODES = [
    ("PastClaims_Numeric", "PastNumberOfClaims", lk.PAST_CLAIMS, lk.PAST_CLAIMS_DEFAULT),
    ("NumSupplements_Numeric", "NumberOfSuppliments", lk.SUPPLEMENTS, lk.SUPPLEMENTS_DEFAULT),
    ("AddressChangeClaim_Numeric", "AddressChange_Claim", lk.ADDRESS_CHANGE,
     lk.ADDRESS_CHANGE_DEFAULT),
    ("NumCars_Numeric", "NumberOfCars", lk.NUMBER_OF_CARS, lk.NUMBER_OF_CARS_DEFAULT),
]
CALENDAR = [  # (prefix, input, table, default, period)
    ("Month", "Month", lk.MONTHS, lk.MONTH_DEFAULT, 12),
    ("MonthClaimed", "MonthClaimed", lk.MONTHS, lk.MONTH_DEFAULT, 12),
    ("DayOfWeek", "DayOfWeek", lk.WEEKDAYS, lk.WEEKDAY_DEFAULT, 7),
    ("DayOfWeekClaimed", "DayOfWeekClaimed", lk.WEEKDAYS, lk.WEEKDAY_DEFAULT, 7),
]

FEATURE_COLUMNS = (
    [KEY, LABEL, "Age_Numeric", "PolicyHolderAge_Numeric"]
    + [o for o, *_ in RANGE_DECODES] + [o for o, *_ in COUNT_DECODES] + NUMERIC_FILL
    + ["Driver_Vehicle_Age_Diff", "PolicyHolder_Driver_Age_Diff", "Days_Accident_to_Claim",
       "Claim_Before_Accident"]
    + [f"{p}_{f}" for p, *_ in CALENDAR for f in ("Sin", "Cos")]
    + ["PoliceReportFiled_Binary", "WitnessPresent_Binary", "Has_Past_Claims", "New_Vehicle",
       "Young_Driver", "High_Value_Vehicle", "Accident_Weekend", "Claim_Weekend"]
    + CATEGORICAL)


# ---------------------------------------------------------------- fitting

class VehicleFit:
    """Table-level statistics of the vehicle encoding, fitted in one pass.

    * ``age_numeric``: whether any Age text parses as a number (the choice is
      per table, not per row);
    * ``age_median``: median of the parsed non-zero ages;
    * ``holder_median``: median of the decoded policy-holder ages;
    * ``numeric_medians``: median of each optional numeric column.
    """

    def __init__(self, age_numeric: bool, age_median, holder_median, numeric_medians):
        self.age_numeric = age_numeric
        self.age_median = age_median
        self.holder_median = holder_median
        self.numeric_medians = numeric_medians

    @classmethod
    def fit(cls, claims: DataFrame, approximate: bool = False, accuracy: int = 10000
            ) -> "VehicleFit":
        age = coerce_numeric("Age")
        holder = map_lookup("AgeOfPolicyHolder", lk.AGE_BANDS)

        def med(c: Column) -> Column:
            return F.percentile_approx(c, 0.5, accuracy) if approximate else F.median(c)

        row = claims.agg(
            F.count(age).alias("n_age"),
            med(F.when(age != 0, age)).alias("age_median"),
            med(holder).alias("holder_median"),
            *[med(coerce_numeric(c)).alias(c) for c in NUMERIC_FILL],
        ).first()

        def val(x):
            return None if x is None else float(x)

        return cls(row["n_age"] > 0, val(row["age_median"]), val(row["holder_median"]),
                   {c: val(row[c]) for c in NUMERIC_FILL})


def age_numeric(fit: VehicleFit) -> Column:
    """Driver age: parsed numbers with 0 and junk taking the median, or, when no
    row parses, the decoded age band (default 35)."""
    if fit.age_numeric:
        parsed = coerce_numeric("Age")
        return F.when(parsed.isNull() | (parsed == 0), F.lit(fit.age_median).cast("double")) \
            .otherwise(parsed)
    return map_lookup("Age", lk.AGE_BANDS, lk.AGE_BAND_DEFAULT)


def holder_age_numeric(fit: VehicleFit) -> Column:
    return F.coalesce(map_lookup("AgeOfPolicyHolder", lk.AGE_BANDS),
                      F.lit(fit.holder_median).cast("double"))


def decoded(specs) -> list[Column]:
    return [map_lookup(src, table, default).alias(out) for out, src, table, default in specs]


def numeric_filled(fit: VehicleFit) -> list[Column]:
    return [F.coalesce(coerce_numeric(c), F.lit(fit.numeric_medians[c]).cast("double"))
            .alias(c) for c in NUMERIC_FILL]


def calendar_columns() -> list[Column]:
    cols = []
    for prefix, src, table, default, period in CALENDAR:
        sin, cos = cyclical(map_lookup(src, table, default), period)
        cols += [sin.alias(f"{prefix}_Sin"), cos.alias(f"{prefix}_Cos")]
    return cols


def weekend_flags() -> list[Column]:
    return [membership_flag("DayOfWeek", lk.WEEKEND).alias("Accident_Weekend"),
            membership_flag("DayOfWeekClaimed", lk.WEEKEND).alias("Claim_Weekend")]


# ---------------------------------------------------------------- features

def vehicle_feature_table(claims: DataFrame, fit: VehicleFit | None = None) -> DataFrame:
    """The 45 feature columns (plus the key), one row per claim."""
    fit = fit or VehicleFit.fit(claims)
    base = claims.select(
        KEY, F.col(LABEL).cast("int").alias(LABEL),
        age_numeric(fit).alias("Age_Numeric"),
        holder_age_numeric(fit).alias("PolicyHolderAge_Numeric"),
        *decoded(RANGE_DECODES), *decoded(COUNT_DECODES), *numeric_filled(fit),
        *calendar_columns(),
        equals_flag("PoliceReportFiled", "Yes").alias("PoliceReportFiled_Binary"),
        equals_flag("WitnessPresent", "Yes").alias("WitnessPresent_Binary"),
        equals_flag("AgeOfVehicle", "new").alias("New_Vehicle"),
        *weekend_flags(),
        *[fill_unknown(c).alias(c) for c in CATEGORICAL],
    )
    days = F.col("DaysPolicyClaim_Numeric") - F.col("DaysPolicyAccident_Numeric")
    derived = base.select(
        "*",
        (F.col("Age_Numeric") - F.col("VehicleAge_Numeric")).alias("Driver_Vehicle_Age_Diff"),
        (F.col("PolicyHolderAge_Numeric") - F.col("Age_Numeric"))
        .alias("PolicyHolder_Driver_Age_Diff"),
        days.alias("Days_Accident_to_Claim"),
        flag(days < 0).alias("Claim_Before_Accident"),
        compare_flag("PastClaims_Numeric", ">", 0).alias("Has_Past_Claims"),
        compare_flag("Age_Numeric", "<", 25).alias("Young_Driver"),
        compare_flag("VehiclePrice_Numeric", ">", 50000).alias("High_Value_Vehicle"),
    )
    return derived.select(*FEATURE_COLUMNS)


def vehicle_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_claims")


def vehicle_features_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle feature table as a lazy frame (nothing written)."""
    return vehicle_feature_table(vehicle_claims(spark, data_dir))


# ---------------------------------------------------------------- queries

def vehicle_claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and encode the vehicle claims; write the feature table and a
    class-to-count JSON object (both replacing earlier versions). The input's shape and
    null counts per column are saved beside them as ``vehicle_claims_shape`` and
    ``vehicle_claims_null_counts``."""
    claims = vehicle_claims(spark, data_dir)
    parquet_sink(profile.table_shape(claims, "vehicle_claims"), output_path(spark, data_dir, "vehicle_claims_shape"))
    parquet_sink(profile.null_profile(claims), output_path(spark, data_dir, "vehicle_claims_null_counts"))
    table = vehicle_feature_table(claims)
    path = output_path(spark, data_dir, "vehicle_claim_features")
    table.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    distribution_json_sink(out, LABEL, output_path(spark, data_dir, "vehicle_class_counts"))
    return out


def vehicle_range_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, vehicle-age and policy-day ranges as representative numbers."""
    return vehicle_claims(spark, data_dir).select(KEY, *decoded(RANGE_DECODES))


def vehicle_count_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past-claim, supplement, address-change and car-count ranges as numbers."""
    return vehicle_claims(spark, data_dir).select(KEY, *decoded(COUNT_DECODES))


def vehicle_age_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric driver age (median-filled) and decoded policy-holder age."""
    claims = vehicle_claims(spark, data_dir)
    fit = VehicleFit.fit(claims)
    return claims.select(KEY, age_numeric(fit).alias("Age_Numeric"),
                         holder_age_numeric(fit).alias("PolicyHolderAge_Numeric"))


def vehicle_numeric_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optional numeric columns coerced to numbers, gaps filled with exact medians."""
    claims = vehicle_claims(spark, data_dir)
    fit = VehicleFit.fit(claims)
    return claims.select(KEY, *numeric_filled(fit))


def vehicle_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyclical month/weekday encodings of accident and claim, and weekend flags."""
    return vehicle_claims(spark, data_dir).select(KEY, *calendar_columns(), *weekend_flags())


def vehicle_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and share per fraud class; also written as a class-to-count JSON object."""
    claims = vehicle_claims(spark, data_dir)
    distribution_json_sink(claims, LABEL, output_path(spark, data_dir, "vehicle_class_distribution"))
    return profile.class_distribution(claims, LABEL, count_name="claims").select(
        F.col(LABEL).cast("int").alias(LABEL), "claims", "share")


def vehicle_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per column of the raw vehicle claims (columns with nulls only)."""
    return profile.null_profile(vehicle_claims(spark, data_dir))


def vehicle_one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator columns of the categorical one-hot encoding and rows each marks."""
    features = vehicle_feature_table(vehicle_claims(spark, data_dir))
    return transforms.one_hot_levels(features, CATEGORICAL)


def rep_claim_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many claims share each claim's representative (frequency encoding).

    Counts are aggregated per RepNumber (partial aggregation, one row per
    representative) and joined back; the planner broadcasts the small count
    table when its measured size allows, so claim rows are not shuffled by a
    key with only a handful of values.
    """
    claims = vehicle_claims(spark, data_dir).select(KEY, "RepNumber")
    counts = claims.filter(F.col("RepNumber").isNotNull()).groupBy("RepNumber").agg(
        F.count(F.lit(1)).alias("Rep_Claim_Count"))
    return claims.join(counts, on="RepNumber", how="left").select(
        KEY, "RepNumber", "Rep_Claim_Count")


def vehicle_feature_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` feature rows by PolicyNumber (a top-n, not a full sort)."""
    return vehicle_features_frame(spark, data_dir).orderBy(KEY).limit(n)


def vehicle_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature, and the fraud rate, moved each year from all earlier years."""
    features = vehicle_features_frame(spark, data_dir)
    compared = [c for c in features.columns if c not in (KEY, "Year")]
    return column_drift(features, "Year", compared).select(
        F.col("period").cast("int").alias("year"), "feature", "drift", "n_rows", "n_earlier")


def vehicle_median_approx(spark: SparkSession, data_dir: str,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate fill medians (rank error at most n / accuracy) with exact counts."""
    claims = vehicle_claims(spark, data_dir)
    age = coerce_numeric("Age")
    values = [("Age", F.when(age != 0, age))] + [(c, coerce_numeric(c)) for c in NUMERIC_FILL]
    wide = claims.agg(*[x for name, v in values for x in (
        F.percentile_approx(v, 0.5, accuracy).cast("double").alias(f"m_{name}"),
        F.count(v).alias(f"n_{name}"))])
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"m_{name}").alias("fill_value"),
                 F.col(f"n_{name}").cast("long").alias("non_missing"))
        for name, _ in values])).alias("kv")
    return wide.select(rows).select("kv.*")
