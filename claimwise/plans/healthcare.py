"""Healthcare claims: member fields, claim fields and the provider roll-up.

Plan shape of the provider feature table::

    inpatient  --project--\
                           union (no shuffle) --left join on BeneID--> aggregate by Provider --inner join labels
    outpatient --project--/                   members (projected)       (one pass, all features)

* Member-level flags are computed before the join, so a claim whose member is
  missing keeps NULL member fields and drops out of the demographic means.
* Counts, sums and means are aggregate expressions in a single ``groupBy("Provider")``;
  partial aggregation runs before the shuffle, so a provider holding a large
  share of all claims still sends one partial row per map task.
* The three exact distinct counts run beside it, on the claims' own columns. Spark
  copies each row once per distinct count and groups the copies by value, which
  spreads a large provider over many tasks; the copies hold nothing but the value.
* The claim/member join is left to the planner: sort-merge by default, broadcast
  when AQE measures the member side under the broadcast threshold, with skewed
  BeneID partitions split by AQE's skew-join handling.
* Labels join after the roll-up, against one row per provider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.columns import (age_at, day_span, equals_flag, flag,
                                         is_valid_date, parse_date_strict,
                                         row_count_present, row_sum, safe_ratio,
                                         same_value_flag)
from claimwise.session import output_path
from claimwise.sources.files import parquet_sink
from claimwise.sources.tables import columns_with_prefix, read_table

CHRONIC_PREFIX = "ChronicCond_"
DIAGNOSIS_PREFIX = "ClmDiagnosisCode_"
PROCEDURE_PREFIX = "ClmProcedureCode_"
AGE_AS_OF = "2009-12-31"

MEMBER_PASS_THROUGH = ["NoOfMonths_PartACov", "NoOfMonths_PartBCov",
                       "IPAnnualReimbursementAmt", "IPAnnualDeductibleAmt",
                       "OPAnnualReimbursementAmt", "OPAnnualDeductibleAmt"]

CLAIM_FIELDS = ["ClaimID", "ClaimType", "Provider", "BeneID", "ClaimStartDt", "ClaimEndDt",
                "ClaimDuration", "HospitalStay", "InscClaimAmtReimbursed",
                "DeductibleAmtPaid", "AttendingPhysician", "OperatingPhysician",
                "OtherPhysician", "DiagnosisCount", "ProcedureCount", "SamePhysician"]

VOLUME_COLUMNS = ["total_claims", "ip_claims", "op_claims", "total_reimbursed",
                  "avg_claim_reimbursed", "max_claim_reimbursed", "total_deductible",
                  "avg_claim_duration", "max_claim_duration", "unique_benes",
                  "unique_attending", "unique_operating", "pct_same_physician",
                  "avg_diagnosis_count", "avg_procedure_count"]
STAY_COLUMNS = ["avg_hospital_stay", "max_hospital_stay"]
RATIO_COLUMNS = ["ip_ratio", "claims_per_bene", "reimbursed_per_bene", "physicians_per_bene"]
DEMOGRAPHIC_COLUMNS = ["avg_bene_age", "pct_deceased", "avg_chronic_count",
                       "pct_renal_disease", "avg_ip_annual_reimb", "avg_op_annual_reimb",
                       "avg_months_partA", "avg_months_partB"]


# ---------------------------------------------------------------- inputs

class HealthcareTables:
    """The four healthcare input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.labels = read_table(spark, data_dir, "provider_labels")
        self.members = read_table(spark, data_dir, "beneficiaries")
        self.inpatient = read_table(spark, data_dir, "inpatient_claims")
        self.outpatient = read_table(spark, data_dir, "outpatient_claims")


# ---------------------------------------------------------------- members

def member_fields(members: DataFrame, strict_dob: bool = True) -> DataFrame:
    """Derived member fields, one row per member row (repeats kept).

    Age = floor(days from DOB to 2009-12-31 / 365.25); Is_Deceased = DOD is a
    valid date; Chronic_Count = conditions coded 1; renal flag from ``Y``;
    each ``ChronicCond_*`` recoded to 1 (has it) or 0.
    """
    chronic = columns_with_prefix(members, CHRONIC_PREFIX)
    dob = parse_date_strict("DOB", "DOB") if strict_dob else F.try_to_date("DOB")
    recoded = [equals_flag(c, 1).alias(c) for c in chronic]
    return members.select(
        "BeneID",
        age_at(dob, AGE_AS_OF).alias("Age"),
        flag(is_valid_date("DOD")).alias("Is_Deceased"),
        row_sum([equals_flag(c, 1) for c in chronic]).cast("int").alias("Chronic_Count"),
        equals_flag("RenalDiseaseIndicator", "Y").alias("RenalDiseaseIndicator"),
        *MEMBER_PASS_THROUGH,
        *recoded,
    )


def distinct_member_fields(members: DataFrame) -> DataFrame:
    """One row per member: repeated member rows are identical copies."""
    fields = member_fields(members).select("BeneID", "Age", "Is_Deceased", "Chronic_Count",
                                           "RenalDiseaseIndicator")
    return fields.dropDuplicates(["BeneID"])


# ---------------------------------------------------------------- claims

def claim_fields(claims: DataFrame, claim_type: str) -> DataFrame:
    """Per-claim fields of one claim table, tagged ``IP`` or ``OP``.

    Claim and admission dates are parsed strictly (an invalid one fails the job);
    HospitalStay exists for inpatient rows only.
    """
    diagnoses = columns_with_prefix(claims, DIAGNOSIS_PREFIX)
    procedures = columns_with_prefix(claims, PROCEDURE_PREFIX)
    start = parse_date_strict("ClaimStartDt", "ClaimStartDt")
    end = parse_date_strict("ClaimEndDt", "ClaimEndDt")
    if claim_type == "IP":
        stay = day_span(parse_date_strict("AdmissionDt", "AdmissionDt"),
                        parse_date_strict("DischargeDt", "DischargeDt"))
    else:
        stay = F.lit(None).cast("int")
    return claims.select(
        "ClaimID",
        F.lit(claim_type).alias("ClaimType"),
        "Provider", "BeneID",
        start.alias("ClaimStartDt"),
        end.alias("ClaimEndDt"),
        day_span(start, end).alias("ClaimDuration"),
        stay.alias("HospitalStay"),
        "InscClaimAmtReimbursed", "DeductibleAmtPaid",
        "AttendingPhysician", "OperatingPhysician", "OtherPhysician",
        row_count_present(diagnoses).cast("int").alias("DiagnosisCount"),
        row_count_present(procedures).cast("int").alias("ProcedureCount"),
        same_value_flag("AttendingPhysician", "OperatingPhysician").alias("SamePhysician"),
    )


def claim_union(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """UNION ALL of the derived inpatient and outpatient claim fields."""
    return claim_fields(inpatient, "IP").unionByName(claim_fields(outpatient, "OP"))


def enrich_claims(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Attach member fields to each claim: every member row with equal BeneID.

    Claims with no member stay once with NULL member fields; repeated member
    rows fan out, as an equi-join does.
    """
    fields = member_fields(members)
    joined = claims.join(fields, on="BeneID", how="left")
    member_cols = [c for c in fields.columns if c != "BeneID"]
    return joined.select(*CLAIM_FIELDS, *member_cols)


# ---------------------------------------------------------------- roll-up

def _volume_aggregates() -> list[Column]:
    is_ip = F.col("ClaimType") == "IP"
    return [
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(is_ip).alias("ip_claims"),
        F.count_if(F.col("ClaimType") == "OP").alias("op_claims"),
        F.sum("InscClaimAmtReimbursed").alias("total_reimbursed"),
        F.avg("InscClaimAmtReimbursed").alias("avg_claim_reimbursed"),
        F.max("InscClaimAmtReimbursed").alias("max_claim_reimbursed"),
        F.coalesce(F.sum("DeductibleAmtPaid"), F.lit(0.0)).alias("total_deductible"),
        F.avg("ClaimDuration").alias("avg_claim_duration"),
        F.max("ClaimDuration").alias("max_claim_duration"),
        F.avg("SamePhysician").alias("pct_same_physician"),
        F.avg("DiagnosisCount").alias("avg_diagnosis_count"),
        F.avg("ProcedureCount").alias("avg_procedure_count"),
    ]


def unique_counts(claims: DataFrame) -> DataFrame:
    """Distinct patients and physicians of each provider.

    Members add nothing to these counts, so ``claims`` is taken before they are attached.
    """
    return claims.filter(F.col("Provider").isNotNull()).groupBy("Provider").agg(
        F.count_distinct("BeneID").alias("unique_benes"),
        F.count_distinct("AttendingPhysician").alias("unique_attending"),
        F.count_distinct("OperatingPhysician").alias("unique_operating"))


def _stay_aggregates() -> list[Column]:
    ip_stay = F.when(F.col("ClaimType") == "IP", F.col("HospitalStay"))
    return [
        F.coalesce(F.avg(ip_stay), F.lit(0.0)).alias("avg_hospital_stay"),
        F.coalesce(F.max(ip_stay).cast("double"), F.lit(0.0)).alias("max_hospital_stay"),
    ]


def _demographic_aggregates() -> list[Column]:
    return [
        F.avg("Age").alias("avg_bene_age"),
        F.avg("Is_Deceased").alias("pct_deceased"),
        F.avg("Chronic_Count").alias("avg_chronic_count"),
        F.avg("RenalDiseaseIndicator").alias("pct_renal_disease"),
        F.avg("IPAnnualReimbursementAmt").alias("avg_ip_annual_reimb"),
        F.avg("OPAnnualReimbursementAmt").alias("avg_op_annual_reimb"),
        F.avg("NoOfMonths_PartACov").alias("avg_months_partA"),
        F.avg("NoOfMonths_PartBCov").alias("avg_months_partB"),
    ]


def _chronic_aggregates(chronic: list[str]) -> list[Column]:
    return [F.avg(c).alias(f"pct_{c}") for c in chronic]


def provider_rollup(claims: DataFrame, enriched: DataFrame, labels: DataFrame, chronic: list[str],
                    parts: tuple[str, ...] = ("volume", "stays", "demographics", "chronic"),
                    label_observation: Observation | None = None) -> DataFrame:
    """One row per labelled provider with at least one claim.

    ``enriched`` is ``claims`` with member fields attached. ``parts`` chooses which feature groups to compute, so a query that needs
    only the stays does not pay for three distinct counts. Claims with NULL
    Provider count nowhere. The label join is inner: unlabelled providers and
    labelled providers without claims are absent.
    """
    aggs: list[Column] = []
    if "volume" in parts:
        aggs += _volume_aggregates()
    if "stays" in parts:
        aggs += _stay_aggregates()
    if "demographics" in parts:
        aggs += _demographic_aggregates()
    if "chronic" in parts:
        aggs += _chronic_aggregates(chronic)
    rolled = enriched.filter(F.col("Provider").isNotNull()).groupBy("Provider").agg(*aggs)
    if "volume" in parts:
        rolled = rolled.join(unique_counts(claims), on="Provider", how="inner")
    label = labels.select("Provider", equals_flag("PotentialFraud", "Yes")
                          .alias("PotentialFraud"))
    out = rolled.join(label, on="Provider", how="inner")
    if label_observation is not None:
        out = out.observe(label_observation, F.count(F.lit(1)).alias("rows"))
    return out


def provider_feature_table(tables: HealthcareTables, report: dict | None = None) -> DataFrame:
    """The labelled provider feature table, in its documented column order.

    When ``report`` is given, observations for the claim union, the member join
    and the label join are stored in it; their row counts are available once
    an action over the returned frame has run (see ``observed_counts``).
    """
    union_obs, join_obs, label_obs = (Observation("claim_union"), Observation("member_join"),
                                      Observation("label_join"))
    claims = claim_union(tables.inpatient, tables.outpatient)
    counted = claims if report is None else claims.observe(union_obs, F.count(F.lit(1)).alias("rows"))
    enriched = enrich_claims(counted, tables.members)
    if report is not None:
        enriched = enriched.observe(join_obs, F.count(F.lit(1)).alias("rows"))
        report.update(claim_union=union_obs, member_join=join_obs, label_join=label_obs)
    chronic = columns_with_prefix(tables.members, CHRONIC_PREFIX)
    rolled = provider_rollup(claims, enriched, tables.labels, chronic,
                             label_observation=label_obs if report is not None else None)
    ratios = [
        safe_ratio("ip_claims", "total_claims").alias("ip_ratio"),
        safe_ratio("total_claims", "unique_benes").alias("claims_per_bene"),
        safe_ratio("total_reimbursed", "unique_benes").alias("reimbursed_per_bene"),
        safe_ratio("unique_attending", "unique_benes").alias("physicians_per_bene"),
    ]
    return rolled.select("Provider", *VOLUME_COLUMNS, *STAY_COLUMNS, *ratios,
                         *DEMOGRAPHIC_COLUMNS, *[f"pct_{c}" for c in chronic],
                         "PotentialFraud")


def observed_counts(report: dict) -> dict[str, int]:
    """Row counts recorded by the observations of ``provider_feature_table``."""
    return {name: int(obs.get.get("rows", 0)) for name, obs in report.items()}


# ---------------------------------------------------------------- queries

def provider_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the labelled provider feature table; return it.

    The table replaces any earlier version under the output folder. The row counts
    of the claim union, the member join and the label join, observed by the same
    write job, are saved beside it as ``provider_features_row_counts``.
    """
    report: dict = {}
    table = provider_feature_table(HealthcareTables(spark, data_dir), report)
    path = output_path(spark, data_dir, "provider_features")
    table.write.mode("overwrite").parquet(path)
    counts = spark.createDataFrame(list(observed_counts(report).items()), "step string, rows long")
    parquet_sink(counts.coalesce(1), output_path(spark, data_dir, "provider_features_row_counts"))
    return spark.read.parquet(path)


def provider_features_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider feature table as a lazy frame (nothing written)."""
    return provider_feature_table(HealthcareTables(spark, data_dir))


def provider_claim_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim counts, amounts, durations, distinct patients/physicians and code
    counts per labelled provider, with the fraud label."""
    t = HealthcareTables(spark, data_dir)
    claims = claim_union(t.inpatient, t.outpatient)
    return provider_rollup(claims, enrich_claims(claims, t.members), t.labels, [], parts=("volume",)).select(
        "Provider", *VOLUME_COLUMNS, "PotentialFraud")


def provider_inpatient_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and longest hospital stay per labelled provider (inpatient claims)."""
    t = HealthcareTables(spark, data_dir)
    claims = claim_union(t.inpatient, t.outpatient)
    return provider_rollup(claims, enrich_claims(claims, t.members), t.labels, [], parts=("stays",)).select(
        "Provider", *STAY_COLUMNS)


def provider_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim-weighted member demographics per labelled provider."""
    t = HealthcareTables(spark, data_dir)
    claims = claim_union(t.inpatient, t.outpatient)
    return provider_rollup(claims, enrich_claims(claims, t.members), t.labels, [], parts=("demographics",)).select(
        "Provider", *DEMOGRAPHIC_COLUMNS)


def provider_chronic_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim-weighted share of each chronic condition per labelled provider."""
    t = HealthcareTables(spark, data_dir)
    chronic = columns_with_prefix(t.members, CHRONIC_PREFIX)
    claims = claim_union(t.inpatient, t.outpatient)
    return provider_rollup(claims, enrich_claims(claims, t.members), t.labels, chronic, parts=("chronic",)).select(
        "Provider", *[f"pct_{c}" for c in chronic])


def beneficiary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age at the end of 2009, deceased flag, chronic count and renal flag per member."""
    return distinct_member_fields(read_table(spark, data_dir, "beneficiaries"))


def claim_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both claim tables, derive per-claim fields, attach member fields,
    and write the enriched claim table (replacing any earlier version)."""
    t = HealthcareTables(spark, data_dir)
    enriched = enrich_claims(claim_union(t.inpatient, t.outpatient), t.members)
    path = output_path(spark, data_dir, "claim_enrichment")
    enriched.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def beneficiary_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Youngest and oldest member age at the end of 2009."""
    members = read_table(spark, data_dir, "beneficiaries")
    aged = members.select("BeneID", age_at(parse_date_strict("DOB", "DOB"), AGE_AS_OF)
                          .alias("age")).filter(F.col("age").isNotNull())
    return aged.agg(F.min("age").alias("min_age"), F.max("age").alias("max_age"),
                    F.count_distinct("BeneID").alias("members_with_age"))


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose BeneID matches no member row (kept by the roll-up with NULL
    member fields). A left anti join; the member side is projected to one key."""
    t = HealthcareTables(spark, data_dir)
    cols = ["ClaimID", "BeneID", "Provider", "ReceivedTs"]
    claims = t.inpatient.select(*cols, F.lit("IP").alias("ClaimType")).unionByName(
        t.outpatient.select(*cols, F.lit("OP").alias("ClaimType")))
    keys = t.members.select("BeneID")
    return claims.join(keys, on="BeneID", how="left_anti").select(
        "ClaimID", "ClaimType", "BeneID", "Provider", "ReceivedTs")


def unlabelled_provider_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim counts of providers that have no label row (dropped from the
    labelled feature table). Aggregates first, then anti-joins the labels, so
    the join sees one row per provider."""
    t = HealthcareTables(spark, data_dir)
    cols = ["Provider", "InscClaimAmtReimbursed"]
    claims = t.inpatient.select(*cols, F.lit(1).alias("is_ip")).unionByName(
        t.outpatient.select(*cols, F.lit(0).alias("is_ip")))
    per_provider = claims.filter(F.col("Provider").isNotNull()).groupBy("Provider").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("is_ip").cast("long").alias("ip_claims"),
        F.coalesce(F.sum("InscClaimAmtReimbursed"), F.lit(0.0)).alias("total_reimbursed"))
    return per_provider.join(t.labels.select("Provider"), on="Provider", how="left_anti")


def provider_unique_counts_approx(spark: SparkSession, data_dir: str,
                                  lg_config_k: int = 12) -> DataFrame:
    """Sketch-based distinct patients and physicians per labelled provider.

    Uses DataSketches HLL sketches (``hll_sketch_agg``): a sketch keeps an exact
    list of hashed values while a provider is small and switches to a fixed-size
    HLL array (2^lg_config_k registers, about 1.6% relative error at the
    default) when it grows, so memory per provider is bounded however many
    claims it has. Sketches merge across partial aggregates, so no distinct
    value set is shuffled.
    """
    t = HealthcareTables(spark, data_dir)
    cols = ["Provider", "BeneID", "AttendingPhysician", "OperatingPhysician"]
    claims = t.inpatient.select(*cols).unionByName(t.outpatient.select(*cols))

    def estimate(c: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).cast("double")

    est = claims.filter(F.col("Provider").isNotNull()).groupBy("Provider").agg(
        estimate("BeneID").alias("unique_benes"),
        estimate("AttendingPhysician").alias("unique_attending"),
        estimate("OperatingPhysician").alias("unique_operating"))
    return est.join(t.labels.select("Provider"), on="Provider", how="left_semi")


def labelled_providers_with_claims(tables: HealthcareTables) -> DataFrame:
    """(Provider, PotentialFraud) for the rows of the provider feature table.

    A provider is kept when it has a label and at least one claim; the member
    join never drops a claim, so this needs only the claims' Provider column
    (a semi join) rather than the whole roll-up. Each provider is
    reduced to one row before the shuffle, so a large one weighs no more than others.
    """
    providers = tables.inpatient.select("Provider").unionByName(
        tables.outpatient.select("Provider")).filter(F.col("Provider").isNotNull()).distinct()
    return tables.labels.join(providers, on="Provider", how="left_semi").select(
        "Provider", equals_flag("PotentialFraud", "Yes").alias("PotentialFraud"))
