"""Signs of fraud in claims: impossible dates, overlapping stays, patients shared with
fraudulent providers, bills above those of peers, and billing that jumps from one month to
the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.functions.columns import equals_flag, parse_date_lenient, parse_date_strict, safe_ratio
from claimwise.operators.versions import claim_rows, latest_versions
from claimwise.sources.tables import read_table

#: Stays are matched within date ranges of this many days; a longer stay lies in several.
RANGE_DAYS = 14
BASELINE_MONTHS = 3


def overlapping_stays(stays: DataFrame) -> DataFrame:
    """Pairs of stays of one patient at two providers that share at least one night.

    ``stays`` has one row per ClaimID, with BeneID, Provider, and the dates ``admitted`` and
    ``discharged``. The first stay of a pair is the one admitted earlier (on equal dates, the
    smaller ClaimID). It is looked up in every date range that it touches, the second stay
    only in that of its admission. So each pair meets once, and a patient with very many
    stays is spread over many keys. Stays without a night, provider or patient never match.
    """
    def date_range(day: Column) -> Column:
        return F.floor(F.unix_date(day) / RANGE_DAYS)

    nights = stays.where("Provider IS NOT NULL AND BeneID IS NOT NULL AND discharged > admitted")
    first = nights.select(
        "BeneID", F.col("ClaimID").alias("first_claim"), F.col("Provider").alias("first_provider"),
        F.col("admitted").alias("first_admitted"), F.col("discharged").alias("first_discharged"),
        F.explode(F.sequence(date_range(F.col("admitted")), date_range(F.date_sub("discharged", 1)))).alias("range"))
    second = nights.select(
        "BeneID", F.col("ClaimID").alias("second_claim"), F.col("Provider").alias("second_provider"),
        F.col("admitted").alias("overlap_start"), "discharged", date_range(F.col("admitted")).alias("range"))
    earlier = F.struct("first_admitted", "first_claim") < F.struct("overlap_start", "second_claim")
    return (first.join(second, ["BeneID", "range"])
            .where(earlier & (F.col("first_discharged") > F.col("overlap_start"))
                   & (F.col("first_provider") != F.col("second_provider")))
            .select("BeneID", "first_claim", "second_claim", "first_provider", "second_provider", "overlap_start",
                    F.datediff(F.least("first_discharged", "discharged"), "overlap_start").alias("overlap_days")))


def overlapping_hospital_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients billed as inpatients by two providers for the same night, by each claim's latest version."""
    claims = read_table(spark, data_dir, "inpatient_claims").select(
        "ClaimID", "BeneID", "Provider", "AdmissionDt", "DischargeDt", "ReceivedTs")
    return overlapping_stays(latest_versions(claims).select(
        "ClaimID", "BeneID", "Provider", parse_date_lenient("AdmissionDt").alias("admitted"),
        parse_date_lenient("DischargeDt").alias("discharged")))


def provider_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider, how many of its patients also visit others, and others labelled fraudulent.

    Providers are never paired. Each patient's providers and fraudulent providers are counted
    beside its visits, and a provider takes its own part off these counts, so a patient or
    provider with very many claims costs one row per visit pair, and the rest is sums.
    """
    visits = (read_table(spark, data_dir, "inpatient_claims").select("Provider", "BeneID")
              .unionByName(read_table(spark, data_dir, "outpatient_claims").select("Provider", "BeneID"))
              .where("Provider IS NOT NULL AND BeneID IS NOT NULL").distinct())
    labels = read_table(spark, data_dir, "provider_labels").select(
        "Provider", equals_flag("PotentialFraud", "Yes").alias("fraud"))
    labelled = visits.join(labels, "Provider", "left").withColumn("fraud", F.coalesce("fraud", F.lit(0)))
    by_patient = Window.partitionBy("BeneID")
    counted = labelled.select("Provider", "fraud", F.count(F.lit(1)).over(by_patient).alias("providers"),
                              F.sum("fraud").over(by_patient).alias("frauds"))
    return (counted.groupBy("Provider").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("providers") > 1).alias("shared_patients"),
        F.count_if(F.col("frauds") > F.col("fraud")).alias("exposed_patients"))
        .withColumn("exposure", safe_ratio("exposed_patients", "patients")))


def monthly_billing(claims: DataFrame) -> DataFrame:
    """Claims and amounts per provider and month, compared with the three months before.

    ``claims`` has Provider, a date ``day`` and ``amount`` (null counts 0). Months without
    claims between a provider's first and last appear with zeros. Claims are summed per month
    first; the windows then hold one row per month, however large the provider.
    """
    months = claims.groupBy("Provider", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("claims"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("reimbursed"))
    by_month = Window.partitionBy("Provider").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.col("month"))
    filled = (months.withColumn("until", until)
              .select("Provider", F.posexplode(F.expr("sequence(month, until, INTERVAL 1 MONTH)")).alias("gap", "month"),
                      "claims", "reimbursed")
              .select("Provider", "month", F.when(F.col("gap") == 0, F.col("claims")).otherwise(0).alias("claims"),
                      F.when(F.col("gap") == 0, F.col("reimbursed")).otherwise(0.0).alias("reimbursed")))
    before = by_month.rowsBetween(-BASELINE_MONTHS, -1)
    baseline = F.when(F.count(F.lit(1)).over(before) == BASELINE_MONTHS, F.avg("reimbursed").over(before))
    return (filled.withColumn("baseline", baseline)
            .withColumn("change", safe_ratio("reimbursed", "baseline")))


def provider_monthly_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly billing history of every provider, by each claim's latest version."""
    rows = claim_rows([(read_table(spark, data_dir, "inpatient_claims"), "IP"),
                       (read_table(spark, data_dir, "outpatient_claims"), "OP")]).select(
        "ClaimID", "Provider", "ClaimStartDt", "InscClaimAmtReimbursed", "ReceivedTs")
    return monthly_billing(latest_versions(rows).where("Provider IS NOT NULL").select(
        "Provider", parse_date_strict("ClaimStartDt", "ClaimStartDt").alias("day"),
        F.col("InscClaimAmtReimbursed").alias("amount")))


def peer_costs(claims: DataFrame) -> DataFrame:
    """What each provider bills, against the mean bill of all others for the same groups.

    ``claims`` has Provider, ``code`` and ``amount``, none of them null. Claims are summed by
    provider and code first, so a code's window holds one row per provider. The others'
    amounts are the running totals from both ends up to the provider, not a total less its
    own: a provider's own amounts can't change what is expected of it, not even by rounding.
    Claims whose code no other provider bills are left out.
    """
    own = claims.groupBy("Provider", "code").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    by_code = Window.partitionBy("code")

    def others(column: str) -> Column:
        sides = (by_code.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
                 for order in (F.asc("Provider"), F.desc("Provider")))
        return sum(F.coalesce(F.sum(column).over(side), F.lit(0)) for side in sides)

    return (own.select("Provider", "n", "amount", others("n").alias("peer_n"), others("amount").alias("peer_amount"))
            .where("peer_n > 0").groupBy("Provider").agg(
                F.sum("n").alias("claims"), F.sum("amount").alias("reimbursed"),
                F.sum(F.col("n") * F.col("peer_amount") / F.col("peer_n")).alias("expected"))
            .withColumn("ratio", safe_ratio("reimbursed", "expected")))


def provider_peer_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital bills of each provider against its peers', by each claim's latest version."""
    claims = latest_versions(read_table(spark, data_dir, "inpatient_claims").select(
        "ClaimID", "Provider", "DiagnosisGroupCode", "InscClaimAmtReimbursed", "ReceivedTs"))
    return peer_costs(claims.select("Provider", F.col("DiagnosisGroupCode").alias("code"),
                                    F.col("InscClaimAmtReimbursed").alias("amount")).dropna())


def claim_date_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim versions with impossible dates: one row per broken rule, with the days it is off by.

    Copies of a version count once. A missing or invalid date, or an unknown member, breaks no rule.
    """
    columns = ["ClaimID", "ClaimType", "ReceivedTs", "BeneID", "Provider", "ClaimStartDt", "ClaimEndDt",
               "AdmissionDt", "DischargeDt"]
    claims = claim_rows([(read_table(spark, data_dir, "inpatient_claims"), "IP"),
                         (read_table(spark, data_dir, "outpatient_claims"), "OP")]).select(columns)
    members = read_table(spark, data_dir, "beneficiaries").select("BeneID", "DOB", "DOD").dropDuplicates(["BeneID"])

    def days(start: str, end: str) -> Column:
        return F.datediff(parse_date_lenient(end), parse_date_lenient(start))

    rules = {"ends_before_start": days("ClaimEndDt", "ClaimStartDt"),
             "discharged_before_admission": days("DischargeDt", "AdmissionDt"),
             "starts_before_birth": days("ClaimStartDt", "DOB"),
             "starts_after_death": days("DOD", "ClaimStartDt")}
    broken = F.array(*[F.struct(F.lit(rule).alias("rule"), off.alias("days")) for rule, off in rules.items()])
    # Few rows break a rule, so copies are dropped only among those.
    return (claims.join(members, "BeneID", "left").select("*", F.inline(broken)).where("days > 0")
            .dropDuplicates(["ClaimID", "ClaimType", "ReceivedTs", "rule"])
            .select("ClaimID", "ClaimType", "ReceivedTs", "rule", "days", "BeneID", "Provider"))
