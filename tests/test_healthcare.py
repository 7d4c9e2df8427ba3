"""Provider roll-up and healthcare checks against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimwise.plans import healthcare as h
from claimwise.plans import healthcare_sql as q

from support import assert_matches_sql

CASES = [
    (h.provider_claim_volume, q.PROVIDER_CLAIM_VOLUME_SQL),
    (h.provider_inpatient_stays, q.PROVIDER_INPATIENT_STAYS_SQL),
    (h.provider_demographics, q.PROVIDER_DEMOGRAPHICS_SQL),
    (h.provider_chronic_prevalence, q.PROVIDER_CHRONIC_PREVALENCE_SQL),
    (h.provider_features, q.PROVIDER_FEATURES_SQL),
    (h.claim_enrichment, q.CLAIM_ENRICHMENT_SQL),
    (h.beneficiary_features, q.BENEFICIARY_FEATURES_SQL),
    (h.beneficiary_age_range, q.BENEFICIARY_AGE_RANGE_SQL),
    (h.orphan_claims, q.ORPHAN_CLAIMS_SQL),
    (h.unlabelled_provider_claims, q.UNLABELLED_PROVIDER_CLAIMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_unique_counts_approx_within_tolerance(spark, sf001):
    approx = h.provider_unique_counts_approx(spark, sf001)
    exact = h.provider_claim_volume(spark, sf001)
    joined = approx.alias("a").join(exact.alias("e"), "Provider", "full_outer")
    bad = joined.filter(
        F.col("e.unique_benes").isNull() | F.col("a.unique_benes").isNull()
        | (F.abs(F.col("a.unique_benes") - F.col("e.unique_benes")) > 0.1 * F.col("e.unique_benes"))
        | (F.abs(F.col("a.unique_attending") - F.col("e.unique_attending"))
           > 0.1 * F.col("e.unique_attending"))
        | (F.abs(F.col("a.unique_operating") - F.col("e.unique_operating"))
           > 0.1 * F.col("e.unique_operating")))
    assert bad.count() == 0


def test_distinct_counts_copy_only_the_counted_values(spark, odd):
    plan = h.provider_features_frame(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    copies = [line for line in plan.splitlines() if "Expand" in line]
    assert copies
    for line in copies:
        assert "BeneID" in line and "InscClaimAmtReimbursed" not in line and "more fields" not in line
