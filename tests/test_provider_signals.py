"""Stays, shared patients and monthly billing against reference SQL and made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from claimwise.plans import provider_signals as p
from claimwise.plans import provider_signals_sql as q
from claimwise.sources.tables import DECLARED_TYPES

from support import assert_matches_sql

CASES = [
    (p.overlapping_hospital_stays, q.OVERLAPPING_HOSPITAL_STAYS_SQL),
    (p.provider_fraud_exposure, q.PROVIDER_FRAUD_EXPOSURE_SQL),
    (p.claim_date_violations, q.CLAIM_DATE_VIOLATIONS_SQL),
    (p.provider_peer_costs, q.PROVIDER_PEER_COSTS_SQL),
    (p.provider_monthly_billing, q.PROVIDER_MONTHLY_BILLING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_each_overlap_is_found_once(spark):
    """Made-up stays of one patient, from none to eighty nights, many on the same dates."""
    rng, start = random.Random(4), dt.date(2009, 1, 1)
    rows = []
    for i in range(300):
        admitted = start + dt.timedelta(rng.randrange(400))
        rows.append((f"C{i}", "B1", rng.choice(["P1", "P2", "P3", None]), admitted,
                     admitted + dt.timedelta(rng.choice([-3, 0, 1, 5, 20, 80]))))
    found = [(r.first_claim, r.second_claim, r.overlap_start, r.overlap_days) for r in p.overlapping_stays(
        spark.createDataFrame(rows, "ClaimID string, BeneID string, Provider string, admitted date, discharged date"))
        .collect()]
    expected = set()
    for c, _, prov, a, d in rows:
        for c2, _, prov2, a2, d2 in rows:
            if prov and prov2 and prov != prov2 and (a, c) < (a2, c2) and d > a and min(d, d2) > a2:
                expected.add((c, c2, a2, (min(d, d2) - a2).days))
    assert len(found) == len(expected) and set(found) == expected


def test_repeated_and_incomplete_visits_expose_nobody(spark, tmp_path):
    """Made-up visits: some come twice, others lack the patient or the provider."""
    def write(name: str, rows: list[tuple], columns: str) -> None:
        table = spark.createDataFrame(rows, columns)
        table.select(*[F.col(c) if c in table.columns else F.lit(None).cast(kind).alias(c)
                       for c, kind in DECLARED_TYPES[name].items()]).write.parquet(f"{tmp_path}/{name}.parquet")

    write("inpatient_claims", [("P1", "a"), ("P1", "b"), ("P1", "b"), (None, "b")], "Provider string, BeneID string")
    write("outpatient_claims", [("P1", "b"), ("P2", "a"), ("P2", "c"), ("P3", "c"), ("P3", None), ("P4", None)],
          "Provider string, BeneID string")
    write("provider_labels", [("P1", "Yes"), ("P2", "No")], "Provider string, PotentialFraud string")
    found = p.provider_fraud_exposure(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [("P1", 2, 1, 0, 0.0), ("P2", 2, 2, 1, 0.5), ("P3", 1, 1, 0, 0.0)]


def test_visits_are_shuffled_once_by_patient(spark, odd):
    plan = p.provider_fraud_exposure(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(BeneID") == 1
    assert plan.count("Exchange hashpartitioning(Provider") == 2


def test_months_without_claims_count_as_zero(spark):
    rows = [("P", dt.date(2009, 1, 5), 30.0), ("P", dt.date(2009, 1, 31), None), ("P", dt.date(2009, 4, 1), 20.0),
            ("P", dt.date(2009, 9, 9), 7.0), ("Q", dt.date(2008, 12, 31), 1.0)]
    found = [tuple(r)[1:] for r in p.monthly_billing(
        spark.createDataFrame(rows, "Provider string, day date, amount double")).where("Provider = 'P'")
        .orderBy("month").collect()]
    assert [r[0].month for r in found] == list(range(1, 10))
    assert [r[1] for r in found] == [2, 0, 0, 1, 0, 0, 0, 0, 1]
    assert [r[3:] for r in found[:5]] == [(None, None)] * 3 + [(10.0, 2.0), (20 / 3, 0.0)]
    assert found[-1][3:] == (0.0, None)
