"""Streaming jobs: final tables equal the batch definitions, reruns change nothing."""

from __future__ import annotations

import pytest

from claimwise.plans import scores_sql
from claimwise.plans import versions as batch_versions
from claimwise.plans import versions_sql
from claimwise.streaming import ingest, score_metrics, streaming_sql, versions, volume
from claimwise.streaming.sources import run_to_completion, table_stream

from support import assert_matches_sql

CASES = [
    (ingest.claims_stream_ingest, streaming_sql.CLAIMS_STREAM_INGEST_SQL),
    (volume.streaming_provider_volume, streaming_sql.STREAMING_PROVIDER_VOLUME_SQL),
    (score_metrics.streaming_score_metrics, scores_sql.SCORE_CONFUSION_MATRIX_SQL),
    (versions.claim_current_versions, versions_sql.CLAIM_CURRENT_VERSIONS_SQL),
    (batch_versions.claim_duplicate_report, versions_sql.CLAIM_DUPLICATE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
    # A second run resumes from the checkpoint: nothing is lost or duplicated.
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_quarantine_complements_typed_rows(spark, odd):
    typed = ingest.claims_stream_ingest(spark, odd).count()
    rejected = ingest.quarantined_claims(spark, odd).count()
    total = (spark.read.parquet(f"{odd}/inpatient_claims.parquet").count()
             + spark.read.parquet(f"{odd}/outpatient_claims.parquet").count())
    assert typed + rejected == total


def test_upsert_is_order_and_batch_independent(spark, sf001):
    from pyspark.sql import functions as F
    from claimwise.operators.versions import claim_rows, latest_versions, merge_versions
    from claimwise.sources.tables import read_table
    rows = claim_rows([(read_table(spark, sf001, "inpatient_claims"), "IP"),
                       (read_table(spark, sf001, "outpatient_claims"), "OP")])
    whole = latest_versions(rows)
    parts = rows.randomSplit([0.3, 0.3, 0.4], seed=5)
    merged = latest_versions(parts[2])
    for p in (parts[1], parts[0]):
        merged = merge_versions(merged, latest_versions(p))
    assert whole.exceptAll(merged).count() == 0 and merged.exceptAll(whole).count() == 0


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    """A table of several part files gives the rows that the single file gives."""
    for name in ("inpatient_claims", "outpatient_claims"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    one = table_stream(spark, sf001, "inpatient_claims")
    parts = table_stream(spark, str(tmp_path), "inpatient_claims")
    counts = []
    for i, stream in enumerate((one, parts)):
        out = f"{tmp_path}/out{i}"
        query = (stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/state{i}")
                 .trigger(availableNow=True).start(out))
        run_to_completion(query)
        counts.append(spark.read.parquet(out).count())
    assert counts[0] == counts[1] > 0


def test_only_members_with_several_rows_reach_the_claims(spark):
    """The rows are those of a join with all members, yet many single members cause no shuffle."""
    odd_ids = spark.createDataFrame([("twice",), ("twice",), ("once",), (None,), (None,)], "BeneID string")
    members = odd_ids.union(spark.range(50_000).selectExpr("concat('single', id)"))
    claims = spark.createDataFrame([("twice", 1), ("twice", 2), ("once", 3), ("missing", 4), (None, 5)],
                                   "BeneID string, claim int")
    joined = claims.join(volume.repeated_member_rows(members), "BeneID", "left")
    assert sorted(r.claim for r in joined.collect()) == [1, 1, 2, 2, 3, 4, 5]
    assert sorted(r.claim for r in claims.join(members, "BeneID", "left").collect()) == [1, 1, 2, 2, 3, 4, 5]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        plan = claims.join(volume.repeated_member_rows(members), "BeneID", "left")
        assert "hashpartitioning" not in plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_claims_are_sorted_once_in_their_own_partition(spark, odd):
    from claimwise.operators.versions import claim_rows, latest_versions
    from claimwise.sources.tables import read_table
    plan = latest_versions(claim_rows([(read_table(spark, odd, "inpatient_claims"), "IP")]))
    above, *below = plan._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert above.count("Sort [") == 1 and len(below) == 1 and "Sort" not in below[0]
