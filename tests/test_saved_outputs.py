"""Tables that jobs save beside their result."""

from __future__ import annotations

import numpy as np
import pytest
from claimwise.models.isolation_forest import tree_samples
from claimwise.plans import healthcare, scores, vehicle
from claimwise.session import output_path
from claimwise.sources.tables import read_table
from claimwise.streaming.sources import job_state_root
from claimwise.streaming.volume import streaming_provider_volume


@pytest.fixture(scope="module")
def saved(spark, sf0001):
    return lambda name: spark.read.parquet(output_path(spark, sf0001, name))


def test_row_counts_of_provider_features(spark, sf0001, saved):
    table = healthcare.provider_features(spark, sf0001)
    counts = {r.step: r.rows for r in saved("provider_features_row_counts").collect()}
    claims = sum(read_table(spark, sf0001, t).count() for t in ("inpatient_claims", "outpatient_claims"))
    assert counts["claim_union"] == claims <= counts["member_join"]
    assert counts["label_join"] == table.count()


def test_shape_and_null_counts_of_vehicle_claims(spark, sf0001, saved):
    vehicle.vehicle_claim_features(spark, sf0001)
    claims = read_table(spark, sf0001, "vehicle_claims").toPandas()
    missing = claims.isna().sum()
    assert {r.column_name: r.null_count for r in saved("vehicle_claims_null_counts").collect()} == \
        {c: n for c, n in missing.items() if n}
    assert len(claims) in saved("vehicle_claims_shape").first().asDict().values()


def test_valid_and_rejected_scores_are_all_scores(spark, sf0001, saved):
    rejected = scores.score_validation(spark, sf0001)
    valid, every = saved("vehicle_scores_valid"), read_table(spark, sf0001, "vehicle_scores")
    assert valid.columns == every.columns and valid.where("score IS NULL").count() == 0
    assert valid.count() + rejected.count() == every.count()


def test_streamed_volume_is_written_as_one_table(spark, sf0001):
    found = streaming_provider_volume(spark, sf0001)
    written = spark.read.parquet(job_state_root(spark, "streaming_provider_volume", sf0001) + "/provider_volume")
    assert written.exceptAll(found).count() == 0 and written.count() == found.count() > 0


def test_every_row_can_be_drawn_by_a_tree(spark):
    """Each tree takes the rows with the smallest hashes of the whole table, also when it is large."""
    rows = spark.range(200_000).withColumnRenamed("id", "key").selectExpr("key", "CAST(key AS DOUBLE) AS x")
    drawn = tree_samples(rows, "key", ["x"], 40, 256, 200_000, 7).toPandas()
    assert (drawn.groupby("tree").size() == 256).all() and not drawn.duplicated(["tree", "key"]).any()
    assert drawn.key.nunique() > 0.97 * len(drawn) and abs(drawn.key.mean() - 100_000) < 3_000
    first = rows.selectExpr("key", "xxhash64(7, 3, CAST(key AS STRING)) AS h").orderBy("h").limit(256)
    assert set(drawn.key[drawn.tree == 3]) == {r.key for r in first.collect()}
