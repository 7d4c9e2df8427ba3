"""Per-provider claim volume maintained continuously as claims stream in.

Claims stream in and join the static label table (inner join: only labelled
providers). Two stateful queries keep the result:

* counts, sums and maxima per provider - a streaming aggregate whose partial
  aggregation runs before the state store shuffle. A claim counts once for each row
  of its member, as in the batch roll-up, and once if it has none. Only members with
  several rows change anything, so the claims are joined with those alone;
* exact distinct patients and physicians - rows become (Provider, kind, value)
  triples, de-duplicated by a streaming ``dropDuplicates`` whose state is
  spread over all three key parts (a large provider is not one task), then
  counted per (Provider, kind).

Each query rewrites its complete result per micro-batch from its checkpointed
state. The distinct counts run first; every update of the sums then joins them and
rewrites the per-provider table, so the table is whole after each update and
exact once both queries have caught up.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.columns import equals_flag
from claimwise.session import materialize
from claimwise.sources.files import parquet_sink
from claimwise.sources.tables import read_table
from claimwise.streaming.sources import job_state_root, run_to_completion, table_stream

COLUMNS = ["Provider", "total_claims", "ip_claims", "op_claims", "total_reimbursed",
           "avg_claim_reimbursed", "max_claim_reimbursed", "total_deductible",
           "unique_benes", "unique_attending", "unique_operating"]


def _claims(stream: DataFrame, claim_type: str) -> DataFrame:
    return stream.select("Provider", "BeneID", "AttendingPhysician", "OperatingPhysician",
                         "InscClaimAmtReimbursed", "DeductibleAmtPaid",
                         F.lit(claim_type).alias("ClaimType"))


def repeated_member_rows(members: DataFrame) -> DataFrame:
    """The BeneID of every member row whose member has more than one.

    A left join of claims with these rows gives as many rows as one with all members. They are
    stored first because the plan of a stream is fixed before it runs: so the planner knows
    their size, and shuffles the claims only if they are many.
    """
    repeated = members.groupBy("BeneID").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    return materialize(repeated.select("BeneID", F.explode(F.sequence(F.lit(1), "rows"))).select("BeneID"))


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parquet_sink(batch, path)
    return write


def streaming_provider_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both stateful queries over all available claim files; return the table."""
    root = job_state_root(spark, "streaming_provider_volume", data_dir)
    members = read_table(spark, data_dir, "beneficiaries").select("BeneID")
    labels = read_table(spark, data_dir, "provider_labels").select("Provider")
    claims = _claims(table_stream(spark, data_dir, "inpatient_claims"), "IP").unionByName(
        _claims(table_stream(spark, data_dir, "outpatient_claims"), "OP"))
    claims = claims.filter(F.col("Provider").isNotNull())
    joined = (claims.join(repeated_member_rows(members), on="BeneID", how="left")
              .join(labels, on="Provider", how="inner"))

    sums = joined.groupBy("Provider").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum(equals_flag("ClaimType", "IP")).cast("long").alias("ip_claims"),
        F.sum(equals_flag("ClaimType", "OP")).cast("long").alias("op_claims"),
        F.sum("InscClaimAmtReimbursed").alias("total_reimbursed"),
        F.count("InscClaimAmtReimbursed").alias("n_reimbursed"),
        F.max("InscClaimAmtReimbursed").alias("max_claim_reimbursed"),
        F.sum("DeductibleAmtPaid").alias("sum_deductible"))
    # A member's further rows add no new patient or physician, so members aren't joined here.
    triples = claims.join(labels, on="Provider", how="inner").select("Provider", F.explode(F.array(
        F.struct(F.lit("bene").alias("kind"), F.col("BeneID").alias("value")),
        F.struct(F.lit("attending").alias("kind"), F.col("AttendingPhysician").alias("value")),
        F.struct(F.lit("operating").alias("kind"), F.col("OperatingPhysician").alias("value")),
    )).alias("t")).select("Provider", "t.kind", "t.value").filter(F.col("value").isNotNull())
    distinct = triples.dropDuplicates(["Provider", "kind", "value"]).groupBy(
        "Provider", "kind").agg(F.count(F.lit(1)).alias("n"))

    table_path = posixpath.join(root, "provider_volume")
    distinct_path = posixpath.join(root, "distinct")

    def write_table(batch: DataFrame, batch_id: int) -> None:
        parquet_sink(provider_table(batch, spark.read.parquet(distinct_path)), table_path)

    run_to_completion(distinct.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(distinct_path))
                      .option("checkpointLocation", posixpath.join(root, "_checkpoints", "distinct"))
                      .trigger(availableNow=True).start())
    run_to_completion(sums.writeStream.outputMode("complete").foreachBatch(write_table)
                      .option("checkpointLocation", posixpath.join(root, "_checkpoints", "sums"))
                      .trigger(availableNow=True).start())
    return spark.read.parquet(table_path)


def provider_table(totals: DataFrame, distinct: DataFrame) -> DataFrame:
    """One row per provider from its sums and its distinct counts by kind."""
    counts = distinct.groupBy("Provider").agg(
        *[F.coalesce(F.max(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(name)
          for k, name in [("bene", "unique_benes"), ("attending", "unique_attending"),
                          ("operating", "unique_operating")]])
    return totals.join(counts, on="Provider", how="left").select(
        "Provider", "total_claims", "ip_claims", "op_claims", "total_reimbursed",
        F.try_divide(F.col("total_reimbursed"), F.col("n_reimbursed")).alias(
            "avg_claim_reimbursed"),
        "max_claim_reimbursed",
        F.coalesce(F.col("sum_deductible"), F.lit(0.0)).alias("total_deductible"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("unique_benes", "unique_attending", "unique_operating")])
