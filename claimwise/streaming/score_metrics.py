"""Per-model confusion counts maintained as score rows stream in.

Scores stream in and join the static claim table for their label (inner join;
scores without a claim and NULL or NaN scores are left out). A streaming
aggregate keeps tn, fp, fn, tp per model at threshold 0.5; the checkpoint
makes each score row count once across stops and restarts.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.sources.tables import read_table
from claimwise.streaming.sources import job_state_root, run_to_completion, table_stream

THRESHOLD = 0.5


def streaming_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_state_root(spark, "streaming_score_metrics", data_dir)
    claims = read_table(spark, data_dir, "vehicle_claims").select(
        "PolicyNumber", F.col("FraudFound_P").cast("int").alias("label"))
    scores = table_stream(spark, data_dir, "vehicle_scores").filter(
        F.col("score").isNotNull() & ~F.isnan("score"))
    joined = scores.join(claims, on="PolicyNumber", how="inner")
    pred = F.col("score") >= F.lit(THRESHOLD)
    pos, neg = F.col("label") == 1, F.col("label") == 0
    counts = joined.groupBy("model").agg(
        F.sum(F.when(neg & ~pred, 1).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when(neg & pred, 1).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(pos & ~pred, 1).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(pos & pred, 1).otherwise(0)).cast("long").alias("tp"))
    path = posixpath.join(root, "counts")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    query = (counts.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", posixpath.join(root, "_checkpoint"))
             .trigger(availableNow=True).start())
    run_to_completion(query)
    return spark.read.parquet(path)
