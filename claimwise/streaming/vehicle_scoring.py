"""Fraud scores for vehicle claims as they arrive, from a saved model."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from claimwise.models.saved_vehicle_model import VehicleModel
from claimwise.sources.tables import read_table
from claimwise.streaming.sources import job_state_root, run_to_completion, table_stream


def streaming_vehicle_scoring(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score all claims that have arrived since the last run; returns all scores so far.

    The first run fits the model on the claims there are and saves it. From then on the saved
    model scores each claim by itself, whatever arrives with it. A checkpoint keeps what has
    been read, and the sink records each batch that it completes, so a restart neither loses
    nor repeats a claim.
    """
    root = job_state_root(spark, "streaming_vehicle_scoring", data_dir)
    saved = posixpath.join(root, "model")
    if VehicleModel.load(spark, saved) is None:
        VehicleModel.fit(read_table(spark, data_dir, "vehicle_claims")).save(spark, saved)
    scored = VehicleModel.load(spark, saved).score(
        table_stream(spark, data_dir, "vehicle_claims", max_files_per_trigger))
    path = posixpath.join(root, "scores")
    run_to_completion(scored.writeStream.format("parquet").option("path", path)
                      .option("checkpointLocation", posixpath.join(root, "_checkpoint"))
                      .trigger(availableNow=True).start())
    return spark.read.schema(scored.schema).parquet(path)
