"""The current-claims table, maintained by upserting streamed claim files.

Each micro-batch is reduced to its latest version per ClaimID and merged into
the previous table version (newer ReceivedTs wins, version counts add). Every
merge writes a new table version folder named after the batch id, then
records the batch in a commit table. A replayed batch (after a stop between
the write and the checkpoint commit) merges into the same previous version
and overwrites the same folder, so the final table neither loses nor
double-counts rows, whatever the order or batching of the input files.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators.versions import claim_rows, latest_versions, merge_versions
from claimwise.streaming.sources import job_state_root, run_to_completion, table_stream


class VersionedTable:
    """A table stored as one folder per committed batch, plus a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.commits = posixpath.join(root, "_commits")

    def version_path(self, batch_id: int) -> str:
        return posixpath.join(self.root, f"v={batch_id}")

    def last_committed(self, before: int | None = None) -> int | None:
        try:
            log = self.spark.read.parquet(self.commits)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        if before is not None:
            log = log.filter(F.col("batch_id") < before)
        row = log.agg(F.max("batch_id").alias("b")).first()
        return None if row is None or row.b is None else int(row.b)

    def read(self, before: int | None = None) -> DataFrame | None:
        last = self.last_committed(before)
        return None if last is None else self.spark.read.parquet(self.version_path(last))

    def commit(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.version_path(batch_id))
        self.spark.createDataFrame([(int(batch_id),)], "batch_id long").write.mode(
            "append").parquet(self.commits)


def claim_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all available claim files into the current-claims table; return it."""
    root = job_state_root(spark, "claim_current_versions", data_dir)
    table = VersionedTable(spark, posixpath.join(root, "table"))
    rows = claim_rows([(table_stream(spark, data_dir, "inpatient_claims"), "IP"),
                       (table_stream(spark, data_dir, "outpatient_claims"), "OP")])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        incoming = latest_versions(batch)
        previous = table.read(before=batch_id)
        merged = incoming if previous is None else merge_versions(previous, incoming)
        table.commit(merged, batch_id)

    query = (rows.writeStream.foreachBatch(upsert)
             .option("checkpointLocation", posixpath.join(root, "_checkpoint"))
             .trigger(availableNow=True).start())
    run_to_completion(query)
    current = table.read()
    if current is None:
        return spark.createDataFrame([], latest_versions(rows).schema)
    return current
