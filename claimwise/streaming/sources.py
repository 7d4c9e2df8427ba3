"""Streaming readers for the claim and score tables, and per-job state folders.

A table stored as the file ``<data_dir>/<name>.parquet`` is streamed from its
folder with a file-name filter, so new files dropped next to it with the same name
pattern are picked up. One stored as a folder of that name is streamed from the
folder, with the parts that are added to it. The schema is declared up front (streams never infer it).
Every job keeps its progress under the shared checkpoint folder, in a folder
named after the job and its source, so a rerun resumes where it stopped.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

from claimwise.session import checkpoint_root
from claimwise.sources.tables import apply_declared_types, table_path


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table with its declared column types."""
    path = table_path(data_dir, name)
    stored = spark.read.parquet(path)
    is_file = [posixpath.basename(f) for f in stored.inputFiles()] == [posixpath.basename(path)]
    reader = spark.readStream.schema(stored.schema)
    if is_file:
        path = data_dir.rstrip("/") + "/"
        reader = reader.option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return apply_declared_types(reader.parquet(path), name)


def job_state_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder holding one streaming job's checkpoints and output tables."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return posixpath.join(checkpoint_root(spark), "claimwise-streams", f"{job}-{tag}")


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query, surfacing its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
