"""Session construction and the shared folders jobs write to.

Jobs that persist a table, cut lineage or keep streaming progress write below
one shared folder. On a cluster that folder is the one the cluster names in
``spark.checkpoint.dir`` (it must be on shared storage such as HDFS or an
object store). ``claimwise.output.dir`` may point outputs elsewhere.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "claimwise.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "claimwise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    UTC session time, AQE with skew-join splitting, Arrow transfer for the
    few pandas steps, and no web UI. On a cluster, pass ``master=None`` and let
    spark-submit decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Skip capturing a Python call site for every Column call while plans
        # are built; error messages still name the failing expression.
        "spark.sql.pyspark.dataFrameQueryContext.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder)
    and makes it the SparkContext checkpoint folder, so ``DataFrame.checkpoint``
    writes there. A session on a cluster that names none is an error: a
    machine-local folder would not survive the loss of an executor. A local-mode
    session (a single machine, as in tests) gets a fresh folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    sc = spark.sparkContext
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimwise-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No shared folder configured: set spark.checkpoint.dir to a folder on "
        "storage that every executor can reach.")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from that copy.

    For input that is read many times: a reliable checkpoint both cuts the lineage
    (a lost executor recomputes nothing upstream) and gives every later plan a
    plain scan to start from.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit
    return posixpath.join(checkpoint_root(spark), "claimwise-tables")


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder of an output table; each input folder has its own."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return posixpath.join(output_root(spark), tag, name)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder, unique to this call, below the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "claimwise-scratch",
                          f"{name}-{uuid.uuid4().hex[:12]}")


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_dir(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_local_parent(path: str) -> None:
    """Create the parent of a local path; remote stores need no folders."""
    if is_local_path(path):
        os.makedirs(os.path.dirname(local_dir(path)) or ".", exist_ok=True)
