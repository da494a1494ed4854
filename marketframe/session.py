"""Session helpers: a tuned local session and the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "marketframe") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, the UI off.

    On a cluster the session is normally created by the platform; call this only
    for local runs and tests.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without that setting gets a fresh folder of its
    own, which is then registered as the session's checkpoint dir.  A cluster
    session without the setting is an error, because a machine-local folder is
    not visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        # The configured folder itself (Spark adds a per-application folder under it for RDD checkpoints),
        # so job tables keep one location across applications and a rerun replaces them.
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running marketframe jobs")
    folder = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else folder


def output_path(spark: SparkSession, job: str, table: str) -> str:
    """A fresh location for one written table of one job run under the shared folder."""
    return f"{checkpoint_root(spark)}/marketframe/{job}/{uuid.uuid4().hex}/{table}"


def table_location(spark: SparkSession, job: str, table: str) -> str:
    """The stable location of a job's output table under the shared folder; each run replaces it."""
    return f"{checkpoint_root(spark)}/marketframe/tables/{job}/{table}"
