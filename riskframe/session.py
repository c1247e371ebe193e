"""Spark session settings and the shared work folder used by jobs.

Jobs that store artifacts (a fitted preprocessor, a model, a CSV export, a
stream checkpoint) write below the cluster's shared checkpoint folder, which the
session names in ``spark.checkpoint.dir``. Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for a job session: adaptive execution re-plans joins and partition
# counts at run time and splits skewed join partitions (one customer may hold
# a large share of all transactions).
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "riskframe", master: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job artifacts."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that store artifacts need a "
            "shared folder; set it on the cluster or pass explicit locations")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/riskframe/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared checkpoint folder, for a job that
    reads it several times, each time only the columns that it needs. A lost executor costs
    a read, not a new computation."""
    path = work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions_for(spark: SparkSession, rows: int, rows_per_partition: int) -> int:
    """Partitions for an iterative job over ``rows`` rows: proportional to the
    data, so a task's rows stay bounded. Iterative algorithms (k-means, L-BFGS) run
    one job per iteration, and smaller tasks would only add scheduling cost."""
    return max(1, -(-rows // rows_per_partition))
