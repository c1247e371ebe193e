"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; columns and filters are pruned later
    by the optimizer, so callers select only what they need."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
