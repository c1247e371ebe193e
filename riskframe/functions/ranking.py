"""Exact global positions without a single-partition sort.

A window with ``orderBy`` and no ``partitionBy`` sorts the whole table in one
task. These helpers split the order into contiguous buckets, number rows
inside each bucket with a partitioned window, and add the bucket's offset
(the row count of all earlier buckets), joined from a table of one row per bucket.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import partitions_for, stored

# Rows per bucket aimed for; one bucket is sorted by one task.
TARGET_BUCKET_ROWS = 2_000_000


def _with_offset(df: DataFrame, bucket: str, amount: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``amount`` over all earlier buckets, joined from a table of
    one row per bucket."""
    earlier = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(bucket).agg(amount.alias("_amount"))
               .select(bucket, F.coalesce(F.sum("_amount").over(earlier), F.lit(0)).alias(name)))
    return df.join(F.broadcast(offsets), bucket)


def range_buckets(df: DataFrame, order_col: str, name: str = "_bucket",
                  target_rows: int = TARGET_BUCKET_ROWS) -> DataFrame:
    """Add a bucket number that is non-decreasing in ``order_col`` (numeric,
    non-null). Boundaries come from approximate quantiles; exactness of later
    positions does not depend on them, only bucket sizes do."""
    n = df.count()
    n_buckets = max(1, math.ceil(n / target_rows))
    if n_buckets == 1:
        return df.withColumn(name, F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, max(10_000, 10 * n_buckets))).first()[0]
    splits = [-math.inf] + sorted(set(float(c) for c in cuts)) + [math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_order_value", outputCol="_bucket_d")
    return (bucketizer.transform(df.withColumn("_order_value", F.col(order_col).cast("double")))
            .withColumn(name, F.col("_bucket_d").cast("int"))
            .drop("_order_value", "_bucket_d"))


def global_row_number(df: DataFrame, order_cols: list[str], name: str = "row_number",
                      target_rows: int = TARGET_BUCKET_ROWS) -> DataFrame:
    """0-based position of each row in the order of ``order_cols`` (the first
    one numeric and non-null; the others break ties)."""
    bucketed = range_buckets(df, order_cols[0], "_bucket", target_rows)
    w = Window.partitionBy("_bucket").orderBy(*[F.col(c) for c in order_cols])
    return (_with_offset(bucketed, "_bucket", F.count(F.lit(1)), "_before")
            .select(*df.columns, (F.row_number().over(w) - 1 + F.col("_before")).alias(name)))


def cumulative_sum(df: DataFrame, order_col: str, value_col: str, name: str,
                   target_rows: int = TARGET_BUCKET_ROWS) -> DataFrame:
    """Sum of ``value_col`` over all rows strictly before each row in the order
    of ``order_col`` (unique, numeric), computed bucket by bucket."""
    bucketed = range_buckets(df, order_col, "_bucket", target_rows)
    w = (Window.partitionBy("_bucket").orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, -1))
    return (_with_offset(bucketed, "_bucket", F.sum(value_col), "_before")
            .select(*df.columns, (F.coalesce(F.sum(value_col).over(w), F.lit(0)) + F.col("_before")).alias(name)))


# Hex digits of the MD5 key used to bucket rows for hash-ordered ranks.
HASH_BUCKET_DIGITS = 4


def hash_ranks(df: DataFrame, class_col: str, key: Column, id_col: str,
               name: str = "class_rank", tie_cols: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """0-based rank of each row within its class, ordered by (key, id, ties),
    where ``key`` is a lowercase hex digest. Rows are bucketed by the digest's leading
    hex digits, so each window task sorts one bucket of one class.

    Returns the ranked rows and the per-class row counts.
    """
    prefix = F.conv(F.substring(key, 1, HASH_BUCKET_DIGITS), 16, 10).cast("int")
    keyed = df.withColumn("_key", key).withColumn("_hb", prefix)
    bucket_counts = keyed.groupBy(class_col, "_hb").agg(F.count(F.lit(1)).alias("_n"))
    offset_w = (Window.partitionBy(class_col).orderBy("_hb")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = bucket_counts.select(class_col, "_hb",
                                   F.coalesce(F.sum("_n").over(offset_w), F.lit(0)).alias("_offset"))
    # At most 16^digits rows per class; with a label of few classes the table
    # is small and is broadcast (adaptive execution decides from its real size).
    w = Window.partitionBy(class_col, "_hb").orderBy("_key", id_col, *(tie_cols or []))
    ranked = (keyed.join(offsets, [class_col, "_hb"], "left")
              .withColumn(name, F.row_number().over(w) - 1 + F.col("_offset"))
              .drop("_key", "_hb", "_offset"))
    class_counts = bucket_counts.groupBy(class_col).agg(F.sum("_n").alias("rows"))
    return ranked, class_counts


def sorted_positions(df: DataFrame, order: list[Column], name: str = "_pos",
                     target_rows: int = TARGET_BUCKET_ROWS) -> DataFrame:
    """0-based position of each row in any sort order (strings and descending
    keys included): range-partition on the order (Spark samples the
    boundaries), sort within each partition, and add the row counts of the
    earlier partitions. The ranged rows are stored once so that every later use sees
    the same boundaries."""
    n = df.count()
    parts = partitions_for(df.sparkSession, n, target_rows)
    ranged = stored(df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                    .withColumn("_pid", F.spark_partition_id())
                    .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    return (_with_offset(ranged, "_pid", F.count(F.lit(1)), "_before")
            .select(*df.columns, (F.col("_before") + F.col("_local")).alias(name)))
