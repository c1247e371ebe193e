"""Intermediate results, bounded samples and running totals shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder, so a
    lost executor costs a read and not a new computation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def join_side(df: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """``df`` stored, as one side of a join: broadcast if it has at most so many rows by
    count, else left to a shuffle. For narrow rows of numbers and short strings."""
    kept = stored(df)
    return F.broadcast(kept) if kept.count() <= broadcast_rows else kept


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def bounded_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, those with the smallest hashes of ``key``: the
    same rows on every run and for every partitioning. Rows that share a key share
    its hash, so callers that collect the sample also put ``limit(rows)`` on it.
    Only the key's columns are read to find the cut, and only hashes in the share of all
    hashes that holds it are sorted, so the sort is as small as the sample at any size."""
    digest = F.xxhash64(key)
    share = min(1.0, (1.1 * rows + 1000) / max(df.count(), 1))
    near = F.lit(min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63)))
    cut = df.select(digest.alias("h")).where(F.col("h") <= near).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.where(digest <= F.lit(cut)) if cut is not None else df.limit(0)


def running_starts(totals: DataFrame, part: str, total: str, start: str) -> DataFrame:
    """For one row per partition with its ``total``: the sum over all earlier
    partitions as ``start``. The table has as many rows as a job has partitions."""
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, F.coalesce(F.sum(total).over(before), F.lit(0)).cast("long").alias(start))


def positioned(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with each row's 0-based position in ``order`` as column ``name``.

    Rows are dealt to ranges of the order and sorted there; a row's position is its
    place in its range plus the rows of all earlier ranges. No task sees more than
    its range, and ranges split where the whole order differs, so a value shared by
    many rows does not land in one task if later parts of the order tell them apart.
    """
    part, place, start = (f"_{name}_{c}" for c in ("part", "row", "start"))
    ranged = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn(part, F.spark_partition_id())
                    .withColumn(place, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    counts = ranged.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    return (ranged.join(F.broadcast(running_starts(counts, part, "_n", start)), part)
            .withColumn(name, F.col(start) + F.col(place)).drop(part, place, start))
