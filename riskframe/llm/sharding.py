"""Shards along a Hilbert curve over document metadata.

Each metadata column is quantised by its own quantiles, and documents are sorted by
the index of their cell on a Hilbert curve. Neighbours on the curve are neighbours in
every dimension, so a run of it covers a small range of each column, and a reader that
filters on any of them skips most files by their minima and maxima.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.storage import positioned, running_starts, stored, unused_name

CELL_BITS = 4


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Curve index of cells (a row each, a column per dimension, values under 2 ** bits)."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns of the sub-cubes, largest first
        low = (1 << level) - 1
        for d in range(dims):
            high = (x[d] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(high, low, swap)
            x[d] ^= swap
    for d in range(1, dims):  # Gray code
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            index = index << 1 | x[d] >> level & 1
    return index


def _text_cuts(docs: DataFrame, name: str, cells: int) -> list[str]:
    """The values that end each of so many equal parts of a text column's rows in the
    order of the whole values. Rows are grouped by value and the values are ranked over
    many tasks; the cuts alone reach the driver."""
    counts = docs.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = stored(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    total = ranged.agg(F.sum("n")).first()[0]
    if not total:
        return []
    starts = running_starts(ranged.groupBy("part").agg(F.sum("n").alias("rows")), "part", "rows", "start")
    placed = (ranged.join(F.broadcast(starts), "part")
              .withColumn("end", F.col("start") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))))
    last_part = F.least(F.floor(F.col("end") * cells / total), F.lit(cells - 1))
    return [r["value"] for r in placed.where(last_part * total > (F.col("end") - F.col("n")) * cells).select("value").collect()]


def curve_index(docs: DataFrame, dimensions: list[str], bits: int = CELL_BITS) -> Column:
    """Hilbert index of each row's cell. The cuts of every dimension are quantiles over
    all rows, of whole values for text; nulls lie in the lowest cell."""
    texts = {d for d in dimensions if isinstance(docs.schema[d].dataType, T.StringType)}
    parts = [i / 2 ** bits for i in range(1, 2 ** bits)]
    numbers = docs.agg(F.lit(None), *[F.percentile_approx(F.col(d).cast("double"), parts).alias(d)
                                      for d in dimensions if d not in texts]).first()

    def cell(name: str) -> Column:
        value = F.col(name) if name in texts else F.col(name).cast("double")
        distinct = sorted(set((_text_cuts(docs, name, 2 ** bits) if name in texts else numbers[name]) or []),
                          key=lambda cut: cut.encode() if name in texts else cut)
        if not distinct:
            return F.lit(0)
        above = F.size(F.filter(F.lit(distinct), lambda cut: cut < value))
        # A column of few values is spread over all cells, so that the curve's large turns tell them apart.
        return F.floor(above * (2 ** bits / (len(distinct) + 1))).cast("int")

    @F.pandas_udf("long")
    def index(cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack(cells), bits) if len(cells) else [], dtype="int64")
    return index(F.array(*[cell(d) for d in dimensions]))


def shard_along_curve(docs: DataFrame, dimensions: list[str], shards: int, order: list[str],
                      bits: int = CELL_BITS) -> DataFrame:
    """``docs`` with ``shard`` and ``slot`` (its place in the shard, from 0). Shards are runs
    of the curve whose row counts differ by one at most.

    ``order`` names columns that tell rows of one cell apart; a cell that holds much of
    the table is split over tasks and shards by them. Rows equal there are
    interchangeable. With fewer rows than shards some shards stay empty.
    """
    curve, place = unused_name(docs, "_curve"), unused_name(docs, "_place")
    placed = positioned(docs.withColumn(curve, curve_index(docs, dimensions, bits)), [F.col(c) for c in (curve, *order)], place)
    rows = max(placed.count(), 1)
    return (placed.withColumn("shard", F.expr(f"{place} * {shards} div {rows}").cast("int"))
            .withColumn("slot", F.expr(f"{place} - (shard * bigint({rows}) + {shards - 1}) div {shards}"))
            .drop(curve, place))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``shard_along_curve`` as one folder per shard, rows by slot,
    so that files and row groups keep narrow ranges of every dimension."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
