"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b of one orderable type):
    the root is the smallest node that can be reached. A node linked to nothing but
    itself, and nulls, don't appear. Repeated and reversed links are welcome.

    Alternates two steps until nothing changes: hang each node's larger neighbours
    below the smallest of its neighbourhood, then its smaller ones. Paths halve, so
    steps grow with the logarithm of the longest path. Minima are combined before the
    shuffle and stored before they are joined back, so a node with very many links
    is a skewed join that adaptive execution splits, and never one group in memory.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct())
    state = _fingerprint(edges)
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select("low", "high"))
        lowest = stored(both.groupBy("node").agg(F.min("other").alias("root"))
                        .select("node", F.least("node", "root").alias("root")))
        hung = stored(both.where("other > node").join(lowest, "node")
                      .select(F.col("other").alias("high"), F.col("root").alias("low")).distinct())
        lowest = stored(hung.groupBy("high").agg(F.min("low").alias("root")))
        edges = stored(hung.join(lowest, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
                       .union(lowest).distinct())
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                edges.select("low", "low").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
