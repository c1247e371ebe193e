import hashlib
import math

import pytest
from pyspark.sql import functions as F

# (label, score) pairs with a tie across classes at 0.4
PAIRS = [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8), (0, 0.6), (1, 0.35)]


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return won / (len(pos) * len(neg))


def test_cumulative_sum_across_buckets(spark):
    from riskframe.functions.ranking import cumulative_sum
    df = spark.range(0, 3000).select((F.col("id") * 31 % 3001).cast("double").alias("k"),
                                     (F.col("id") % 5).alias("v"))
    got = sorted((r["k"], r["v"], r["before"]) for r in cumulative_sum(df, "k", "v", "before", 400).collect())
    running = 0
    for k, v, before in got:
        assert before == running
        running += v
