import math

import numpy as np
from pyspark.sql import functions as F
from riskframe.functions.ranking import global_row_number


def test_sorted_positions_with_string_keys(spark):
    from riskframe.functions.ranking import sorted_positions
    words = [f"w{(i * 7919) % 1000:04d}" for i in range(3000)]
    df = spark.createDataFrame([(w, i % 3) for i, w in enumerate(words)], "w STRING, g INT")
    got = sorted_positions(df, [F.desc("g"), F.col("w")], "pos", target_rows=250).collect()
    want = sorted(((r["g"], r["w"]) for r in got), key=lambda t: (-t[0], t[1]))
    by_pos = sorted(got, key=lambda r: r["pos"])
    assert [r["pos"] for r in by_pos] == list(range(3000))
    assert [(r["g"], r["w"]) for r in by_pos] == want


def test_global_row_number_across_buckets(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"))
    numbered = global_row_number(df, ["k"], "rn", target_rows=600)
    got = sorted((r["k"], r["rn"]) for r in numbered.collect())
    assert [rn for _, rn in got] == list(range(5000))
