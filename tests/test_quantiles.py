import math
import random

import numpy as np
from pyspark.sql import functions as F

from riskframe.functions.quantiles import exact_quantiles, order_statistics


def _frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x DOUBLE")


def test_exact_quantiles_small(spark):
    df = _frame(spark, [1.0, 2.0, 3.0, 10.0, None])
    q = exact_quantiles(df, {"x": F.col("x")}, [0.25, 0.5, 0.75], {"x": 4})
    assert q == {"x": [1.75, 2.5, 4.75]}


def test_large_columns_use_bracket_narrowing(spark, monkeypatch):
    import riskframe.functions.quantiles as Q
    monkeypatch.setattr(Q.order_statistics, "__defaults__", (10, 50))
    values = [float(i % 37) * 1.5 for i in range(2000)]
    df = _frame(spark, values)
    q = exact_quantiles(df, {"x": F.col("x")}, [0.25, 0.5, 0.75], {"x": 2000})
    assert all(math.isclose(a, b) for a, b in zip(q["x"], np.quantile(values, [0.25, 0.5, 0.75])))


def test_bracket_narrowing_matches_sorting(spark):
    rnd = random.Random(11)
    # heavy ties, a long tail and negative values
    values = [float(rnd.randint(0, 50)) for _ in range(6000)] + [rnd.gauss(0, 1e6) for _ in range(6000)]
    df = _frame(spark, values).repartition(7)
    ranks = [0, 1, 2999, 3000, 6000, 11998, 11999]
    got = order_statistics(df, {"x": F.col("x")}, {"x": ranks}, {"x": len(values)}, limit=200, accuracy=50)
    ordered = sorted(values)
    assert {r: got[("x", r)] for r in ranks} == {r: ordered[r] for r in ranks}
    q = exact_quantiles(df, {"x": F.col("x")}, [0.1, 0.5, 0.9], {"x": len(values)})
    assert all(math.isclose(a, b) for a, b in zip(q["x"], np.quantile(values, [0.1, 0.5, 0.9])))


def test_one_value_repeated(spark):
    df = _frame(spark, [5.0] * 3000 + [7.0])
    got = order_statistics(df, {"x": F.col("x")}, {"x": [0, 1500, 3000]}, {"x": 3001}, limit=10, accuracy=20)
    assert got == {("x", 0): 5.0, ("x", 1500): 5.0, ("x", 3000): 7.0}


def test_ties_that_end_at_a_wanted_rank(spark):
    values = [0.0] * 15_000 + [float(i) for i in range(1, 5001)]
    got = order_statistics(_frame(spark, values), {"x": F.col("x")}, {"x": [14_999, 15_000]}, {"x": 20_000},
                           limit=10, accuracy=100)
    assert got == {("x", 14_999): 0.0, ("x", 15_000): 1.0}


def test_several_columns_through_the_large_path(spark, monkeypatch):
    import riskframe.functions.quantiles as Q
    monkeypatch.setattr(Q.order_statistics, "__defaults__", (5, 50))
    rnd = random.Random(3)
    rows = [(rnd.random(), None if i % 3 == 0 else float(i % 11), None) for i in range(900)]
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE, c DOUBLE")
    values = {c: F.col(c) for c in "abc"}
    counts = {c: df.where(F.col(c).isNotNull()).count() for c in "abc"}
    q = exact_quantiles(df, values, [0.0, 0.3, 1.0], counts)
    a = [r[0] for r in rows]
    b = [r[1] for r in rows if r[1] is not None]
    assert all(math.isclose(x, y) for x, y in zip(q["a"], np.quantile(a, [0.0, 0.3, 1.0])))
    assert all(math.isclose(x, y) for x, y in zip(q["b"], np.quantile(b, [0.0, 0.3, 1.0])))
    assert q["c"] == [None, None, None]


def test_one_sketch_serves_all_ranks_of_a_column(spark, monkeypatch):
    sketches = []
    sketch = F.percentile_approx
    monkeypatch.setattr(F, "percentile_approx", lambda *a: sketches.append(a) or sketch(*a))
    df = spark.range(5000).select(F.col("id").cast("double").alias("x"))
    ranks = list(range(0, 5000, 500))
    got = order_statistics(df, {"x": F.col("x")}, {"x": ranks}, {"x": 5000}, limit=600, accuracy=1000)
    assert got == {("x", r): float(r) for r in ranks} and len(sketches) == 1


def test_proposals_come_near_their_ranks_from_few_values(spark):
    import riskframe.functions.quantiles as Q
    values = random.Random(5).sample(range(20_000), 20_000)
    df = _frame(spark, [float(v) for v in values]).repartition(5)
    gaps = [Q._Gap("x", [10_000], 0, 20_000), Q._Gap("x", [15_000], 10_000, 9_999, 10_000.0)]
    [[middle], [of_half]] = Q._proposals(df, {"x": F.col("x")}, gaps, [[0.5], [0.5]], accuracy=1000, kept=200)
    assert abs(middle - 10_000) < 400 and abs(of_half - 15_000) < 400
