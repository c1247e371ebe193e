"""Scorecards: merged bins against trying every merging, points against their laws."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from riskframe.operators import scorecard
from riskframe.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from riskframe.plans import scorecards
from riskframe.plans.training import DEFAULT_LR


def test_merged_bins_are_the_best_of_all_monotone_ones():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 7)
        counts = [(rng.randint(0, 9), rng.randint(0, 9)) for _ in range(n)]
        low, high = (sum(c[k] for c in counts) + 3 for k in (0, 1))
        best = -1.0
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
            ends = [0, *cuts, n]
            shares = [(max(sum(c[0] for c in counts[a:b]), 0.5) / low, max(sum(c[1] for c in counts[a:b]), 0.5) / high)
                      for a, b in zip(ends, ends[1:])]
            woe = [math.log(g / b) for g, b in shares]
            steps = [b - a for a, b in zip(woe, woe[1:])]
            if all(s > 1e-12 for s in steps) or all(s < -1e-12 for s in steps):
                best = max(best, sum((g - b) * w for (g, b), w in zip(shares, woe)))
        runs = scorecard.monotone_runs(counts, low, high)
        assert [a for a, _ in runs] == [0, *(b for _, b in runs[:-1])] and runs[-1][1] == n
        merged = [[sum(c[k] for c in counts[a:b]) for k in (0, 1)] for a, b in runs]
        assert sum(scorecard._evidence(*m, low, high)[1] for m in merged) == pytest.approx(best)
    assert scorecard.monotone_runs([], 1, 1) == []


def test_points_add_up_and_survive_storage(spark, scratch):
    rows = spark.range(3000).select(
        (F.col("id") % 60 + 18).alias("age"), F.when(F.col("id") % 11 > 0, F.lit(500.0) * (F.col("id") % 7)).alias("income"),
        F.when(F.col("id") % 5 > 0, F.when(F.col("id") % 2 == 0, "f").otherwise("M ")).alias("gender"),
        (F.hash("id") % 50 + F.col("id") % 60 > 45).cast("long").alias("y"))
    rows = rows.select("*", *[F.lit(None).cast("double").alias(c) for c in NUMERIC_FEATURES if c not in rows.columns],
                       *[F.lit(None).cast("string").alias(c) for c in CATEGORICAL_FEATURES if c not in rows.columns])
    card = scorecard.fit_scorecard(rows, "y", DEFAULT_LR)
    card.save(spark, f"{scratch}/card")
    again = scorecard.Scorecard.load(spark, f"{scratch}/card")
    person = rows.limit(1).withColumn("age", F.lit(70)).withColumn("income", F.lit(None).cast("double")).withColumn("gender", F.lit("never seen"))
    points = {(b.column_name, b.bin): b.points for b in card.bins}
    age = next(b.points for b in card.bins if b.column_name == "age" and (b.lower or 0) < 70 <= (b.upper or 1e9))
    rest = sum(points.get((c, "null"), 0.0) for c in scorecard.INPUTS if c not in ("age", "gender"))
    for one in (card, again):
        assert one.score(person).first().log_odds == pytest.approx(card.intercept + age + rest)
    both = card.score(rows).agg(F.sum("probability"), F.sum("prediction")).first()
    assert again.score(rows).agg(F.sum("probability"), F.sum("prediction")).first() == pytest.approx(both)
    # A logistic fit meets the mean of its labels but for the penalty on the intercept.
    assert both[0] == pytest.approx(rows.agg(F.sum("y")).first()[0], rel=0.01)
    with pytest.raises(ValueError, match="both labels"):
        scorecard.fit_bins(rows.where("y = 1"), "y")


def test_scorecard_job_stores_and_logs_a_useful_model(spark, data_root, scratch):
    card = scorecards.train_scorecard(spark, f"{data_root}/sf0.001", scratch).toPandas()
    bins = card[card["column_name"] != scorecard.INTERCEPT]
    assert len(card) - len(bins) == 1 and bins.groupby("column_name")[["row_count", "high_risk"]].sum().drop_duplicates().shape[0] == 1
    for name, own in bins[bins["bin"].str.isdigit() & bins["column_name"].isin(NUMERIC_FEATURES)].groupby("column_name"):
        own = own.sort_values("bin")
        assert own["woe"].is_monotonic_increasing or own["woe"].is_monotonic_decreasing, name
        assert own["upper"][:-1].tolist() == own["lower"][1:].tolist() and own["lower"].isna().sum() == own["upper"].isna().sum() == 1
    run = spark.read.parquet(f"{scratch}/run_log").first()
    assert run.run_name == scorecards.RUN_NAME and 0.5 < run.roc_auc <= 1 and run.accuracy is not None
    assert scorecard.Scorecard.load(spark, f"{scratch}/runs/{run.run_id}/scorecard").bins
