"""Calibration of scores: probabilities that match how often scored rows are really positive."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scores are told apart to so many decimals, so a table of any size is fitted on at most
# a million and one points.
DECIMALS = 6


def fit_calibration(scored: DataFrame, label: str, probability: str = "probability") -> IsotonicRegressionModel:
    """The never-falling function of the score that is nearest to the labels by squares.
    Rows without label or score are left out."""
    points = (scored.where(F.col(label).isNotNull() & F.col(probability).isNotNull())
              .groupBy(F.round(probability, DECIMALS).alias("score"))
              .agg(F.avg(F.col(label).cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("rows")))
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="rows").fit(points)


def calibrated(scored: DataFrame, model: IsotonicRegressionModel, probability: str = "probability") -> DataFrame:
    """``scored`` with ``calibrated_probability``: a straight line between the fitted scores,
    and the value of the nearest one beyond them."""
    model = model.copy().setFeaturesCol("_score").setPredictionCol("calibrated_probability")
    return model.transform(scored.withColumn("_score", F.round(probability, DECIMALS))).drop("_score")
