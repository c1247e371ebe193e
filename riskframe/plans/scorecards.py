"""The scorecard job: an interpretable credit model that can be read as a table of points."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import features as feats
from riskframe.operators import scorecard, segments, splits, training
from riskframe.plans.training import DEFAULT_LR, LABEL
from riskframe.session import stored, work_dir
from riskframe.sources import run_store
from riskframe.sources.tables import read_table

RUN_NAME = "Scorecard"


def train_scorecard(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fit a scorecard on four fifths of the customers, test it on the others, log the run
    with its hold-out metrics below ``root`` and store the scorecard as
    ``<root>/runs/<run_id>/scorecard``, from where ``Scorecard.load`` takes it for scoring.
    Returns its table: the points of every bin, and the intercept."""
    root, started, run_id = root or work_dir(spark, "scorecard"), dt.datetime.now(), uuid.uuid4().hex[:16]
    tx = read_table(spark, data_dir, "transactions")
    sides, _ = splits.stratified_split(segments.segment_customers(tx).labels(), LABEL, "customer_id")
    rows = stored(feats.create_features(tx, labels=sides.select("customer_id", LABEL, "is_test")).where(F.col(LABEL).isNotNull()))
    card = scorecard.fit_scorecard(rows.where(~F.col("is_test")), LABEL, DEFAULT_LR)
    metrics = training.evaluate(card.score(rows.where("is_test")), LABEL)
    path = f"{root}/runs/{run_id}/scorecard"
    card.save(spark, path)
    run_store.append_runs(spark, f"{root}/run_log", run_store.run_record(
        spark, run_id, uuid.uuid4().hex[:12], RUN_NAME, DEFAULT_LR.params, metrics, started, dt.datetime.now()))
    return spark.read.parquet(path)
