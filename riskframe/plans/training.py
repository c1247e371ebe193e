"""Training jobs: fit, tune, evaluate, store and register the classifiers.

All jobs start from the prepared set (features, proxy labels and the
preprocessed matrix of the transactions with a label), split 80/20 by class
with a seeded hash order and cut into three class-balanced folds. The
labelled matrix is stored in the shared checkpoint folder, which cuts
its long lineage (features, segmentation, preprocessing) before the split
and the many fits.

``train_credit_model`` is the whole training job; run it with

    python -m riskframe.plans.training --data-dir <folder of tables> --output <folder>
"""

from __future__ import annotations

import argparse
import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import features as feats
from riskframe.operators import registry, segments, splits, training
from riskframe.operators.preprocess import FEATURES_COL, Preprocessor, fit_preprocessor
from riskframe.session import build_session, partitions_for, stored, work_dir
from riskframe.sources import run_store
from riskframe.sources.tables import read_table

LABEL = "is_high_risk"
# Training rows per partition for the model fits (one job per solver iteration).
TRAIN_ROWS_PER_PARTITION = 100_000
ROW_KEYS = ["customer_id", "transaction_id"]
DEFAULT_LR = training.Spec(registry.LR_RUN, {"C": 1.0, "penalty": "l2"})
DEFAULT_RF = training.Spec(registry.RF_RUN, {"n_estimators": 100, "max_depth": None, "min_samples_leaf": 1})


@dataclass
class TrainingData:
    preprocessor: Preprocessor
    train: DataFrame      # training rows with ``fold``
    test: DataFrame       # hold-out rows
    n_features: int

    @property
    def names(self) -> list[str]:
        return self.preprocessor.feature_names

    def pipeline(self, model) -> PipelineModel:
        """Preprocessor, vectorizer and classifier as one stored model."""
        return PipelineModel(stages=[*self.preprocessor.model.stages,
                                     *training.vectorizer(self.n_features), model])


def customer_sides(labels: DataFrame, seed: int = 42) -> DataFrame:
    """``labels`` (one row per customer) with ``is_test`` and, for training customers, ``fold``."""
    split, quotas = splits.stratified_split(labels, LABEL, "customer_id", seed=seed)
    held_out = split.where(F.col("is_test")).withColumn("fold", F.lit(None).cast("int"))
    return splits.stratified_folds(split, quotas, LABEL).unionByName(held_out).drop("_class_rank")


def training_data(tx: DataFrame, seed: int = 42, by_customer: bool = False) -> TrainingData:
    """Features are stored once, for the preprocessor and the matrix; the labelled matrix
    is stored too (cutting the lineage), and the hash-ordered split and folds
    are then derived from the stored rows and kept for the fits. With
    ``by_customer`` all rows of a customer share a side and a fold."""
    featured = stored(feats.create_features(tx))
    with ThreadPoolExecutor(1) as pool:  # the preprocessor and the labels don't need each other
        fitting = pool.submit(fit_preprocessor, featured)
        labels = segments.segment_customers(tx, seed=seed).labels()
        pre = fitting.result()
    if by_customer:
        labels = customer_sides(labels, seed)
    n = len(pre.feature_names)
    labelled = feats.with_labels(featured, labels).where(F.col(LABEL).isNotNull())
    rows = training.with_vectors(pre.transform(labelled), n, LABEL)
    rows = stored(rows.withColumn("_tie", F.xxhash64(*[F.col(c) for c in featured.columns])))
    if by_customer:
        rows = rows.coalesce(partitions_for(tx.sparkSession, rows.count(), TRAIN_ROWS_PER_PARTITION))
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        return TrainingData(pre, rows.where(~F.col("is_test")), rows.where(F.col("is_test")), n)
    split, quotas = splits.stratified_split(rows, LABEL, "transaction_id", seed=seed,
                                            tie_cols=["transaction_date", "customer_id", "_tie"])
    parts = partitions_for(tx.sparkSession, sum(quotas.values()) * 5, TRAIN_ROWS_PER_PARTITION)
    split = split.coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)
    train = splits.stratified_folds(split, quotas, LABEL)
    return TrainingData(pre, train, split.where(F.col("is_test")), n)


def load_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    return training_data(read_table(spark, data_dir, "transactions"))


# ---------------------------------------------------------------- fits

def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the penalized logistic regression (C = 1, L2)."""
    data = load_training_data(spark, data_dir)
    model = training.fit(DEFAULT_LR, data.train, data.n_features)
    return spark.createDataFrame(training.coefficient_table(model, data.names),
                                 "feature_name STRING, coefficient DOUBLE")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out scores of a 100-tree random forest."""
    data = load_training_data(spark, data_dir)
    model = training.fit(DEFAULT_RF, data.train, data.n_features, spread=True)
    return (training.positive_probability(model, data.test)
            .select(*ROW_KEYS, LABEL, "probability", "prediction"))


def grid_search_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean three-fold AUC of each logistic regression setting."""
    data = load_training_data(spark, data_dir)
    specs = training.grid(registry.LR_RUN)
    scores = training.cross_validate(specs, data.train, data.n_features)
    best = training.best_index(scores)
    rows = [(float(s.params["C"]), s.params["penalty"], float(a), int(i == best))
            for i, (s, a) in enumerate(zip(specs, scores))]
    return spark.createDataFrame(rows, "C DOUBLE, penalty STRING, mean_auc DOUBLE, is_best INT")


def grid_search_rf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean three-fold AUC of each random forest setting."""
    data = load_training_data(spark, data_dir)
    specs = training.grid(registry.RF_RUN)
    scores = training.cross_validate(specs, data.train, data.n_features)
    best = training.best_index(scores)
    rows = [(s.params["n_estimators"], s.params["max_depth"], s.params["min_samples_leaf"], float(a),
             int(i == best)) for i, (s, a) in enumerate(zip(specs, scores))]
    return spark.createDataFrame(rows, "n_estimators INT, max_depth INT, min_samples_leaf INT, "
                                       "mean_auc DOUBLE, is_best INT")


# ---------------------------------------------------- evaluate and store

@dataclass
class TrainedRun:
    spec: training.Spec
    model: PipelineModel
    metrics: dict
    run_id: str


def train_and_log(spark: SparkSession, data: TrainingData, specs: list[training.Spec], root: str) -> list[TrainedRun]:
    """Fit every spec on all training rows, side by side, score the hold-out, save the
    fitted pipelines (preprocessor, vectorizer, classifier) and log the runs of the session."""
    session_id = uuid.uuid4().hex[:12]

    def one(spec: training.Spec) -> tuple[TrainedRun, DataFrame]:
        started = dt.datetime.now()
        model = training.fit(spec, data.train, data.n_features, spread=True)
        run = TrainedRun(spec, data.pipeline(model), training.evaluate(training.positive_probability(model, data.test)),
                         uuid.uuid4().hex[:16])
        run_store.save_pipeline(run.model, f"{root}/runs/{run.run_id}/model")
        return run, run_store.run_record(spark, run.run_id, session_id, spec.kind, spec.params, run.metrics,
                                         started, dt.datetime.now())

    with ThreadPoolExecutor(len(specs)) as pool:
        done = list(pool.map(one, specs))
    for _, record in done:
        run_store.append_runs(spark, f"{root}/run_log", record)
    return [run for run, _ in done]


METRIC_COLUMNS = ["accuracy", "precision", "recall", "f1_score", "roc_auc"]


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One logistic regression (C = 1, L2): hold-out metrics, logged and saved."""
    data = load_training_data(spark, data_dir)
    [run] = train_and_log(spark, data, [DEFAULT_LR], work_dir(spark, "train"))
    return spark.createDataFrame(
        [(run.spec.kind, run.spec.params_json, *[float(run.metrics[m]) for m in METRIC_COLUMNS])],
        "model_name STRING, params_json STRING, accuracy DOUBLE, precision DOUBLE, recall DOUBLE, "
        "f1_score DOUBLE, roc_auc DOUBLE")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the hold-out, save model and preprocessor together, reload them in
    a new session and score the same stored rows again."""
    data = load_training_data(spark, data_dir)
    root = work_dir(spark, "roundtrip")
    model = training.fit(DEFAULT_LR, data.train, data.n_features)
    pipeline = data.pipeline(model)
    raw_cols = [c for c in data.test.columns if not c.startswith("_") and c not in (FEATURES_COL, "is_test", "fold")]
    before = training.positive_probability(pipeline, data.test.select(*raw_cols))
    before.select(*raw_cols, F.col("probability").alias("p0"), F.col("prediction").alias("c0")) \
        .write.mode("overwrite").parquet(f"{root}/scored")
    run_store.save_pipeline(pipeline, f"{root}/model")
    other = spark.newSession()
    reloaded = run_store.load_pipeline(other, f"{root}/model")
    after = training.positive_probability(reloaded, other.read.parquet(f"{root}/scored"))
    changed = (F.col("probability") != F.col("p0")) | (F.col("prediction") != F.col("c0"))
    return after.agg(F.count(F.lit(1)).alias("rows_scored"), F.count_if(changed).alias("rows_changed"))


@dataclass
class TrainedSession:
    data: TrainingData
    runs: list[TrainedRun]   # the best logistic regression and the best forest
    winner: TrainedRun
    version: int             # under which the winner is registered


def train_and_register(spark: SparkSession, data_dir: str, root: str, by_customer: bool = False) -> TrainedSession:
    """Tune both classifiers by three-fold AUC, refit the best of each on all
    training rows, evaluate on the hold-out, log both runs, save both models
    with the preprocessor and register the winner (forest on a tie). With
    ``by_customer`` the models are tested on customers not seen in training."""
    data = training_data(read_table(spark, data_dir, "transactions"), by_customer=by_customer)
    grids = [training.grid(kind) for kind in (registry.LR_RUN, registry.RF_RUN)]
    scores = iter(training.cross_validate([spec for grid in grids for spec in grid], data.train, data.n_features))
    best = [grid[training.best_index([next(scores) for _ in grid])] for grid in grids]
    lr, rf = runs = train_and_log(spark, data, best, root)
    winner = lr if lr.metrics["roc_auc"] > rf.metrics["roc_auc"] else rf
    events = run_store.registry_view(spark, read_table(spark, data_dir, "model_registry"), root)
    new = (registry.next_version(events)
           .select(F.lit(registry.SERVING_MODEL).alias("model_name"), "version",
                   F.lit(registry.FLAVORS[winner.spec.kind]).alias("flavor"), F.lit("None").alias("stage"),
                   F.lit(winner.run_id).alias("source_run_id"),
                   F.lit(float(winner.metrics["roc_auc"])).alias("roc_auc")))
    registered = run_store.publish_version(spark, new, events, spark.read.parquet(f"{root}/run_log"), root, winner.model)
    return TrainedSession(data, runs, winner, registered.first()["version"])


def train_credit_model(spark: SparkSession, data_dir: str, root: str | None = None,
                       by_customer: bool = False) -> DataFrame:
    """The whole training job (``train_and_register``): one row per model with its
    chosen parameters and hold-out metrics."""
    done = train_and_register(spark, data_dir, root or work_dir(spark, "credit-model"), by_customer)
    return spark.createDataFrame(
        [(r.spec.kind, r.spec.params_json, *[float(r.metrics[m]) for m in METRIC_COLUMNS], int(r is done.winner))
         for r in done.runs],
        "run_name STRING, params_json STRING, accuracy DOUBLE, precision DOUBLE, recall DOUBLE, "
        "f1_score DOUBLE, roc_auc DOUBLE, is_winner INT")


def train_credit_model_customer_holdout(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """``train_credit_model`` with whole customers held out, and how many they are."""
    customers = read_table(spark, data_dir, "transactions").agg(F.count_distinct("customer_id")).first()[0]
    return (train_credit_model(spark, data_dir, root, by_customer=True)
            .withColumn("test_customers", F.lit(-(-customers // 5)).cast("bigint")))


def customer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out split of whole customers, stratified by the proxy label."""
    tx = read_table(spark, data_dir, "transactions")
    labels = segments.segment_customers(tx).labels()
    rows = tx.where(F.col("customer_id").isNotNull()).select("customer_id", "transaction_id")
    return splits.unit_split(labels, rows, "customer_id", LABEL) \
        .select("customer_id", "transaction_id", LABEL, "is_test")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Tune, evaluate and register the credit model.")
    parser.add_argument("--data-dir", required=True, help="folder with transactions and model_registry tables")
    parser.add_argument("--output", required=True, help="folder for run log, models and registry")
    args = parser.parse_args(argv)
    spark = build_session("train-credit-model")
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(f"{args.output}/checkpoints")
    train_credit_model(spark, args.data_dir, args.output).show(truncate=False)


if __name__ == "__main__":
    main()
