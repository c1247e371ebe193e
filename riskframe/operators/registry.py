"""Training-run log and model registry as tables.

The run log holds one row per run (name, parameters, hold-out metrics). The
registry is an event table: each event moves one version of a named model to
a stage, and a version's stage is that of its latest event. Resolving,
choosing and registering are grouped aggregates over these tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LR_RUN = "LogisticRegression"
RF_RUN = "RandomForestClassifier"
FLAVORS = {LR_RUN: "logistic_regression", RF_RUN: "random_forest"}
SERVING_MODEL = "CreditRiskModel"


def current_stages(registry: DataFrame) -> DataFrame:
    """Per (model_name, version): the latest event (largest changed_at, then
    largest event_id); exact repeats of an event count once."""
    latest = F.max(F.struct("changed_at", "event_id", "stage", "flavor", "artifact_path"))
    return (registry.dropDuplicates()
            .groupBy("model_name", "version").agg(latest.alias("_e"))
            .select("model_name", "version", "_e.*"))


def resolve_serving(registry: DataFrame, stage: str = "Production") -> DataFrame:
    """Per model name, the highest version whose current stage is ``stage``,
    with its flavor, artifact path and when it entered the stage."""
    best = F.max(F.struct("version", "flavor", "artifact_path", "changed_at"))
    return (current_stages(registry).where(F.col("stage") == stage)
            .groupBy("model_name").agg(best.alias("_v"))
            .select("model_name", "_v.version", "_v.flavor", "_v.artifact_path",
                    F.col("_v.changed_at").alias("since")))


def model_coefficients(weights: DataFrame, model_name: str, version: int) -> list[tuple]:
    """(position, feature_name, weight) of one model version; a model is a short
    list of coefficients, bounded by the matrix width."""
    rows = (weights.where((F.col("model_name") == model_name) & (F.col("version") == version))
            .select("position", "feature_name", "weight").dropDuplicates(["position"])
            .orderBy("position").collect())
    return [(r["position"], r["feature_name"], r["weight"]) for r in rows]


def session_finalists(runs: DataFrame) -> DataFrame:
    """Per session and run name, the latest FINISHED run with a hold-out AUC."""
    ok = runs.dropDuplicates().where((F.col("status") == "FINISHED") & F.col("roc_auc").isNotNull()
                                     & F.col("run_name").isin(LR_RUN, RF_RUN))
    latest = F.max(F.struct("started_at", "run_id", "roc_auc"))
    return (ok.groupBy("session_id", "run_name").agg(latest.alias("_r"))
            .select("session_id", "run_name", "_r.started_at", "_r.run_id", "_r.roc_auc"))


def select_best(runs: DataFrame) -> DataFrame:
    """Per session with both finalists: logistic regression if its AUC is
    strictly higher, else the forest."""
    fin = session_finalists(runs)
    lr = fin.where(F.col("run_name") == LR_RUN).select(
        "session_id", F.col("run_id").alias("lr_id"), F.col("roc_auc").alias("lr_auc"),
        F.col("started_at").alias("lr_started"))
    rf = fin.where(F.col("run_name") == RF_RUN).select(
        "session_id", F.col("run_id").alias("rf_id"), F.col("roc_auc").alias("rf_auc"),
        F.col("started_at").alias("rf_started"))
    lr_wins = F.col("lr_auc") > F.col("rf_auc")
    return (lr.join(rf, "session_id")
            .select("session_id",
                    F.when(lr_wins, F.lit(LR_RUN)).otherwise(F.lit(RF_RUN)).alias("run_name"),
                    F.when(lr_wins, F.col("lr_id")).otherwise(F.col("rf_id")).alias("run_id"),
                    F.when(lr_wins, F.col("lr_auc")).otherwise(F.col("rf_auc")).alias("roc_auc"),
                    F.greatest("lr_started", "rf_started").alias("session_started")))


def next_version(registry: DataFrame, model_name: str = SERVING_MODEL) -> DataFrame:
    return (registry.where(F.col("model_name") == model_name)
            .agg((F.coalesce(F.max("version"), F.lit(0)) + 1).cast("bigint").alias("version")))


def register_winner(runs: DataFrame, registry: DataFrame, model_name: str = SERVING_MODEL) -> DataFrame:
    """The winner of the latest complete session as the next version of
    ``model_name``, stage None."""
    best = select_best(runs)
    w = Window.orderBy(F.desc("session_started"), F.desc("session_id"))
    latest = best.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    flavor = F.create_map(*[F.lit(x) for kv in FLAVORS.items() for x in kv])[F.col("run_name")]
    return (latest.crossJoin(next_version(registry, model_name))
            .select(F.lit(model_name).alias("model_name"), "version", flavor.alias("flavor"),
                    F.lit("None").alias("stage"), F.col("run_id").alias("source_run_id"), "roc_auc"))


def append_new_runs(log: DataFrame | None, runs: DataFrame) -> DataFrame:
    """Runs not yet in the log, one per run_id (copies of a run count once)."""
    fresh = runs.dropDuplicates(["run_id"])
    if log is not None:
        fresh = fresh.join(log.select("run_id"), "run_id", "left_anti")
    return fresh.select(*runs.columns)
