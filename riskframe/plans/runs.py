"""Jobs over the training-run log and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import registry
from riskframe.session import work_dir
from riskframe.sources import run_store
from riskframe.sources.tables import read_table


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training session, the run kept by the hold-out AUC (forest on a tie)."""
    return (registry.select_best(read_table(spark, data_dir, "training_runs"))
            .select("session_id", "run_name", "run_id", "roc_auc"))


_FINALISTS_CTE = """
r AS (SELECT DISTINCT * FROM training_runs),
fin AS (SELECT * FROM r WHERE status = 'FINISHED' AND roc_auc IS NOT NULL
          AND run_name IN ('LogisticRegression', 'RandomForestClassifier')
        QUALIFY row_number() OVER (PARTITION BY session_id, run_name ORDER BY started_at DESC, run_id DESC) = 1),
lr AS (SELECT * FROM fin WHERE run_name = 'LogisticRegression'),
rf AS (SELECT * FROM fin WHERE run_name = 'RandomForestClassifier'),
best AS (SELECT lr.session_id,
                CASE WHEN lr.roc_auc > rf.roc_auc THEN lr.run_name ELSE rf.run_name END AS run_name,
                CASE WHEN lr.roc_auc > rf.roc_auc THEN lr.run_id ELSE rf.run_id END AS run_id,
                CASE WHEN lr.roc_auc > rf.roc_auc THEN lr.roc_auc ELSE rf.roc_auc END AS roc_auc,
                greatest(lr.started_at, rf.started_at) AS session_started
         FROM lr JOIN rf USING (session_id))
"""

SELECT_BEST_MODEL_SQL = f"WITH {_FINALISTS_CTE} SELECT session_id, run_name, run_id, roc_auc FROM best"


def register_best_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Register the winner of the latest complete session as the next version
    of CreditRiskModel: append it to a copy of the registry and store the
    winning run's record under the version's path. Registrations made earlier
    below the same ``root`` count, so each gets a version of its own."""
    runs = read_table(spark, data_dir, "training_runs")
    root = root or work_dir(spark, "registry")
    events = run_store.registry_view(spark, read_table(spark, data_dir, "model_registry"), root)
    return run_store.publish_version(spark, registry.register_winner(runs, events), events, runs, root)


REGISTER_BEST_MODEL_SQL = f"""
WITH {_FINALISTS_CTE},
latest AS (SELECT * FROM best ORDER BY session_started DESC, session_id DESC LIMIT 1)
SELECT 'CreditRiskModel' AS model_name,
       (SELECT coalesce(max(version), 0) + 1 FROM model_registry WHERE model_name = 'CreditRiskModel') AS version,
       CASE run_name WHEN 'LogisticRegression' THEN 'logistic_regression' ELSE 'random_forest' END AS flavor,
       'None' AS stage, run_id AS source_run_id, roc_auc
FROM latest
"""


def record_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the logged runs to an empty run log twice; the second append
    adds nothing. Returns the log."""
    log_path = f"{work_dir(spark, 'run-log')}/runs"
    runs = read_table(spark, data_dir, "training_runs")
    run_store.append_runs(spark, log_path, runs)
    run_store.append_runs(spark, log_path, runs)
    return run_store.read_runs(spark, log_path)


RECORD_TRAINING_RUNS_SQL = """
SELECT * FROM training_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY started_at) = 1
"""
