import datetime as dt
import json
import math

from riskframe.operators import registry


EVENTS = "event_id BIGINT, model_name STRING, version BIGINT, flavor STRING, stage STRING, " \
         "changed_at TIMESTAMP_NTZ, artifact_path STRING"


def test_resolve_serving_version(spark):
    d = dt.datetime
    events = spark.createDataFrame([
        (1, "M", 1, "lr", "Production", d(2025, 1, 1), "m/1"),
        (2, "M", 2, "lr", "Production", d(2025, 2, 1), "m/2"),
        (3, "M", 2, "lr", "Archived", d(2025, 3, 1), "m/2"),
        (3, "M", 2, "lr", "Archived", d(2025, 3, 1), "m/2"),        # delivered twice
        (4, "M", 3, "rf", "Staging", d(2025, 3, 1), "m/3"),
        (5, "N", 1, "rf", "Production", d(2025, 3, 1), "n/1"),
        (6, "N", 1, "rf", "Archived", d(2025, 3, 1), "n/1"),        # same time, larger event id wins
    ], EVENTS)
    got = {r["model_name"]: (r["version"], r["since"]) for r in registry.resolve_serving(events).collect()}
    assert got == {"M": (1, d(2025, 1, 1))}


RUNS = "run_id STRING, session_id STRING, run_name STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, " \
       "status STRING, params_json STRING, accuracy DOUBLE, precision DOUBLE, recall DOUBLE, f1_score DOUBLE, " \
       "roc_auc DOUBLE"


def _run(rid, sess, name, day, status="FINISHED", auc=0.8):
    t = dt.datetime(2025, 1, day)
    return (rid, sess, name, t, t, status, "{}", 0.5, 0.5, 0.5, 0.5, auc)


def test_select_and_register(spark):
    runs = spark.createDataFrame([
        _run("a", "s1", "LogisticRegression", 1, auc=0.9), _run("b", "s1", "RandomForestClassifier", 1, auc=0.8),
        _run("c", "s2", "LogisticRegression", 5, auc=0.7), _run("d", "s2", "RandomForestClassifier", 5, auc=0.7),
        _run("d", "s2", "RandomForestClassifier", 5, auc=0.7),
        _run("e", "s3", "LogisticRegression", 9, auc=0.99), _run("f", "s3", "RandomForestClassifier", 9,
                                                                  status="FAILED", auc=None),
    ], RUNS)
    best = {r["session_id"]: r["run_id"] for r in registry.select_best(runs).collect()}
    assert best == {"s1": "a", "s2": "d"}
    events = spark.createDataFrame([(1, "CreditRiskModel", 4, "lr", "None", dt.datetime(2025, 1, 1), "x")], EVENTS)
    new = registry.register_winner(runs, events).first()
    assert (new["version"], new["flavor"], new["source_run_id"], new["stage"]) == (5, "random_forest", "d", "None")


def test_registering_twice_makes_two_versions(spark, sf_dir, scratch):
    from riskframe.plans.runs import register_best_model
    versions = [register_best_model(spark, sf_dir, f"{scratch}/registry").first()["version"] for _ in range(2)]
    assert versions[1] == versions[0] + 1
    assert spark.read.parquet(f"{scratch}/registry/registry_events").count() == 2
