"""Physical-plan properties the jobs rely on at scale."""

from pyspark.sql import functions as F

from riskframe.operators import features, timeline
from riskframe.plans import customers, payments
from riskframe.session import stored


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_use_an_aggregate_and_a_join_not_a_customer_window(spark, sf_dir):
    plan = _plan(customers.create_features(spark, sf_dir))
    assert "Window" not in plan
    assert "HashAggregate" in plan and "partial_" in plan   # combined before the shuffle
    assert "Join" in plan


def test_snapshot_reads_only_the_timestamp(spark, sf_dir):
    plan = _plan(customers.customer_rfm(spark, sf_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert any("[transaction_date#" in line and "customer_id" not in line.split("]")[0] for line in scans)
    assert "BroadcastExchange" in plan or "BroadcastNestedLoopJoin" in plan


def test_lookup_filter_and_columns_reach_the_scan(spark, sf_dir):
    plan = _plan(customers.customer_lookup(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id," in plan


def test_profile_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(payments.classification_metrics(spark, sf_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "risk_score" in scan and "fraud_result" in scan and "provider" not in scan


def test_correlation_is_keyed_by_pair(spark, sf_dir):
    plan = _plan(payments.correlation_matrix(spark, sf_dir))
    assert "keys=[i#" in plan and "regr_sxy" in plan


def test_the_rows_of_a_busy_customer_are_split_in_the_join(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000"}
    before = {k: spark.conf.get(k, None) for k in settings}
    tx = spark.range(0, 60_000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("customer_id"), F.rand(1).alias("transaction_amount"),
        F.lit("2025-01-01").cast("timestamp_ntz").alias("transaction_date"))
    labels = tx.select("customer_id").distinct().withColumn("is_high_risk", F.lit(1))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = features.create_features(tx, labels=labels)
        df._jdf.queryExecution().toRdd().count()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_stored_rows_are_read_by_column(spark):
    kept = stored(spark.range(10).select("id", F.lit("x").alias("text"), F.lit(1.5).alias("amount")))
    scan = next(line for line in _plan(kept.select("amount")).splitlines() if "FileScan parquet" in line)
    assert "[amount#" in scan and "text" not in scan.split("Batched")[0] and kept.count() == 10


def test_the_history_of_a_busy_customer_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000"}
    before = {k: spark.conf.get(k, None) for k in settings}
    tx = spark.range(0, 60_000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("customer_id"), F.rand(1).alias("transaction_amount"),
        F.expr("timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(0, 0, id)").alias("transaction_date"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = timeline.features_as_of(tx)
        df._jdf.queryExecution().toRdd().count()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
