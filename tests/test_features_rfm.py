import math

from pyspark.sql import functions as F

from helpers import FIXTURE_A, ts, tx_frame
from riskframe.operators import features, rfm


def test_fixture_a_features(spark):
    out = {r["transaction_id"]: r for r in features.create_features(tx_frame(spark, FIXTURE_A)).collect()}
    assert len(out) == 7
    assert out[101]["total_transaction_amount"] == 300.0
    assert out[102]["average_transaction_amount"] == 150.0
    assert out[101]["transaction_count"] == 2
    assert math.isclose(out[101]["std_dev_transaction_amounts"], 70.710678, rel_tol=1e-6)
    assert out[107]["std_dev_transaction_amounts"] == 0.0
    assert (out[101]["transaction_hour"], out[101]["transaction_day"],
            out[101]["transaction_month"], out[101]["transaction_year"]) == (10, 15, 1, 2023)


def test_fixture_a_rfm_counts_elapsed_days_not_calendar_days(spark):
    got = {r["customer_id"]: (r["Recency"], r["Frequency"], r["Monetary"])
           for r in rfm.rfm(tx_frame(spark, FIXTURE_A)).collect()}
    # snapshot 2023-01-22 11:00; calendar days would give 6 and 4 for customers 1 and 2
    assert got == {1: (5, 2, 300.0), 2: (3, 2, 125.0), 3: (2, 2, 400.0), 4: (1, 1, 300.0)}


def test_fixture_b_rfm(spark):
    rows = [(1, 1, "2023-01-01", 100.0), (1, 2, "2023-01-05", 200.0), (2, 3, "2023-01-02", 50.0),
            (3, 4, "2023-01-10", 300.0), (3, 5, "2023-01-12", 150.0), (3, 6, "2023-01-15", 50.0)]
    df = spark.createDataFrame([(c, t, ts(d + " 00:00:00"), a) for c, t, d, a in rows],
                               "customer_id BIGINT, transaction_id BIGINT, transaction_date TIMESTAMP_NTZ, "
                               "transaction_amount DOUBLE")
    got = {r["customer_id"]: (r["Recency"], r["Frequency"], r["Monetary"]) for r in rfm.rfm(df).collect()}
    assert got == {1: (11, 2, 300.0), 2: (14, 1, 50.0), 3: (1, 3, 500.0)}


def test_null_customer_nan_amount_and_all_missing_amounts(spark):
    # Made-up rows: a row without customer, a NaN amount, and a customer whose
    # only amount is missing.
    rows = [
        (None, 900, 10.0, "2023-02-01 00:00:00", 30, 1.0, "Male", "PhD", "Single", 0),
        (5, 901, float("nan"), "2023-01-01 00:00:00", 30, 1.0, "Male", "PhD", "Single", 0),
        (5, 902, 4.0, "2023-01-02 00:00:00", 30, 1.0, "Male", "PhD", "Single", 0),
        (6, None, None, "2023-01-03 00:00:00", 30, 1.0, "Male", "PhD", "Single", 0),
    ]
    df = tx_frame(spark, rows)
    feats = {r["transaction_id"]: r for r in features.create_features(df).collect()}
    assert feats[900]["total_transaction_amount"] is None
    assert feats[900]["transaction_count"] is None
    assert feats[900]["std_dev_transaction_amounts"] == 0.0
    assert feats[901]["transaction_amount"] is None
    assert feats[901]["transaction_count"] == 1 and feats[901]["total_transaction_amount"] == 4.0
    assert feats[None]["total_transaction_amount"] == 0.0
    assert feats[None]["average_transaction_amount"] is None
    r = {x["customer_id"]: x for x in rfm.rfm(df).collect()}
    assert set(r) == {5, 6}
    # the row without a customer still sets the snapshot (2023-02-02)
    assert r[5]["Recency"] == 31 and r[5]["Monetary"] == 4.0 and r[5]["Frequency"] == 2
    assert r[6]["Frequency"] == 0 and r[6]["Monetary"] == 0.0
    snap = rfm.snapshot_date(df).first()["snapshot"]
    assert snap == ts("2023-02-02 00:00:00")


def test_repeated_rows_each_count(spark):
    rows = FIXTURE_A[:1] * 3
    out = features.create_features(tx_frame(spark, rows)).select(
        "total_transaction_amount", "transaction_count").distinct().collect()
    assert [(r[0], r[1]) for r in out] == [(300.0, 3)]


def test_customer_stats_equal_feature_aggregates(spark):
    df = tx_frame(spark, FIXTURE_A)
    stats = features.customer_amount_stats(df).drop("rows")
    from_rows = features.create_features(df).select("customer_id", *features.AGGREGATE_COLUMNS).distinct()
    assert stats.exceptAll(from_rows).count() == 0 and from_rows.exceptAll(stats).count() == 0


def test_lookup_filter_reaches_scan(spark, sf_dir):
    from riskframe.plans import customers
    plan = customers.customer_lookup(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "customer_id" in plan
    assert customers.customer_lookup(spark, sf_dir).where(F.col("customer_id") != 299000000042).count() == 0
