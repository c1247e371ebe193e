from pyspark.sql import functions as F

from helpers import FIXTURE_A, tx_frame
from riskframe.operators import segments


def test_fixture_a_scaled_values(spark):
    seg_rfm = segments.rfm_scaled(segments.compute_rfm(tx_frame(spark, FIXTURE_A)))
    got = {r["customer_id"]: (r["Recency_scaled"], r["Frequency_scaled"], r["Monetary_scaled"])
           for r in seg_rfm.collect()}
    want = {1: (1.521278, 0.577350, 0.189358), 2: (0.169031, 0.577350, -1.577986),
            3: (-0.507093, 0.577350, 1.199269), 4: (-1.183216, -1.732051, 0.189358)}
    for k, v in want.items():
        assert all(abs(a - b) < 1e-6 for a, b in zip(got[k], v))


def test_fixture_a_proxy_label_is_best_partition(spark):
    seg = segments.segment_customers(tx_frame(spark, FIXTURE_A))
    labels = {r["customer_id"]: r["is_high_risk"] for r in seg.labels().collect()}
    assert labels == {1: 1, 2: 1, 3: 0, 4: 0}


def test_segments_are_a_fixed_point_with_three_clusters(spark, sf_dir):
    from riskframe.plans import customers
    tx = customers.transactions(spark, sf_dir)
    seg = segments.segment_customers(tx)
    centers = seg.center_table().collect()
    assert len(centers) == 3 and all(c["customers"] > 0 for c in centers)
    assert sum(c["customers"] for c in centers) == seg.rfm.count()
    # every customer is nearest to the mean of its own cluster
    means = {c["Cluster"]: (c["Recency_scaled"], c["Frequency_scaled"], c["Monetary_scaled"]) for c in centers}
    ordered = [means[i] for i in range(3)]
    idx, _ = segments.nearest_center([F.col(c) for c in segments.SCALED_COLUMNS], ordered)
    moved = seg.scaled.join(seg.segments, "customer_id").where(idx != F.col("Cluster")).count()
    assert moved == 0
    high = segments.high_risk_cluster(seg.center_table()).first()
    assert high["Recency_scaled"] == max(c["Recency_scaled"] for c in centers)
    assert high["Cluster"] == seg.high_risk
    profile = {r["Cluster"]: r for r in seg.profile().collect()}
    assert profile[seg.high_risk]["mean_recency"] == max(r["mean_recency"] for r in profile.values())


def test_attach_label_keeps_every_row(spark):
    tx = tx_frame(spark, FIXTURE_A + [(None, 108, 5.0, "2023-01-21 12:00:00", 1, 1.0, "Male", "PhD", "Single", 0)])
    labels = spark.createDataFrame([(1, 1), (2, 0)], "customer_id BIGINT, is_high_risk BIGINT")
    out = segments.attach_label(tx, labels)
    assert out.count() == 8
    assert out.columns == tx.columns + ["is_high_risk"]
    assert out.where(F.col("customer_id").isNull() & F.col("is_high_risk").isNotNull()).count() == 0


def test_too_few_customers_is_an_error(spark):
    import pytest
    tx = tx_frame(spark, FIXTURE_A[:3])
    with pytest.raises(ValueError):
        segments.segment_customers(tx)
