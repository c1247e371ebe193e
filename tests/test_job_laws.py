"""Jobs whose rows follow from model fits, checked by what must hold for any fit."""

import numpy as np

from riskframe.plans import customers, preparation
from riskframe.plans import training as jobs


def test_segment_profile_covers_all_customers_once(spark, sf_dir):
    rows = customers.segment_profile(spark, sf_dir).collect()
    assert len(rows) == 3 and sum(r.is_high_risk for r in rows) == 1
    assert sum(r.customers for r in rows) == customers.customer_rfm(spark, sf_dir).count()
    assert max(rows, key=lambda r: r.mean_recency).is_high_risk == 1


def test_customers_are_held_out_whole(spark, sf_dir):
    rows = jobs.customer_split(spark, sf_dir).toPandas()
    sides = rows.groupby("customer_id")["is_test"].agg(["min", "max"])
    assert (sides["min"] == sides["max"]).all()
    labels = rows.drop_duplicates("customer_id")
    assert labels["is_test"].sum() == -(-len(labels) // 5)
    for _, part in labels.groupby("is_high_risk"):
        assert abs(part["is_test"].sum() - len(part) / 5) <= 1


def test_approximate_medians_have_nearly_the_middle_rank(spark, sf_dir):
    featured = preparation.featured_once(preparation.transactions(spark, sf_dir)).toPandas()
    for r in preparation.approx_median_impute(spark, sf_dir).collect():
        values = featured[r.column_name].dropna().to_numpy(float)
        assert np.mean(values < r.median) <= 0.501 and np.mean(values <= r.median) >= 0.499
        assert r.filled == len(featured) - len(values)


def test_a_reloaded_model_scores_the_same(spark, data_root):
    row = jobs.model_roundtrip(spark, f"{data_root}/sf0.001").first()
    assert row.rows_scored > 0 and row.rows_changed == 0
