import math

import pytest
from helpers import FIXTURE_A, tx_frame
from riskframe.operators import features
from riskframe.operators.preprocess import Preprocessor, fit_preprocessor, one_hot_lookup


def _fit_a(spark):
    featured = features.create_features(tx_frame(spark, FIXTURE_A))
    return featured, fit_preprocessor(featured)


def test_fixture_a_matrix_shape_and_values(spark):
    featured, pre = _fit_a(spark)
    assert pre.feature_names == [f"num__{c}" for c in features.NUMERIC_FEATURES] + [
        "cat__gender_Female", "cat__gender_Male", "cat__education_Bachelor", "cat__education_Master",
        "cat__education_PhD", "cat__marital_status_Married", "cat__marital_status_Single"]
    rows = {r["transaction_id"]: r["features"] for r in pre.transform(featured).collect()}
    assert len(rows) == 7 and all(len(v) == 18 for v in rows.values())
    want = {101: -0.702264, 102: 0.454406, 103: -1.280598, 104: -0.991431, 105: -0.123929,
            106: 1.032740, 107: 1.611075}
    for tid, v in want.items():
        assert abs(rows[tid][0] - v) < 1e-6
    # month and year are constant and scale to 0
    assert all(r[5] == 0.0 and r[6] == 0.0 for r in rows.values())
    # each one-hot group sums to one
    for r in rows.values():
        assert sum(r[11:13]) == 1.0 and sum(r[13:16]) == 1.0 and sum(r[16:18]) == 1.0


def test_numeric_statistics(spark):
    _, pre = _fit_a(spark)
    amount = pre.numeric[0]
    assert amount.median == 150.0 and amount.filled == 0
    assert math.isclose(amount.mean, 160.714286, rel_tol=1e-6)
    assert math.isclose(amount.scale, 86.455132, rel_tol=1e-6)


def test_median_imputation_and_scale_after_imputation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "transaction_amount DOUBLE")
    pre = fit_preprocessor(df, numeric=["transaction_amount"], categorical=[])
    f = pre.numeric[0]
    assert f.median == 2.5 and f.filled == 1
    values = [1.0, 2.0, 3.0, 10.0, 2.5]
    mean = sum(values) / 5
    sd = math.sqrt(sum((v - mean) ** 2 for v in values) / 5)
    assert math.isclose(f.mean, mean) and math.isclose(f.scale, sd)


def test_mode_tie_takes_smallest_and_unseen_category_gives_zeros(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "a", "b", "c", None]], "gender STRING")
    pre = fit_preprocessor(df, numeric=[], categorical=["gender"])
    assert pre.categorical[0].mode == "a" and pre.categorical[0].filled == 1
    new = spark.createDataFrame([("z",), (None,), ("b",)], "gender STRING")
    got = [r["features"] for r in pre.transform(new).collect()]
    assert got == [[0.0, 0.0, 0.0], [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]]
    hits = {r["value"]: r["feature_name"] for r in one_hot_lookup(pre, new.selectExpr("1 AS k", "*"), "k").collect()}
    assert hits == {"z": None, "a": "cat__gender_a", "b": "cat__gender_b"}


def test_category_text_is_exact_and_quoted(spark):
    # made-up spellings, including quotes and a backslash, to exercise SQL quoting
    vals = ["male", "Male ", "O'Neil", "back\\slash", "Male"]
    df = spark.createDataFrame([(v,) for v in vals], "gender STRING")
    pre = fit_preprocessor(df, numeric=[], categorical=["gender"])
    assert pre.categorical[0].categories == sorted(vals)
    got = pre.transform(df).collect()
    for r in got:
        assert sum(r["features"]) == 1.0
        assert pre.feature_names[r["features"].index(1.0)] == f"cat__gender_{r['gender']}"


def test_all_missing_numeric_column_is_dropped(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "age DOUBLE, income DOUBLE")
    pre = fit_preprocessor(df, numeric=["age", "income"], categorical=[])
    assert pre.feature_names == ["num__income"]


def test_save_and_load_transform_identically(spark, scratch):
    featured, pre = _fit_a(spark)
    pre.save(spark, f"{scratch}/pre")
    loaded = Preprocessor.load(spark.newSession(), f"{scratch}/pre")
    assert loaded.feature_names == pre.feature_names
    a = pre.transform(featured).select("transaction_id", "features")
    b = loaded.transform(featured).select("transaction_id", "features")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_constant_column_with_gaps_has_scale_one(spark):
    from riskframe.operators.preprocess import fit_statistics
    df = spark.createDataFrame([(0.1,)] * 7 + [(None,)] * 3, "x DOUBLE")
    (fit,), _ = fit_statistics(df, ["x"], [])
    assert (fit.mean, fit.scale) == (0.1, 1.0)


def test_categories_are_counted_not_collected_in_one_buffer(spark, monkeypatch):
    from riskframe.operators import preprocess
    df = spark.createDataFrame([(f"v{i % 70}", "b" if i % 2 else "a") for i in range(700)] + [(None, None)] * 3, "education STRING, gender STRING")
    many, few = preprocess.fit_categories(df, ["education", "gender"])
    assert (many.mode, many.filled, many.categories) == ("v0", 3, sorted(f"v{i}" for i in range(70)))
    assert (few.mode, few.filled, few.categories) == ("a", 3, ["a", "b"])
    monkeypatch.setattr(preprocess, "MAX_CATEGORIES", 69)
    with pytest.raises(ValueError, match="education has 70 values"):
        preprocess.fit_categories(df, ["education"])
