"""The whole preparation: processed table, stored preprocessor and exported CSV."""

import csv

import pytest

from helpers import FIXTURE_A, tx_frame
from riskframe.operators.preprocess import Preprocessor
from riskframe.plans import preparation


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    tx_frame(spark, FIXTURE_A).write.parquet(f"{path}/transactions.parquet")
    return path


def test_prepared_files_agree(spark, folder, scratch):
    prep = preparation.prepare(preparation.transactions(spark, folder))
    paths = preparation.write_prepared(prep, spark, f"{scratch}/out")
    matrix = spark.read.parquet(paths["matrix"]).collect()
    assert len(matrix) == 7 and {r.is_high_risk for r in matrix} == {0, 1}
    pre = Preprocessor.load(spark, paths["preprocessor"])
    table = spark.read.option("header", True).option("inferSchema", True).csv(paths["processed_csv"])
    assert table.columns == [*pre.feature_names, "is_high_risk"]
    assert sorted(tuple(r) for r in table.collect()) == sorted((*r.features, r.is_high_risk) for r in matrix)
    for column in zip(*(r.features[:11] for r in matrix)):  # scaled inputs
        assert abs(sum(column)) < 1e-6
    with pytest.raises(Exception, match="(?i)exists"):
        preparation.write_prepared(prep, spark, f"{scratch}/out")


def test_every_customer_has_one_label(spark, folder):
    rows = preparation.prepare_training_set(spark, folder).collect()
    labels = {(r.customer_id, r.is_high_risk) for r in rows}
    assert len(rows) == 7 and len(labels) == 4


def test_exported_lines_have_a_header_per_file(spark, folder):
    lines = [next(csv.reader([r.value])) for r in preparation.export_processed_csv(spark, folder).collect()]
    headers = [line for line in lines if line[-1] == "is_high_risk"]
    assert headers and all(h == headers[0] for h in headers)
    assert len(lines) - len(headers) == 7 and {len(line) for line in lines} == {len(headers[0])}
