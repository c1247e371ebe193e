"""Every operator and every stage of the corpus pipeline on odd tables: nulls in every
column, empty and very long texts, repeated rows, no rows at all, and columns named like
those that the operators make. All rows are made up for these tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskframe.llm import queries

EXTRA = ["id", "_id", "_key", "key", "fingerprint", "component_id", "hash", "window", "nth", "item_id", "shard", "slot",
         "spans", "found", "part", "start", "ids", "sequence_id", "offset", "_text_hash", "x", "h", "size"]
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, "
          + ", ".join(f"`{c}` string" for c in EXTRA))
ENGLISH = "the miller and his daughter walked along the river because the evening was warm and quiet number {} "
GERMAN = "der müller und seine tochter gingen am fluss entlang weil der abend warm und ruhig war nummer {} "
QUESTION = ("A train leaves the northern station at nine and travels for three hours before it meets another train that "
            "left the southern station one hour later at twice the speed how far apart are the two stations")


def rows():
    told = [(i, (GERMAN if i % 2 else ENGLISH).format(i) * (2 + i % 3) + f"{'und' if i % 2 else 'and'} {i * 7919}",
             "de" if i % 2 else "en", "web", 100) for i in range(100, 160)]
    odd = [(1, None, None, None, None), (2, "", "en", "web", 0), (3, " \n\t ", "en", None, 4), (None, None, None, None, None),
           (None, ENGLISH.format("none") * 3, "en", "web", 5), (4, "1234 5678 !", None, "", 11),
           (5, ENGLISH.format("long") * 4000, "en", "book", None), (6, ENGLISH.format("six") * 2 + QUESTION, "en", "web", 9),
           (7, ENGLISH.format("seven") * 3 + " password = Zx81kQv92LmT", "en", "web", 9), (8, "x" * 200_000, None, "web", 9)]
    return [(*r, *["clash"] * len(EXTRA)) for r in told + odd + odd]


@pytest.fixture(scope="module", params=["odd", "empty"])
def folder(request, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp(request.param))
    docs = spark.createDataFrame(rows(), SCHEMA)
    tables = {"documents": docs,
              "labels": spark.createDataFrame([(i, i % 2, 0) for i in range(100, 140)] + [(None, 1, None), (141, None, None), (142, 1, 0)] * 2,
                                              "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, QUESTION), (1, QUESTION), (2, None), (None, ""), (3, "too short")],
                                                 "item_id long, text string")}
    for name, table in tables.items():
        (table if request.param == "odd" else table.limit(0)).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("query", [queries.document_quality, queries.token_shards, queries.near_duplicates, queries.secrets,
                                   queries.personal_data, queries.curve_shards, queries.languages, queries.packed_sequences],
                         ids=lambda q: q.__name__)
def test_every_document_has_its_result(spark, folder, query):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = query(spark, folder)
    if "length" in found.columns:  # one row for each piece of a document
        found = found.where("start = 0")
    ids = [sorted((r.doc_id for r in t.select("doc_id").collect()), key=str) for t in (docs, found)]
    assert ids[0] == ids[1]


def test_only_the_document_with_the_question_leaks(spark, folder):
    leaks = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()}
    assert leaks == ({(6, 1)} if spark.read.parquet(f"{folder}/documents.parquet").count() else set())


def test_pipeline_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    full = docs.count() > 0
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns and kept.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        if full and name == "benchmark_leaks":
            assert {r.doc_id for r in docs.collect()} - ids == {6}
        if full and name == "secrets":
            assert kept.count() == docs.count()
            assert kept.where(F.col("text").contains("Zx81kQv92LmT")).count() == 0
        if full and name == "near_duplicates":
            assert kept.count() == kept.dropDuplicates().count()


def test_whole_pipeline(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert not ids & {1, 2, 3, 4, 6} and bool(ids) == (spark.read.parquet(f"{folder}/documents.parquet").count() > 0)
