"""Corpus preparation from raw documents to packed training sequences.

Every stage takes (spark, docs, sf_dir) and returns documents, the last one packed
pieces. All columns of the input stay; texts change only where secrets are taken out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import leaked_items
from riskframe.llm.language import fit_languages, language_of
from riskframe.llm.packing import pack_documents
from riskframe.llm.queries import byte_bpe, held_out
from riskframe.llm.secret_scan import frequent_words, secrets
from riskframe.llm.simhash import one_per_group
from riskframe.llm.storage import join_side, unused_name
from riskframe.session import work_dir
from riskframe.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised stay. Null texts and those without a
    letter go. The model learns from the documents' own language labels."""
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return docs.where(~language_of(F.col("text"), model)["rejected"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays. Null texts and those without a word
    are one group."""
    return one_per_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat a passage of the benchmark go; a line that equals an item of a
    few words, such as a name, is no passage. They are known by a hash of
    their text, so rows without id are told apart. Null and empty texts stay."""
    key = unused_name(docs, "_text_hash")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    leaked = leaked_items(keyed, read_table(spark, sf_dir, "benchmark"), id_col=key).where("n_windows > 0").select(key).distinct()
    return keyed.join(join_side(leaked), key, "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents stay, with secrets in their texts replaced by a mark. Null and empty
    texts stay as they are."""
    out = docs.withColumn("text", secrets(F.col("text"), frequent_words(docs))["redacted"])
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, placed in training sequences of 2,048 tokens. A null
    or empty text has its end token alone."""
    return pack_documents(docs, byte_bpe(), window=2048, end_id=1)


STAGES = [("languages", keep_known_languages), ("near_duplicates", drop_near_duplicates),
          ("benchmark_leaks", drop_benchmark_leaks), ("secrets", redact_secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of a folder. Each stage's result is
    written to the shared folder and read again, so a failure repeats one stage at most."""
    docs = read_table(spark, sf_dir, "documents")
    root = work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{root}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
