"""The operators applied to the tables of a data folder, whole and with production
parameters. Each job returns counts and digests that tell whether two runs agree;
the operators themselves return texts, spans and files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import secret_scan
from riskframe.llm.decontamination import leaked_items
from riskframe.llm.language import fit_languages, language_of
from riskframe.llm.merkle import folded, merkle_proofs, proof_digest, record_hash
from riskframe.llm.packing import pack_documents
from riskframe.llm.personal_data import fit_personal_data, personal_spans
from riskframe.llm.quality import COUNTS, fit_quality, with_quality
from riskframe.llm.sharding import shard_along_curve
from riskframe.llm.simhash import near_duplicate_groups
from riskframe.llm.substrings import without_repeats
from riskframe.llm.wavelet import read_token_shards, write_token_shards
from riskframe.session import work_dir
from riskframe.sources.tables import read_table


def byte_bpe() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(id_: Column) -> Column:
    """A third of all documents, by a hash of their ids, from which no language is learned."""
    return F.crc32(id_.cast("string")) % 3 == 1


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_digests(found: DataFrame, kinds: list[str]) -> DataFrame:
    """doc_id, a count of each fixed kind, a digest of the fixed spans, and all spans."""
    def of(kinds: list[str]) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(kinds))

    return found.select("doc_id", *[F.size(of([k])).cast("long").alias(f"n_{k}") for k in kinds],
                        F.sha2(_listed(of(kinds)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document, and whether rules and trees keep it."""
    docs = read_table(spark, sf_dir, "documents")
    judged = with_quality(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "score")


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as wavelet-matrix shards and read every document's ids back."""
    path = work_dir(spark, "token-shards")
    write_token_shards(read_table(spark, sf_dir, "documents"), path, byte_bpe(), end_id=2)
    return read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 4-word shingles, at most 4 of 64 bits apart."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where secrets lie in every document."""
    docs = read_table(spark, sf_dir, "documents")
    spans = secret_scan.secret_spans(F.col("text"), secret_scan.frequent_words(docs))
    return _span_digests(docs.select("doc_id", spans.alias("spans")), secret_scan.KINDS[:3])


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where personal data lies in every document."""
    docs = read_table(spark, sf_dir, "documents")
    found = docs.select("doc_id", personal_spans(F.col("text"), fit_personal_data(docs)).alias("spans"))
    return _span_digests(found, ["email", "ip", "card", "phone"])


def curve_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place of every document in 24 runs of a Hilbert curve over language,
    source and length, as many documents in each."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    sharded = shard_along_curve(docs, ["lang", "source", "n_chars"], shards=24, order=["doc_id", "text_crc32"])
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document by a model that has not seen the held-out third."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it repeats."""
    return leaked_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences of 2,048 tokens."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), byte_bpe(), window=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merkle proof of every document, and whether it still holds for the documents as
    presented: a seventh of them, by a hash of the id, come with another length."""
    docs = read_table(spark, sf_dir, "documents")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    length = F.col("n_chars").cast("long")

    def leaf(n_chars: Column) -> Column:
        return record_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    leaves = docs.select("doc_id", "lang", leaf(length).alias("leaf"),
                         F.when(changed, leaf(length + 1)).alias("presented"))
    proofs = merkle_proofs(leaves)
    return (proofs.withColumn("folded_root", folded(F.coalesce("presented", "leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def repeats_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 50 words and more that an earlier one has."""
    kept = without_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
