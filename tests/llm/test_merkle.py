"""Merkle proofs against a tree built by plain recursion over small made-up tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

from riskframe.llm.merkle import folded, merkle_proofs, proof_digest, record_hash


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root over a list of hashes, and each one's siblings on the way up."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [range(k, min(k + 2, len(nodes))) for k in range(0, len(nodes), 2)]
        for pair in pairs:
            for a in pair:
                for leaf in below[a]:
                    siblings[leaf] += [nodes[b] for b in pair if b != a]
        nodes, below = ([digest(*[nodes[a] for a in pair]) for pair in pairs],
                        [[leaf for a in pair for leaf in below[a]] for pair in pairs])
    return nodes[0], siblings


def plain_record(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


ROWS = ([(i, [None, "en", "fr"][i % 3], f"text é {i}", "x", "y") for i in range(45)]
        + [(100, "lone", None, None, "y"), (None, "en", "", "x", "y"), (7, "en", "same id", "x", "y")]
        + [(50, "", "repeated", "x", "y")] * 3 + [(60, "zh", "long " * 50_000, "x", "y")])


@pytest.mark.parametrize("levels", [2, 5, 10])
def test_proofs_match_a_plain_tree(spark, levels):
    # columns named like those that the operator makes stay as they are
    docs = spark.createDataFrame(ROWS, "doc_id long, lang string, text string, tree string, hash string")
    found = merkle_proofs(docs.withColumn("leaf", record_hash(F.col("doc_id"), F.col("text"))), levels=levels)
    got = found.select("*", folded(F.col("leaf"), F.col("proof")).alias("up"), proof_digest(F.col("proof")).alias("digest")).collect()
    assert found.columns == [*docs.columns, "leaf", "subroot", "root", "proof"] and len(got) == len(ROWS)

    def order(row):
        return (row[0] is not None, row[0] or 0, plain_record(row[0], row[2]))

    parts = sorted({r[1] for r in ROWS}, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: plain_tree([order(r)[2] for r in sorted((r for r in ROWS if r[1] == p), key=order)]) for p in parts}
    root, tops = plain_tree([trees[p][0] for p in parts])
    want = sorted((r[0] or -1, order(r)[2], trees[p][0], digest(*siblings, *top)) for p, top in zip(parts, tops)
                  for r, siblings in zip(sorted((r for r in ROWS if r[1] == p), key=order), trees[p][1]))
    assert sorted((r.doc_id or -1, r.leaf, r.subroot, r.digest) for r in got) == want
    assert {(r.root, r.up) for r in got} == {(root, root)}


def test_a_changed_record_does_not_lead_to_the_root(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), record_hash(F.col("id")).alias("leaf"))
    other = folded(record_hash(F.col("doc_id") + 1), F.col("proof"))
    assert merkle_proofs(docs).where(other == F.col("root")).count() == 0


def test_empty_table(spark):
    assert merkle_proofs(spark.createDataFrame([], "doc_id long, lang string, leaf string")).count() == 0
