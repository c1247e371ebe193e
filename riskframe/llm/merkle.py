"""Merkle manifest of a dataset: one hash for the whole table, one for each of its
parts, and for every row a proof that it belongs to them.

Rows are ranked within their part. A block holds the rows whose ranks differ in their
lowest binary digits only. Within a block the digit columns are grouped away one after
the other, each step nesting the child nodes in their parent's struct, so that one row
holds a small tree; a transform walks down that tree and an explode gives each leaf
its siblings. Blocks are the leaves of the next tier of blocks, up to one root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import join_side, positioned, stored

# Binary levels within a block: no row ever nests more than 2 ** 10 leaves.
BLOCK_LEVELS = 10


def record_hash(*values: Column) -> Column:
    """SHA-256 of a record, as hex. A value counts as its UTF-8 length, a colon and
    itself, a null as a dash, so no two records give the same bytes."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to under the siblings of a proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """One row per block of ``nodes`` (tree, size: nodes of that tree, rank, hash, item)
    with its nodes nested in ``node``. A tree that is down to one node keeps its hash."""
    digits = [f"digit{i}" for i in range(levels)]
    found = nodes.select("tree", "size", F.shiftright("rank", levels).alias("block"),
                         *[F.shiftright("rank", i).bitwiseAND(1).alias(d) for i, d in enumerate(digits)],
                         F.struct("hash", "item").alias("node")).repartition("tree", "block")
    for i in range(levels):
        found = found.groupBy("tree", "size", "block", *digits[i + 1:]).agg(
            F.sort_array(F.collect_list(F.struct(F.col(digits[i]).alias("digit"), "node"))).alias("children"))
        hashes = F.array_join(F.transform("children", lambda c: c["node"]["hash"]), "")
        node = F.struct(F.when(F.col("size") > (1 << i), F.sha2(hashes, 256)).otherwise(hashes).alias("hash"), "children")
        found = found.withColumn("node", node).drop("children")
    return found


def _leaves(node: Column, size: Column, level: int, above: Column) -> Column:
    """Item and proof of every leaf below a node, ``above`` being the node's own proof."""
    if level == 0:
        return F.array(F.struct(node["item"].alias("item"), above.alias("proof")))

    def hashes(children: Column) -> Column:
        return F.array_join(F.transform(children, lambda c: c["node"]["hash"]), "")

    def below(child: Column, i: Column) -> Column:
        siblings = node["children"]
        step = F.array(F.struct(hashes(F.slice(siblings, F.lit(1), i)).alias("before"),
                                hashes(F.slice(siblings, i + 2, F.size(siblings))).alias("after")))
        hashed = size > (1 << (level - 1))
        return _leaves(child["node"], size, level - 1, F.concat(F.filter(step, lambda _: hashed), above))

    return F.flatten(F.transform(node["children"], below))


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Blocks of ``nodes``, blocks of those blocks, and so on until every tree is one block."""
    tiers = []
    while True:
        tiers.append(stored(_blocks(nodes, levels)))
        size = F.ceil(F.col("size") / (1 << levels))
        if (tiers[-1].agg(F.max(size)).first()[0] or 1) == 1:
            return tiers
        nodes = tiers[-1].select("tree", size.alias("size"), F.col("block").alias("rank"), "node.hash", F.col("block").alias("item"))


def _descend(tiers: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """Item and whole proof of every leaf of the first tier. ``tops`` has tree, proof and
    further columns of each tree's only node. Blocks meet the proofs above them by key,
    one row each; leaves are not joined."""
    keep = [c for c in tops.columns if c not in ("tree", "proof")]
    above = tops.withColumn("item", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        met = tier.join(above.withColumnRenamed("item", "block"), ["tree", "block"])
        above = (met.select("tree", *keep, F.explode(_leaves(F.col("node"), F.col("size"), levels, F.col("proof"))).alias("leaf"))
                 .select("tree", *keep, "leaf.item", "leaf.proof"))
    return above


def merkle_proofs(leaves: DataFrame, hash_col: str = "leaf", part_col: str = "lang", id_col: str = "doc_id",
                  levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` with ``subroot`` (hash of the row's part), ``root`` (of all parts) and
    ``proof``: for each level up to the root the sibling hashes before and after.

    Parts are the values of ``part_col``, a null being one. Leaves ascend by id, nulls
    first; rows that share an id follow by hash, and repeated rows are leaves of their
    own. While there are several nodes, every two in a row become the hash of both, an
    odd last one the hash of itself. Subroots, in the order of their parts (null first),
    make the root in the same way. An empty table has no root. Columns named subroot,
    root or proof are replaced; others stay.
    """
    item = F.struct(*[F.col(f"`{c}`") for c in leaves.columns if c not in ("subroot", "root", "proof")])
    rows = stored(leaves.select(F.col(part_col).alias("part"), F.col(id_col).alias("id"), F.col(hash_col).alias("hash"),
                                item.alias("item"), F.monotonically_increasing_id().alias("nth")))
    placed = positioned(rows, [F.col("part").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("hash"), F.col("nth")], "place")
    parts = placed.groupBy("part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    parts = join_side(positioned(parts, [F.col("part").asc_nulls_first()], "tree"))
    nodes = (placed.join(parts.withColumnRenamed("part", "of"), F.col("part").eqNullSafe(F.col("of")))
             .select("tree", "size", (F.col("place") - F.col("first")).alias("rank"), "hash", "item"))
    tiers = _tiers(nodes, levels)

    subroots = tiers[-1].select("tree", F.col("node.hash").alias("hash"))
    forest = _tiers(subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(parts.count()).alias("size"), F.col("tree").alias("rank"),
                                    "hash", F.struct("tree", "hash").alias("item")), levels)
    root = forest[-1].select("tree", F.col("node.hash").alias("root"),
                             F.array().cast("array<struct<before string, after string>>").alias("proof"))
    tops = _descend(forest, root, levels).select("item.tree", F.col("item.hash").alias("subroot"), "root", "proof")
    return _descend(tiers, tops, levels).select("item.*", "subroot", "root", "proof")
