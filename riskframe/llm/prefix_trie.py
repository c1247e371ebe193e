"""Trie of conversation prefixes: which openings conversations share, how many continue
each, and how many words a cache of their states would save.

Distinct conversations are dealt to shards by ranges of their turn ids. A shard is a
padded matrix of ids that is sorted by its columns. Where a row differs from the one
before in any column so far, a node starts; sums over the rows from one start to the
next give each depth's nodes. Nodes that go on in the next shard are put together from
their parts afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.storage import join_side, stored

# Turns that are laid out as a matrix at a time, so one very long conversation doesn't pad all others.
PANEL = 8
# Ids that are joined into one text before the text is hashed.
CHUNK_IDS = 100_000
_NO_ID = np.iinfo(np.int64).max
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, words long, shard long, parent_shard long")


def _panel(ids: np.ndarray, begins: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """The turns from ``first`` on as rows of a matrix, short ones padded with the lowest
    number. A turn id takes two columns."""
    at = np.arange(first, first + PANEL)
    there = at < lengths[:, None]
    found = ids[np.where(there, begins[:, None] + at, 0)]
    return np.where(there[:, :, None], found, np.iinfo(np.int64).min).reshape(len(lengths), 2 * PANEL)


def sorted_rows(ids: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Order of distinct turn sequences by their ids, a prefix before what continues it."""
    place = np.zeros(len(lengths), np.int64)  # of a row's group: rows that are equal so far
    for first in range(0, max(1, int(lengths.max(initial=0))), PANEL):
        ended = np.zeros(len(lengths) + 1, np.int64)
        ended[place[lengths == first]] = 1
        rows = np.flatnonzero(lengths > first)
        matrix = _panel(ids, begins[rows], lengths[rows], first)
        order = np.lexsort((*matrix.T[::-1], place[rows]))
        rows, matrix = rows[order], matrix[order]
        group = place[rows]
        new_group = np.diff(group, prepend=-1) != 0
        new = new_group.copy()
        new[1:] |= (matrix[1:] != matrix[:-1]).any(1)
        at = np.arange(len(rows))
        place[rows] = group + ended[group] + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(new_group, at, 0))
    return np.argsort(place)


def shared_turns(ids: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each row after the first: how many turns it shares with the row before."""
    shared = np.zeros(max(0, len(lengths) - 1), np.int64)
    rows, first = np.arange(len(shared)), 0
    shortest = np.minimum(lengths[1:], lengths[:-1])
    while len(rows):
        change = _panel(ids, begins[rows], lengths[rows], first) != _panel(ids, begins[rows + 1], lengths[rows + 1], first)
        started = np.logical_or.accumulate(change.reshape(-1, PANEL, 2).any(2), axis=1)
        shared[rows] = np.minimum(first + (~started).sum(1), shortest[rows])
        first += PANEL
        rows = rows[shared[rows] == first]
    return shared


def shard_nodes(rows: pd.DataFrame, shard: int, before: np.ndarray, within: np.ndarray) -> Iterator[pd.DataFrame]:
    """All nodes of one shard, deepest first. For every shard, ``before`` is the number of
    turns that its first row shares with the last row of the shard before (-1: none) and
    ``within`` the number that all its rows share. A node that another shard has part of
    gets the number of the shard it starts in."""
    lengths = rows["words"].map(len).to_numpy(np.int64)
    begins = np.cumsum(lengths) - lengths
    ids = np.concatenate([*rows["ids"], np.zeros(2, np.int64)]).astype(np.int64).reshape(-1, 2)
    words = np.concatenate([*rows["words"], np.zeros(1, np.int64)]).astype(np.int64)
    order = sorted_rows(ids, begins, lengths)
    lengths, begins = lengths[order], begins[order]
    count, smallest = (rows[c].to_numpy(np.int64)[order] for c in ("n", "first"))
    ends = rows["ends"].to_numpy()[order]
    left, right = int(before[shard]), int(before[shard + 1])
    passed = np.minimum(before[:shard], within[:shard])  # turns of nodes that pass through a whole shard
    shared = np.concatenate([[left], shared_turns(ids, begins, lengths), [right]])
    leaf = (shared[1:] < lengths).astype(np.int64)
    shared = shared[:-1]
    by_length = np.argsort(-lengths, kind="stable")
    below, opened = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)  # savings and children by first row
    children, child_rows = None, None
    for depth in range(int(lengths.max()), -1, -1):
        alive = np.sort(by_length[:np.searchsorted(-lengths[by_length], -depth, "right")])
        new = shared[alive] < depth
        new[0] = True
        starts = np.flatnonzero(new)
        at = alive[starts]
        n = np.add.reduceat(count[alive], starts)
        said = words[begins[at] + depth - 1] if depth else np.zeros(len(at), np.int64)
        begun_in = np.full(len(at), -1)
        if depth <= right and alive[-1] == len(rows) - 1:
            begun_in[-1] = shard
        if depth <= left and alive[0] == 0:
            begun_in[0] = np.flatnonzero(passed < depth)[-1]
        own = np.where(begun_in < 0, (n - 1) * said, 0)
        found = pd.DataFrame({
            "conv_id": np.minimum.reduceat(smallest[alive], starts), "depth": depth, "parent_conv_id": _NO_ID, "n_convs": n,
            "n_children": np.add.reduceat(opened[alive], starts), "n_leaves": np.add.reduceat(leaf[alive], starts),
            "saved_tokens": np.add.reduceat(below[alive], starts) + own,
            "ends_sha256": np.where(lengths[at] == depth, ends[at], None), "words": said, "shard": begun_in, "parent_shard": -1})
        if children is not None:
            parent = np.searchsorted(at, child_rows, "right") - 1
            yield children.assign(parent_conv_id=found["conv_id"].to_numpy()[parent], parent_shard=begun_in[parent])
        below[at] += own
        opened[:] = 0
        opened[at[shared[at] < depth]] = 1
        children, child_rows = found, at
    yield children


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows (ids, words, id) to one row for each run of up to CHUNK_IDS equal conversations."""
    for batch in batches:
        keys = [a.tobytes() for a in batch["ids"]]
        runs = [list(g) for _, g in groupby(range(len(keys)), keys.__getitem__)]
        runs = [run[k:k + CHUNK_IDS] for run in runs for k in range(0, len(run), CHUNK_IDS)]
        member = batch["id"].to_numpy()
        yield pd.DataFrame({"ids": batch["ids"].iloc[[r[0] for r in runs]].to_numpy(), "words": batch["words"].iloc[[r[0] for r in runs]].to_numpy(),
                            "first": [member[r[0]] for r in runs], "last": [member[r[-1]] for r in runs], "n": [len(r) for r in runs],
                            "text": [",".join("" if i == _NO_ID else str(i) for i in member[r]) for r in runs]})


def _hashed_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of equal conversations, in order, to one row each with the hash of all ids."""
    key, kept, digest = None, None, None

    def done() -> pd.DataFrame:
        return pd.DataFrame([{**kept, "ends": digest.hexdigest()}])

    for batch in batches:
        closed = []
        for row in batch.to_dict("records"):
            if (found := row["ids"].tobytes()) == key:
                digest.update(f",{row['text']}".encode())
                kept["n"] += row["n"]
            else:
                if key is not None:
                    closed.append(done())
                key, kept, digest = found, {c: row[c] for c in ("ids", "words", "first", "n")}, hashlib.sha256(row["text"].encode())
        if closed:
            yield pd.concat(closed)
    if key is not None:
        yield done()


def distinct_conversations(turns: DataFrame, everyone: DataFrame) -> DataFrame:
    """Each turn sequence once: turn ids, words of each turn, number of conversations, the
    smallest id and a hash of all ids. Equal conversations, however many, are sorted in
    ranges and reach the task that hashes them as a few long texts."""
    whole = (turns.select("id", F.struct("turn", "a", "b", "words").alias("said"))
             .unionByName(everyone.select("id").distinct(), allowMissingColumns=True)
             .groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"))
             .select(F.coalesce("id", F.lit(int(_NO_ID))).alias("id"), F.flatten(F.transform("said", lambda s: F.array(s["a"], s["b"]))).alias("ids"),
                     F.transform("said", lambda s: s["words"]).alias("words")))
    runs = (stored(whole).repartitionByRange("ids", "id").sortWithinPartitions("ids", "id")
            .mapInPandas(_joined_ids, "ids array<long>, words array<long>, first long, last long, n long, text string"))
    return (runs.repartition("ids").sortWithinPartitions("ids", "first", "last")
            .mapInPandas(_hashed_ids, "ids array<long>, words array<long>, first long, n long, ends string"))


def _completed(parts: pd.DataFrame) -> pd.DataFrame:
    """Nodes that lie in several shards, with what they save among each other added up."""
    parts = parts.sort_values("depth", ascending=False, ignore_index=True)
    at = {key: i for i, key in enumerate(zip(parts["shard"], parts["depth"]))}
    parent = [at.get(key, -1) for key in zip(parts["parent_shard"], parts["depth"] - 1)]
    own = ((parts["n_convs"] - 1) * parts["words"]).tolist()
    for i, p in enumerate(parent):
        if p >= 0:
            own[p] += own[i]
    conv = parts["conv_id"].to_numpy()
    return parts.assign(saved_tokens=parts["saved_tokens"] + own, parent_conv_id=[conv[p] if p >= 0 else _NO_ID for p in parent])


def prefix_trie(turns: DataFrame, everyone: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns``, the empty one included.

    conv_id is the smallest id that begins with the prefix, parent_conv_id that of the
    prefix one turn shorter, n_convs how many begin with it, n_children how many
    prefixes are one turn longer, n_leaves how many below it (or itself) have none.
    saved_tokens adds up, for it and all longer ones, the words of the last turn times
    the conversations after the first. ends_sha256 hashes the ids, ascending and joined by
    commas, of the conversations that consist of just this prefix.

    Turns are ordered by ``turn_col``, nulls first, then by a hash of role and text; null
    roles and texts count as empty, repeated rows as turns of their own. Turns are told apart by 128 bits of hash. Rows
    without id are one conversation, which comes last. ``everyone`` may name
    conversations that have no turn. Without any conversation there is no node. One
    conversation's turn ids must fit in a row; its texts are never put together.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    said = turns.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("a"),
                        F.xxhash64(F.lit("again"), role, text).alias("b"),
                        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    known = said.select("id") if everyone is None else everyone.select(F.col(id_col).cast("long").alias("id"))
    shards = stored(stored(distinct_conversations(said, known)).repartitionByRange("ids").withColumn("shard", F.spark_partition_id()))

    edges = shards.groupBy("shard").agg(F.min("ids").alias("low"), F.max("ids").alias("high"))
    shared = F.udf(lambda a, b: next((i for i in range(0, min(len(a), len(b)), 2) if a[i:i + 2] != b[i:i + 2]), min(len(a), len(b))) // 2
                   if a is not None else -1, "long")
    met = sorted(edges.select("shard", shared(F.lag("high").over(Window.orderBy("shard")), F.col("low")).alias("before"),
                              shared("low", "high").alias("within")).collect())  # one row per shard
    numbers = {r.shard: i for i, r in enumerate(met)}
    before, within = np.array([*(r.before for r in met), -1]), np.array([r.within for r in met])

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if held:
            yield from shard_nodes(pd.concat(held, ignore_index=True), numbers[TaskContext.get().partitionId()], before, within)

    found = stored(shards.select("ids", "words", "first", "n", "ends").mapInPandas(nodes, NODE))
    parts = (found.where("shard >= 0").groupBy("shard", "depth")
             .agg(*[F.min(c).alias(c) for c in ("conv_id", "parent_conv_id", "ends_sha256", "words", "parent_shard")],
                  *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).select(found.columns))
    # at most one row for each turn that two neighbouring shards share
    spread = join_side(parts.groupBy().applyInPandas(_completed, NODE))
    above = spread.select(F.col("shard").alias("parent_shard"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("known"))
    inner = (found.where("shard < 0").join(above, ["parent_shard", "depth"], "left")
             .withColumn("parent_conv_id", F.coalesce("known", "parent_conv_id")).select(found.columns))

    def id_of(c: str) -> Column:
        return F.nullif(F.col(c), F.lit(int(_NO_ID))).alias(c)

    return inner.unionByName(spread).select(
        id_of("conv_id"), "depth", id_of("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
