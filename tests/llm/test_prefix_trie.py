"""The prefix trie against one built by plain recursion. All conversations are made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from riskframe.llm.prefix_trie import prefix_trie


def plain_trie(conversations):
    members = defaultdict(list)
    for id_, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(id_)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved, rows = Counter(), Counter(), Counter()
    for prefix in sorted(members, key=len, reverse=True):
        ids = sorted(members[prefix])
        leaves[prefix] += not children[prefix]
        saved[prefix] += (len(ids) - 1) * len(prefix[-1][1].split()) if prefix else 0
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(prefix))
        rows[ids[0], len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), children[prefix], leaves[prefix],
             saved[prefix], hashlib.sha256(ends.encode()).hexdigest()] += 1
        if prefix:
            leaves[prefix[:-1]] += leaves[prefix]
            saved[prefix[:-1]] += saved[prefix]
    return rows


@pytest.fixture(params=[1, 7])
def shards(request, spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(request.param == 1).lower())
    spark.conf.set("spark.sql.shuffle.partitions", str(request.param))
    yield request.param
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_matches_a_plain_trie(spark, shards):
    rng = random.Random(3)
    said = [("user", "hello there"), ("assistant", "hello"), ("user", ""), ("", "one two  three")]
    conversations = {i: [rng.choice(said) for _ in range(rng.choice([1, 2, 3, 9, 20]))] for i in range(150)}
    conversations |= {i: [said[0]] * 40 for i in range(200, 260)} | {300: [said[0]] * 400}
    turns = [(i, t, *turn, 1, "x") for i, all_ in conversations.items() for t, turn in enumerate(all_)]
    conversations[999] = []
    rng.shuffle(turns)
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, shard int, ids string")
    everyone = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert Counter(map(tuple, prefix_trie(rows, everyone).collect())) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, None, None), (1, 0, "user", "a b"), (2, 5, "", ""), (None, 1, "user", "x"), (3, 1, "user", "x"),
                                  (3, 1, "user", "x"), (4, 1, "user", "long " * 100_000)], "conv_id int, turn int, role string, text string")
    got = {tuple(r)[:7] for r in prefix_trie(rows).collect()}
    assert got == {(1, 0, None, 5, 3, 3, 1), (1, 1, 1, 2, 1, 1, 0), (1, 2, 1, 1, 0, 1, 0), (3, 1, 1, 2, 1, 1, 1), (3, 2, 3, 1, 0, 1, 0),
                   (4, 1, 1, 1, 0, 1, 0)}


def test_no_conversation_gives_no_node(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
