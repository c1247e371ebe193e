"""Removal of repeated passages against comparing all windows. All texts are made up for the test."""

import random
from collections import Counter

import numpy as np

from riskframe.llm.substrings import recompressed, without_repeats


def plain(rows, window):
    """Kept words of each (id, text), with every window looked up in a dictionary."""
    first = {}
    for id_, text in rows:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, (True, 0)), (id_ is None, id_ or 0))
    out = Counter()
    for id_, text in rows:
        words = (text or "").split()
        gone = {j for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < (id_ is None, id_ or 0) for j in range(i, i + window)}
        out[id_, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)] += 1
    return out


def test_matches_comparing_all_windows(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (19, 20, 21, 35, 60, 200)] + [["again"] * 90, ["one", "two", "three"] * 30]
    rows = []
    for i in range(300):
        words = []
        for _ in range(rng.randrange(5)):
            passage = rng.choice(passages)
            a = rng.randrange(3)
            words += [rng.choice(vocabulary) for _ in range(rng.randrange(30))] + passage[a:len(passage) - rng.randrange(3)]
        rows.append((i, "\n ".join(words)))
    rows += [(400, rows[7][1]), (400, rows[8][1]), (401, rows[7][1].replace("\n", "")), (402, None), (403, ""), (404, " \t"), (None, rows[9][1]),
             (None, "only here " * 15), (None, "only here " * 15), (405, "x" * 100_000), (405, "x" * 100_000), (406, "é ß " * 40), (407, "é ß " * 41)]
    rng.shuffle(rows)
    # columns named like those that the operator makes
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id int, text string, runs string, id int")
    found = without_repeats(docs, window=20)
    assert found.columns == [*docs.columns, "n_words", "n_removed", "kept_text"]
    want = plain([(i, t.replace(" ", "_") if t else t) for i, t in rows], 20)
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text.replace(" ", "_")) for r in found.collect()) == want


def test_passages_have_the_same_symbols_wherever_they_stand():
    rng = np.random.default_rng(2)
    passage = rng.integers(1, 50, 60).astype(np.uint64)
    inside = []
    for n in (1, 7, 30):
        words = np.concatenate([[0], rng.integers(1, 50, n), passage, rng.integers(1, 50, n), [0]]).astype(np.uint64)
        symbol, low, high = recompressed(words, np.array([0, len(words) - 1]))
        at = (low > n) & (high <= n + 61)
        inside.append(list(zip(symbol[at], low[at] - n, high[at] - n)))
    assert inside[0] == inside[1] == inside[2] and len(inside[0]) > 3


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
