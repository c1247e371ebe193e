"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint holds, for each of 64 bits, whether most of a text's word shingles
have it in their hash. Texts link when their fingerprints differ in few bits.

To find the links, a fingerprint is cut into segments and filed under every value
in a small Hamming ball around each segment. Two fingerprints within the maximum
distance have a segment so close that both balls share a value, hence they meet in
a bucket, where their complete distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.storage import stored, unused_name

# Fingerprints that meet in one bucket and are compared in one task. Larger buckets
# are compared in pairs of blocks of half this size.
BUCKET_ROWS = 1 << 15


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """Fingerprint of a whole text as a signed 64-bit integer. A-Z count as lower case,
    words end at ASCII white space, shingles count as often as they occur. A shorter
    text is one shingle; a null text and one without words have fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first = [0, *(ends[:-1] + 1).tolist()]
    last = ends.tolist()[min(shingle_words, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(last), 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42)
                           for a, b in zip(first[k:k + (1 << 16)], last[k:k + (1 << 16)])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """``simhash`` of a text column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")
    return of(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def bucket_keys(print_: Column, max_bits: int, segments: int) -> Column:
    """The values under which a fingerprint is filed. Some segment of two linked ones
    differs in at most max_bits / segments bits; balls of half that radius then meet."""
    def around(segment: Column, ball: list[int]) -> Column:
        return F.transform(F.lit(ball), lambda flips: segment.bitwiseXOR(flips))

    nearest = max_bits // segments
    keys = []
    for s in range(segments):
        bits = range(64 * s // segments, 64 * (s + 1) // segments)
        ball = [_signed(sum(1 << b for b in flipped))
                for r in range((nearest + 1) // 2 + 1) for flipped in combinations(bits, r)]
        segment = print_.bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        keys.append(around(segment, ball))
    return F.concat(*keys)


def bucket_forest(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (member, first member) that connect what is within max_bits of each other,
    one for a member and not one for a pair. A print is compared with those not yet reached."""
    left, links = np.unique(prints).view(np.uint64), []
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count(left ^ reached.pop()) <= max_bits
            if near.any():
                reached += list(left[near])
                links += [(int(f), int(root)) for f in left[near].view(np.int64)]
                left = left[~near]
    return [(a, int(np.uint64(b).view(np.int64))) for a, b in links]


def linked_fingerprints(prints: DataFrame, max_bits: int = 4, segments: int = 2,
                        bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that connect all values of column ``fingerprint`` (distinct, not
    null) at most ``max_bits`` apart. A bucket of n values gives fewer than n links,
    whether or not all of them are close to each other."""
    def frame(linked: bool, key, a, b) -> pd.DataFrame:
        return pd.DataFrame({"linked": linked, "key": key, "a": a, "b": b})

    def compared(keys: np.ndarray, values: np.ndarray) -> Iterator[pd.DataFrame]:
        begins = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        sizes = np.diff(begins, append=len(keys))
        a, b = values[begins[sizes == 2]], values[begins[sizes == 2] + 1]
        near = np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits
        yield frame(True, 0, a[near], b[near])
        links = [x for i, n in zip(begins[sizes > 2], sizes[sizes > 2]) for x in bucket_forest(values[i:i + n], max_bits)]
        if links:
            yield frame(True, 0, *np.array(links).T)

    def within_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values, large = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            values = np.concatenate([values, batch["fingerprint"].to_numpy()])
            if large is not None:
                late = keys == large
                yield frame(False, keys[late], values[late], values[late])
                keys, values = keys[~late], values[~late]
            if len(keys):
                open_ = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on in the next batch
                yield from compared(keys[:open_], values[:open_])
                keys, values = keys[open_:], values[open_:]
            if len(keys) > bucket_rows:
                large = keys[0]
                yield frame(False, keys, values, values)
                keys, values = keys[:0], values[:0]
        yield from compared(keys, values)

    met = stored(prints.select("fingerprint", F.explode(bucket_keys(F.col("fingerprint"), max_bits, segments)).alias("key"))
                 .repartition("key").sortWithinPartitions("key")
                 .mapInPandas(within_buckets, "linked boolean, key long, a long, b long"))

    large = met.where("not linked").select("key", F.col("a").alias("fingerprint"))
    blocks = large.groupBy("key").agg(F.ceil(2 * F.count(F.lit(1)) / bucket_rows).alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    paired = (large.join(blocks, "key")
              .select("key", "fingerprint", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select("key", "fingerprint", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def between_blocks(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(bucket_forest(group["fingerprint"].to_numpy(), max_bits), columns=["a", "b"], dtype="int64")

    return met.where("linked").select("a", "b").union(
        paired.groupBy("key", "low", "high").applyInPandas(between_blocks, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                          text_col: str = "text", segments: int = 2, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (long) and ``component_id``,
    the smallest id that links of at most ``max_bits`` differing bits reach from it.

    Equal texts share a fingerprint and are compared once. Null and empty texts have
    fingerprint 0 and link like any other. A null id is kept and is never the
    smallest, unless its group has no other. Other columns are not read.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    found = connected_components(linked_fingerprints(distinct, max_bits, segments, bucket_rows))
    labelled = stored(distinct.join(found, distinct["fingerprint"] == found["node"], "left")
                      .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = stored(labelled.join(smallest, "root").select("fingerprint", "component_id"))
    return prints.join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with the first document of every near-duplicate group, by id (null last)
    and then a hash of the text. Of wholly repeated rows one stays."""
    key = unused_name(docs, "_key")
    keyed = docs.withColumn(key, F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"),
                                          F.xxhash64(text_col).alias("text")))
    groups = near_duplicate_groups(keyed, shingle_words, max_bits, key, text_col)
    first = groups.where(F.col(key) == F.col("component_id")).select(key).distinct()
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).drop(key)
