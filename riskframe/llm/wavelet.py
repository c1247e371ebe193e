"""Token ids stored as wavelet matrices, one compressed file per shard.

A wavelet matrix keeps the ids' bits in planes, highest bit first. Below each plane
the ids are dealt stably into those with bit 0 and those with bit 1. Counts of ones
before every block of a plane answer rank and select in place, so a stored shard
gives the id at a position, how often an id occurs and where, without being unpacked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.storage import running_starts
from riskframe.llm.tokens import text_encoder

SHARD_TOKENS = 1 << 20
BLOCK_BYTES = 64


@dataclass
class WaveletMatrix:
    """``planes``: packed bits, highest bit first. ``zeros``: 0 bits in each plane.
    ``ranks``: ones before every block of 64 bytes of each plane."""
    size: int
    planes: list[np.ndarray]
    zeros: list[int]
    ranks: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes, zeros, ranks = [], [], []
        for shift in range(width - 1, -1, -1):
            ones = (ids >> shift & 1).astype(bool)
            plane = np.packbits(ones)
            planes.append(plane)
            ranks.append(cls._block_ranks(plane))
            low, high = np.flatnonzero(~ones), np.flatnonzero(ones)  # places: faster than flags where bits vary
            zeros.append(len(low))
            below = np.empty_like(ids)
            np.take(ids, low, out=below[:len(low)], mode="clip")
            np.take(ids, high, out=below[len(low):], mode="clip")
            ids = below
        return cls(len(ids), planes, zeros, ranks)

    @staticmethod
    def _block_ranks(plane: np.ndarray) -> np.ndarray:
        counts = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK_BYTES), dtype=np.int64) \
            if len(plane) else np.zeros(0, np.int64)
        return np.concatenate([[0], np.cumsum(counts)]).astype("<i8")

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level][i >> 3]) >> (7 - (i & 7)) & 1

    def _ones(self, level: int, i: int) -> int:
        """Ones of a plane before position i."""
        plane, block = self.planes[level], (i >> 3) // BLOCK_BYTES
        whole = int(np.bitwise_count(plane[block * BLOCK_BYTES:i >> 3]).sum())
        rest = (int(plane[i >> 3]) >> (8 - (i & 7))).bit_count() if i & 7 else 0
        return int(self.ranks[level][block]) + whole + rest

    def _down(self, level: int, i: int, bit: int) -> int:
        ones = self._ones(level, i)
        return self.zeros[level] + ones if bit else i - ones

    def access(self, i: int) -> int:
        """The id at position i."""
        value = 0
        for level in range(len(self.planes)):
            bit = self._bit(level, i)
            value, i = 2 * value + bit, self._down(level, i, bit)
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        low, high = 0, end
        for level in range(len(self.planes)):
            bit = token >> (len(self.planes) - 1 - level) & 1
            low, high = self._down(level, low, bit), self._down(level, high, bit)
        return low, high

    def rank(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id before position ``end`` (default: in all)."""
        if token >> len(self.planes) or token < 0:
            return 0
        low, high = self._range(token, self.size if end is None else end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """Position of the k-th occurrence of an id, from 0."""
        if not 0 <= k < self.rank(token):
            raise IndexError(f"id {token} has no occurrence {k}")
        i = self._range(token, self.size)[0] + k
        for level in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - level) & 1
            i = self._find(level, i - self.zeros[level] if bit else i, bit)
        return i

    def _find(self, level: int, k: int, bit: int) -> int:
        """Position of the k-th bit of this value in a plane."""
        before = self.ranks[level]
        if not bit:
            before = np.minimum(np.arange(len(before)) * BLOCK_BYTES * 8, self.size) - before
        block = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK_BYTES:(block + 1) * BLOCK_BYTES])
        bits = bits[:self.size - block * BLOCK_BYTES * 8]
        return block * BLOCK_BYTES * 8 + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def to_array(self) -> np.ndarray:
        """All ids in their first order, lowest plane first."""
        width = len(self.planes)
        ids = np.zeros(self.size, np.uint16 if width <= 16 else np.uint32)
        for level in range(width - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.size).astype(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~ones)] = ids[:self.zeros[level]]
            above[np.flatnonzero(ones)] = ids[self.zeros[level]:] | (1 << (width - 1 - level))
            ids = above
        return ids.astype("<u4")


# One row is one shard. part and part_start place it: shards of a part follow each
# other, and parts follow each other by number.
SHARD_SCHEMA = T.StructType([
    T.StructField("part", T.IntegerType()), T.StructField("part_start", T.LongType()),
    T.StructField("n_tokens", T.LongType()), T.StructField("doc_ids", T.ArrayType(T.LongType())),
    T.StructField("doc_tokens", T.ArrayType(T.LongType())), T.StructField("zeros", T.ArrayType(T.LongType())),
    T.StructField("planes", T.ArrayType(T.BinaryType())), T.StructField("ranks", T.ArrayType(T.BinaryType()))])


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                       shard_tokens: int = SHARD_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents in ascending id order and write one file per shard below ``path``.

    Each document ends with ``end_id``; a null text is that id alone. Null ids come
    first. Rows with equal ids follow by a hash of the text; repeated rows stay. A shard is closed once it holds
    ``shard_tokens`` ids and keeps documents whole. An empty table gives no shard.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        keys, ids, held = [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(ids))
            row = {"part": part, "part_start": start, "n_tokens": held, "doc_ids": keys,
                   "doc_tokens": [len(x) for x in ids], "zeros": matrix.zeros,
                   "planes": [x.tobytes() for x in matrix.planes], "ranks": [x.tobytes() for x in matrix.ranks]}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        arrow = pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
                           ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                           ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
                           ("ranks", pa.list_(pa.binary()))])
        for batch in batches:
            for key, found in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1), end_id)):
                keys.append(key)
                ids.append(found)
                held += len(ids[-1])
                if held >= shard_tokens:
                    yield shard()
                    start, keys, ids, held = start + held, [], [], 0
        if keys:
            yield shard()

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(shards, SHARD_SCHEMA)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def matrix_of(row) -> WaveletMatrix:
    """The wavelet matrix of one stored shard (a row with n_tokens, zeros, planes and ranks)."""
    return WaveletMatrix(row["n_tokens"], [np.frombuffer(x, np.uint8) for x in row["planes"]], list(row["zeros"]),
                         [np.frombuffer(x, "<i8") for x in row["ranks"]])


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files below ``path``: doc_id, ``start`` (ids of all documents
    before it), n_tokens and ``ids`` (little-endian unsigned 32-bit), unpacked shard by shard."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    starts = running_starts(totals, "part", "total", "before")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids, sizes = matrix_of(row).to_array(), np.array(row["doc_tokens"])
                ends = np.cumsum(sizes)
                yield pa.record_batch([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + row["part_start"] + ends - sizes),
                    pa.array(sizes), pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, sizes)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return (shards.join(F.broadcast(starts), "part")  # one row per partition of the writing job
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))
