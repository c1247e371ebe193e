"""Packing of tokenized documents into training sequences of a fixed length.

Best-fit decreasing: a document longer than a sequence is first cut into full
sequences; the remainders, longest first, each go to the open sequence they fill
most tightly. A segment tree over remaining capacities finds that sequence.

Each scan task packs the documents it reads, a bounded number of tokens at a time,
so packing needs no shuffle and its memory does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskframe.llm.tokens import text_encoder

WINDOW_TOKENS = 2048
# Tokens of remainders that a task holds while it packs them together.
BUFFER_TOKENS = 1 << 22
# Pieces that leave a task at once. Each batch is copied several times on its way to Spark.
BATCH_PIECES = 512


class OpenSequences:
    """Open sequences by remaining capacity. Tree node i counts those below it."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._at: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, capacity: int, by: int) -> None:
        node = self._leaves + capacity
        while node:
            self._count[node] += by
            node >>= 1

    def put(self, capacity: int, sequence: int) -> None:
        self._at[capacity].append(sequence)
        self._add(capacity, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (capacity, sequence) of the least capacity that holds ``size``."""
        node = self._leaves + size
        if not self._count[node]:
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node + (not self._count[2 * node])
        capacity = node - self._leaves
        self._add(capacity, -1)
        return capacity, self._at[capacity].pop()


def best_fit(sizes: list[int], window: int) -> tuple[list[int], list[int], int]:
    """Sequence number and offset of each size (1 to ``window``), and the count of sequences."""
    sequence, offset, used = [0] * len(sizes), [0] * len(sizes), 0
    opened = OpenSequences(window)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        capacity, s = opened.take_tightest(sizes[i]) or (window, used)
        used += s == used
        sequence[i], offset[i] = s, window - capacity
        if capacity > sizes[i]:
            opened.put(capacity - sizes[i], s)
    return sequence, offset, used


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW_TOKENS, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text",
                   buffer_tokens: int = BUFFER_TOKENS) -> DataFrame:
    """One row per piece of a document: its id, ``start`` (the document's ids before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the
    end id), ``sequence_id`` and ``offset`` there.

    A null or empty text is its end id alone. A null id stays null, and repeated rows
    are packed each on their own. Other columns are not read. An empty table gives none.
    """
    id_field = docs.schema[id_col]
    schema = T.StructType([
        T.StructField(id_col, id_field.dataType), *(T.StructField(c, T.LongType()) for c in ("start", "length")),
        T.StructField("ids", T.BinaryType()),
        *(T.StructField(c, T.LongType()) for c in ("doc_tokens", "sequence_id", "offset"))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_id = text_encoder(tokenizer), TaskContext.get().partitionId() << 33
        id_type, rest, held = pa.int64(), [], 0

        def rows(pieces: list[tuple], sequences: list[int], offsets: list[int]) -> Iterator[pa.RecordBatch]:
            for i in range(0, len(pieces), BATCH_PIECES):
                part = slice(i, i + BATCH_PIECES)
                keys, starts, ids, totals = zip(*pieces[part])
                yield pa.record_batch([pa.array(keys, id_type), pa.array(starts, pa.int64()),
                                       pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                                       pa.array(totals, pa.int64()), pa.array(sequences[part], pa.int64()),
                                       pa.array(offsets[part], pa.int64())], names=schema.names)

        for batch in batches:
            id_type, full = batch.column(0).type, []
            for key, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1), end_id)):
                cut = len(ids) - len(ids) % window
                full += [(key, s, ids[s:s + window].tobytes(), len(ids)) for s in range(0, cut, window)]
                if cut < len(ids):
                    rest.append((key, cut, ids[cut:].tobytes(), len(ids)))
                    held += len(ids) - cut
                if len(full) >= BATCH_PIECES:
                    yield from rows(full, list(range(next_id, next_id + len(full))), [0] * len(full))
                    next_id, full = next_id + len(full), []
                if held >= buffer_tokens:
                    sequences, offsets, used = best_fit([len(p[2]) // 4 for p in rest], window)
                    yield from rows(rest, [next_id + s for s in sequences], offsets)
                    next_id, rest, held = next_id + used, [], 0
            if full:
                yield from rows(full, list(range(next_id, next_id + len(full))), [0] * len(full))
                next_id += len(full)
        if rest:
            sequences, offsets, _ = best_fit([len(p[2]) // 4 for p in rest], window)
            yield from rows(rest, [next_id + s for s in sequences], offsets)

    return docs.select(id_col, text_col).mapInArrow(pack, schema)
