"""Removal of passages that an earlier document has word for word.

Long repeats are found by recompression. Round after round, runs of one symbol and pairs
of symbols are named, starting from words. A name is a hash of what it stands for, and a
symbol's hash decides on which side it may be joined, so all tasks give the same names
without exchanging them. Equal passages therefore have equal symbols inside, whatever
stands around them. Each symbol keeps the words on which its name depends: a passage
that holds all of them holds the symbol wherever it occurs.

A passage with a symbol that only one document has can't be repeated. What is left,
little more than the true repeats, is verified by hashes of whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from riskframe.llm.storage import stored
from riskframe.session import work_dir

ROUNDS = 7
# Rounds that name runs before pairs. Later ones leave runs as they are: two equal symbols
# are never joined, and each naming of runs makes symbols depend on more words around them.
RUN_ROUNDS = (0,)
# Symbols of more words are not joined further.
SYMBOL_WORDS = 16
# Words that are laid out at a time; a longer document is one batch by itself.
BATCH_WORDS = 1 << 18
# Passages by document are broadcast up to this size, and shuffled with the texts beyond it.
BROADCAST_BYTES = 32_000_000
_NO_ID = np.iinfo(np.int64).max


def _named(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    h = a * np.uint64(0x9E3779B185EBCA87) + b
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with one 0 before each text and at the end, and the places of
    these barriers. Words end at ASCII white space."""
    parts, bars, at = [], [0], 1
    for text in texts:
        words = (text or "").encode().split()
        parts += [np.zeros(1, np.uint64), np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))]
        at += len(words) + 1
        bars.append(at - 1)
    return np.concatenate([*parts, np.zeros(1, np.uint64)]), np.array(bars)


def _batches(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts by batches: number of the first text, word hashes, barriers. Only the
    texts of one batch are taken out of the Arrow column at a time."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size > 6 * BATCH_WORDS or i == len(texts) - 1:
            yield first, *_word_hashes(held)
            first, held, size = i + 1, [], 0


def recompressed(words: np.ndarray, bars: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after some rounds, and for each the range of words that determine it.
    Barriers are in no symbol; what depends on one has it in its range."""
    symbol, begin = words, np.arange(len(words))
    low, high = begin, begin + 1
    bar = np.zeros(len(words), bool)
    bar[bars] = True
    for r in range(rounds):
        if r in RUN_ROUNDS:
            at = np.flatnonzero(np.append(True, (symbol[1:] != symbol[:-1]) | bar[1:] | bar[:-1]))
            count = np.diff(at, append=len(symbol))
            last = at + count - 1
            # a run, of one too, depends on what ends it at either side
            low = np.minimum(low[at], low[np.maximum(at - 1, 0)])
            high = np.maximum(high[last], high[np.minimum(last + 1, len(symbol) - 1)])
            symbol = np.where(count > 1, _named(symbol[at], count.astype(np.uint64)), symbol[at])
            begin, bar = begin[at], bar[at]

        joins = ~bar & (np.diff(begin, append=len(words)) <= SYMBOL_WORDS)
        right = _named(symbol, np.uint64(r + 1)) >> np.uint64(63) == 1
        first = np.flatnonzero(joins[:-1] & joins[1:] & ~right[:-1] & right[1:])
        paired = np.zeros(len(symbol), bool)
        paired[first] = paired[first + 1] = True
        # one that found no partner depends on its neighbour at the side where it looked for one
        alone = joins & ~paired
        before, after = np.flatnonzero(alone & right), np.flatnonzero(alone & ~right)
        new_low, new_high = low.copy(), high.copy()
        new_low[before] = np.minimum(low[before], low[before - 1])
        new_high[after] = np.maximum(high[after], high[after + 1])
        new_low[first] = np.minimum(low[first], low[first + 1])
        new_high[first] = np.maximum(high[first], high[first + 1])
        symbol = symbol.copy()
        symbol[first] = _named(_named(symbol[first], np.uint64(7)), symbol[first + 1])
        kept = np.ones(len(symbol), bool)
        kept[first + 1] = False
        symbol, begin, low, high, bar = symbol[kept], begin[kept], new_low[kept], new_high[kept], bar[kept]
    return symbol[~bar], low[~bar], high[~bar]


def window_hashes(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """128 bits of hash for the window that begins at each word, by doubling."""
    found = []
    for seed in (np.uint64(1), np.uint64(2)):
        h, size = _named(words, seed), 1
        while size < window:
            step = min(size, window - size)
            h, size = _named(_named(h[:len(h) - step], seed), h[step:]), size + step
        found.append(h.view(np.int64))
    return found[0], found[1]


def _runs(flags: np.ndarray) -> np.ndarray:
    """Begins and ends of the runs of true flags, in turn."""
    return np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))


@F.pandas_udf(BinaryType())
def _possible(n_words: pd.Series, low: pd.Series, high: pd.Series, shared: pd.Series, window: pd.Series) -> pd.Series:
    """Runs of window begins whose symbols all occur in other documents too."""
    out = []
    for n, a, b, known, size in zip(n_words, low, high, shared, window):
        single = np.ones(len(a), bool)
        single[known if known is not None else []] = False
        first, last = np.maximum(b[single] - size, 0), np.minimum(a[single], n - size)
        ruled_out = np.zeros(n - size + 2, np.int64)
        np.add.at(ruled_out, first[first <= last], 1)
        np.add.at(ruled_out, last[first <= last] + 1, -1)
        runs = _runs(np.cumsum(ruled_out[:-1]) == 0)
        out.append(runs.astype("<i8").tobytes() if len(runs) else None)
    return pd.Series(out, dtype=object)


@F.pandas_udf(BinaryType())
def _covered(begins: pd.Series, window: pd.Series) -> pd.Series:
    """Runs of words that lie in a window with one of these begins."""
    out = []
    for found, size in zip(begins, window):
        found = np.sort(found)
        gap = np.flatnonzero(np.diff(found) > size)
        ends = np.column_stack([found[np.append(0, gap + 1)], found[np.append(gap, len(found) - 1)] + size])
        out.append(ends.astype("<i8").tobytes())
    return pd.Series(out, dtype=object)


def _beside(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``texts`` joined to packed runs of their documents. Only small runs are broadcast."""
    found = stored(found)
    size = found.agg(F.sum(F.octet_length("runs") + 64)).first()[0] or 0
    return texts.join(F.broadcast(found) if size <= BROADCAST_BYTES else found, ["id", "mark"], how)


def repeated_passages(texts: DataFrame, window: int) -> DataFrame:
    """(id, mark, runs): the words of each text (id, mark, text) that lie in a window which
    a text of smaller id has too. Texts without such words have no row."""
    spark, size = texts.sparkSession, F.lit(window)

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33  # tells texts apart in fewer bytes than id and mark
        for batch in batches:
            ids, marks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "mark"))
            for first, words, bars in _batches(batch.column("text")):
                symbol, low, high = recompressed(words, bars)
                of = np.searchsorted(bars, np.maximum(low, bars[0]), "right") - 1
                inside = (low > bars[of]) & (high <= bars[np.minimum(of + 1, len(bars) - 1)]) & (high - low <= window)
                symbol, low, high, of = (x[inside] for x in (symbol, low, high, of))
                cuts = np.searchsorted(of, np.arange(len(bars)))
                rows = []
                for i, (a, b) in enumerate(pairwise(bars)):
                    mine = slice(cuts[i], cuts[i + 1])
                    rows.append((b - a - 1, xxhash.xxh3_128_digest(words[a + 1:b].tobytes()), symbol[mine].view(np.int64),
                                 (low[mine] - a - 1).astype(np.int32), (high[mine] - a - 1).astype(np.int32)))
                yield pa.record_batch([*(pa.array(c, t) for c, t in zip(zip(*rows), kinds)), pa.array(ids[first:first + len(rows)]),
                                       pa.array(marks[first:first + len(rows)]), pa.array(np.arange(row, row + len(rows)))],
                                      names=["n_words", "sequence", "symbols", "low", "high", "id", "mark", "row"])
                row += len(rows)

    kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]
    path = work_dir(spark, "symbols")
    (texts.mapInArrow(symbols, "n_words long, sequence binary, symbols array<long>, low array<int>, high array<int>, id long, mark long, row long")
     .where(F.col("n_words") >= window).write.option("compression", "zstd").parquet(path))
    parsed = spark.read.parquet(path)

    # Of equal texts only the first is searched: it stands for all, and the others go as a whole.
    firsts = stored(parsed.groupBy("sequence").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    again = stored(parsed.select("id", "mark", "sequence", "n_words").join(firsts, "sequence").where("id > first").distinct())
    searched = parsed.join(again, ["id", "mark"], "left_anti")

    listed = searched.select("id", "row", F.posexplode("symbols").alias("nth", "symbol"))
    # Stored, so that the join is dealt by itself and a symbol of very many documents is split over tasks.
    shared = stored(listed.groupBy("symbol").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("symbol"))
    known = listed.join(shared, "symbol").groupBy("row").agg(F.collect_list("nth").alias("shared"))
    possible = (searched.select("id", "mark", "row", "n_words", "low", "high").join(known, "row", "left")
                .select("id", "mark", _possible("n_words", "low", "high", "shared", size).alias("runs"))
                .where("runs is not null").dropDuplicates(["id", "mark"]))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.frombuffer(r.as_py(), "<i8") for r in batch.column("runs")]
            named = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "mark")]
            for first, words, bars in _batches(batch.column("text")):
                a, b = window_hashes(words, window)
                begins = [np.concatenate([np.arange(x, y) for x, y in r.reshape(-1, 2)]) for r in runs[first:first + len(bars) - 1]]
                counts = [len(x) for x in begins]
                at = np.concatenate([x + bar + 1 for x, bar in zip(begins, bars)])
                ids, marks = (np.repeat(c[first:first + len(begins)], counts) for c in named)
                yield pa.record_batch([pa.array(c) for c in (a[at], b[at], ids, marks, np.concatenate(begins))],
                                      names=["a", "b", "id", "mark", "begin"])

    # Hashed again for the join below: that takes less than to keep all windows.
    verified = _beside(texts, possible, "inner").mapInArrow(windows, "a long, b long, id long, mark long, begin long")
    first = stored(verified.groupBy("a", "b").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last"))
    found = verified.join(first, ["a", "b"]).where("id > first").groupBy("id", "mark").agg(F.collect_list("begin").alias("begins"))
    whole = again.select("id", "mark", F.array(F.lit(0).cast("long"), "n_words").alias("ends"))
    return found.select("id", "mark", _covered("begins", size).alias("runs")).unionByName(
        whole.select("id", "mark", _packed("ends").alias("runs")))


@F.pandas_udf(BinaryType())
def _packed(numbers: pd.Series) -> pd.Series:
    return numbers.map(lambda x: np.asarray(x, "<i8").tobytes())


def without_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``: the words that are left,
    joined by one space, after all words went that lie in a window of so many words
    which a document of smaller id has too.

    Windows are judged on the texts as given. Null and empty texts have no words and
    keep an empty text. Rows without id come after all others; rows that share an id, or
    both have none, take nothing from each other. Columns of the result's names are replaced.
    """
    mark = F.xxhash64(text_col)  # tells rows that share an id apart
    id_ = F.coalesce(F.col(id_col).cast("long"), F.lit(int(_NO_ID)))
    runs = repeated_passages(docs.select(id_.alias("id"), mark.alias("mark"), F.col(text_col).alias("text")), window)

    @F.arrow_udf("struct<n_words long, n_removed long, kept_text string>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        all_, gone, kept_text, ends_at = [], [], bytearray(), [0]  # one buffer: many long texts come at a time
        for text, packed in zip(texts, runs):
            words = (text.as_py() or "").encode().split()
            kept = words
            if packed.is_valid:
                ends = [0, *np.frombuffer(packed.as_py(), "<i8").tolist(), len(words)]
                kept = [w for a, b in zip(ends[::2], ends[1::2]) for w in words[a:b]]
            all_.append(len(words))
            gone.append(len(words) - len(kept))
            kept_text += b" ".join(kept)
            ends_at.append(len(kept_text))
        left = pa.StringArray.from_buffers(len(texts), pa.py_buffer(np.array(ends_at, np.int32)), pa.py_buffer(kept_text))
        return pa.StructArray.from_arrays([pa.array(all_, pa.int64()), pa.array(gone, pa.int64()), left],
                                          names=["n_words", "n_removed", "kept_text"])

    others = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed", "kept_text")]
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), id_.alias("id"), mark.alias("mark"), F.col(text_col).alias("text"))
    return (_beside(keyed, runs, "left").select("row", cut("text", "runs").alias("cut"))
            .select("row.*", "cut.n_words", "cut.n_removed", "cut.kept_text"))
