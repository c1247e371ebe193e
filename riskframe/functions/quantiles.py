"""Exact quantiles without holding a column in one place.

The values wanted (those at ranks floor and ceil of (n - 1) p) lie in gaps between known
values, at first one gap for the whole column. While a gap holds more than ``limit``
values it is cut: a mergeable sketch proposes two values near each wanted rank, and exact
counts at and between all of them tell which one is a wanted value and in which smaller
gap the others lie. The proposed values leave the gap, so the search always ends, however
many rows share a value. What is left is sorted, each gap by itself.

A round takes one sketch for each gap and one count for all columns, whatever the number
of ranks, and shrinks gaps by about the sketch's accuracy: a trillion rows take a few rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values of a gap that one aggregation buffer may sort.
SORTED_VALUES = 250_000
SKETCH_ACCURACY = 10_000


@dataclass
class _Gap:
    column: str
    ranks: list[int]    # wanted 0-based ranks in the column
    before: int         # values of the column before the gap
    inside: int         # values in the gap: above low and below high
    low: float | None = None
    high: float | None = None


def placed(df: DataFrame, values: dict[str, Column], cuts: dict[str, list[float]], by: Column | None = None) -> DataFrame:
    """Rows ``n`` by ``column``, ``place`` among its sorted cuts and flag ``by``: place 0 is below
    the first cut, 1 at it, 2 between it and the second one, and so on; nulls have place -1.
    Each task counts its rows for all columns at once, so only counts are shuffled."""
    names = list(cuts)
    edges = [np.array(cuts[c], float) for c in names]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros((2, 2 * len(e) + 2), np.int64) for e in edges]
        for batch in batches:
            flag = batch.column(0).to_numpy(zero_copy_only=False)
            for column, e, n in zip(batch.columns[1:], edges, found):
                v = column.to_numpy(zero_copy_only=False)  # nulls become NaN
                place = np.searchsorted(e, v, "left") + np.searchsorted(e, v, "right") + 1
                if column.null_count:
                    place[column.is_null().to_numpy(zero_copy_only=False)] = 0
                n += np.bincount(place + flag * n.shape[1], minlength=n.size).reshape(n.shape)
        rows = [(name, place - 1, bool(flag), int(n[flag, place])) for name, n in zip(names, found) for flag, place in np.argwhere(n).tolist()]
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["column", "place", "by", "n"])

    flag = F.lit(False) if by is None else F.coalesce(by, F.lit(False))
    return (df.select(flag.cast("int").alias("by"), *[values[c].cast("double").alias(f"v{i}") for i, c in enumerate(names)])
            .mapInArrow(count, "column string, place long, by boolean, n long").groupBy("column", "place", "by").agg(F.sum("n").alias("n")))


def _proposals(df: DataFrame, values: dict[str, Column], gaps: list[_Gap], probs: list[list[float]], accuracy: int,
               kept: int) -> list[list[float]]:
    """Values near the shares ``probs`` of each gap. Tasks sort what they read and pass on every
    n-th value, about ``kept`` for each gap, so the sketch has few values to take in."""
    names = list({g.column: None for g in gaps})
    bounds = [(names.index(g.column), g.low, g.high, max(1, g.inside // kept)) for g in gaps]

    def every_nth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[] for _ in bounds]

        def thinned(i: int) -> pa.RecordBatch:
            v, step = np.sort(np.concatenate(held[i])), bounds[i][3]
            held[i] = []
            v = v[min(len(v) % step + step, len(v)) // 2::step]  # from the middle, so that errors of many tasks cancel out
            return pa.record_batch([pa.array(np.full(len(v), i, np.int32)), pa.array(v)], names=["gap", "value"])

        for batch in batches:
            columns = [c.drop_null().to_numpy(zero_copy_only=False) for c in batch.columns]
            for i, (of, low, high, _) in enumerate(bounds):
                v = columns[of]
                held[i].append(v if low is None and high is None else v[_inside(v, low, high)])
                if sum(map(len, held[i])) >= kept:
                    yield thinned(i)
        yield from (thinned(i) for i, parts in enumerate(held) if parts)

    found = (df.select(*[values[c].cast("double").alias(f"v{i}") for i, c in enumerate(names)])
             .mapInArrow(every_nth, "gap int, value double")
             .agg(*[F.percentile_approx(F.when(F.col("gap") == i, F.col("value")), p, accuracy).alias(f"b{i}") for i, p in enumerate(probs)]))
    return list(found.first())


def _inside(v: np.ndarray, low: float | None, high: float | None) -> np.ndarray:
    return (low is None or v > low) & (high is None or v < high)


def _left_over(df: DataFrame, values: dict[str, Column], gaps: list[_Gap]) -> DataFrame:
    """Number of the ``gap`` and ``value`` of every row that lies in one."""
    names = list({g.column: None for g in gaps})
    bounds = [(i, names.index(g.column), -np.inf if g.low is None else g.low, np.inf if g.high is None else g.high, g.low is None, g.high is None)
              for i, g in enumerate(gaps)]

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.drop_null().to_numpy(zero_copy_only=False) for c in batch.columns]
            for i, of, low, high, first, last in bounds:
                v = columns[of]
                v = v[(first | (v > low)) & (last | (v < high))]
                if len(v):
                    yield pa.record_batch([pa.array(np.full(len(v), i, np.int32)), pa.array(v)], names=["gap", "value"])

    return df.select(*[values[c].cast("double").alias(f"v{i}") for i, c in enumerate(names)]).mapInArrow(inside, "gap int, value double")


def _cut(gap: _Gap, cuts: list[float], counts: list[int], found: dict[tuple[str, int], float]) -> list[_Gap]:
    """The smaller gaps that hold wanted ranks, given the gap's values at and between ``cuts``.
    Ranks that fall on a cut are ``found``."""
    gaps, before, bounds = [], gap.before, [gap.low, *cuts, gap.high]
    for place, n in enumerate(counts):
        ranks = [r for r in gap.ranks if before <= r < before + n]
        if place % 2:
            found |= {(gap.column, r): cuts[place // 2] for r in ranks}
        elif ranks:
            gaps.append(_Gap(gap.column, ranks, before, n, bounds[place // 2], bounds[place // 2 + 1]))
        before += n
    return gaps


def order_statistics(df: DataFrame, values: dict[str, Column], ranks: dict[str, list[int]],
                     counts: dict[str, int], limit: int = SORTED_VALUES,
                     accuracy: int = SKETCH_ACCURACY) -> dict[tuple[str, int], float]:
    """Exact values at the given 0-based ranks of each column's non-null
    values (``counts`` holds the non-null counts)."""
    found: dict[tuple[str, int], float] = {}
    gaps = [_Gap(c, wanted, 0, counts[c]) for c, rs in ranks.items() if (wanted := sorted({r for r in rs if 0 <= r < counts[c]}))]
    margin = 2.0 / accuracy
    while wide := [g for g in gaps if g.inside > limit]:
        near = _proposals(df, values, wide, [
            [p for r in g.ranks for p in (max(0.0, (r - g.before) / g.inside - margin), min(1.0, (r - g.before + 1) / g.inside + margin))]
            for g in wide], accuracy, limit)
        proposed = [sorted({float(x) + 0.0 for x in b}) for b in near]
        cuts = {c: sorted({x for g, b in zip(wide, proposed) if g.column == c for x in [*b, g.low, g.high] if x is not None})
                for c in {g.column for g in wide}}
        counted: dict[str, dict[int, int]] = {c: {} for c in cuts}
        for r in placed(df, values, cuts).collect():
            counted[r["column"]][r["place"]] = r["n"]
        gaps = [g for g in gaps if g.inside <= limit]
        for g, b in zip(wide, proposed):
            first = 2 * cuts[g.column].index(b[0])
            gaps += _cut(g, b, [counted[g.column].get(first + k, 0) for k in range(2 * len(b) + 1)], found)
    if gaps:
        places = F.lit([[r - g.before for r in g.ranks] for g in gaps])[F.col("gap")]
        ordered = _left_over(df, values, gaps).groupBy("gap").agg(F.sort_array(F.collect_list("value")).alias("ordered"))
        for row in ordered.select("gap", F.transform(places, lambda r: F.get("ordered", r)).alias("at")).collect():
            g = gaps[row["gap"]]
            found |= {(g.column, r): v for r, v in zip(g.ranks, row["at"])}
    return found


def exact_quantiles(df: DataFrame, values: dict[str, Column], probs: list[float],
                    counts: dict[str, int]) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles at position (n - 1) p of each column's
    non-null values; None for a column without values."""
    places = {c: [(n - 1) * p for p in probs] for c, n in counts.items() if n}
    stats = order_statistics(df, values, {c: [r for x in xs for r in (math.floor(x), math.ceil(x))]
                                          for c, xs in places.items()}, counts)

    def at(c: str, x: float) -> float:
        low, high = stats[(c, math.floor(x))], stats[(c, math.ceil(x))]
        return low + (x - math.floor(x)) * (high - low)
    return {c: [at(c, x) for x in places[c]] if n else [None] * len(probs) for c, n in counts.items()}
