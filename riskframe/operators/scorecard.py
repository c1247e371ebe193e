"""A scorecard: every model input in bins, each with points that add up to a log-odds of risk.

Numeric inputs start from tenths of the training rows. Neighbouring bins are merged until
their weight of evidence rises or falls throughout, so that more of an input always
means more risk or always less; text values and nulls keep bins of their own. A logistic
regression on the weights of evidence gives each input its coefficient.

The driver handles counts by bin only. Scoring is a projection of built-in expressions.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace
from fractions import Fraction
from math import log

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import nan_to_null, sigmoid
from riskframe.operators import input_bins, training
from riskframe.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from riskframe.operators.preprocess import MAX_CATEGORIES
from riskframe.session import partitions_for, stored

INPUTS = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
INTERCEPT = "intercept"
FIT_ROWS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class Bin:
    """Rows of one input with values above ``lower`` and up to ``upper`` (None: open), with
    one text, or without a value."""
    column_name: str
    bin: str
    lower: float | None
    upper: float | None
    row_count: int | None
    high_risk: int | None
    woe: float | None
    points: float = 0.0


BIN_SCHEMA = ("column_name STRING, bin STRING, lower DOUBLE, upper DOUBLE, row_count BIGINT, high_risk BIGINT, "
              "woe DOUBLE, points DOUBLE")


def _evidence(low: int, high: int, all_low: int, all_high: int) -> tuple[float, float]:
    """Weight of evidence and information value of a bin; a count of 0 is taken as 0.5."""
    g, b = max(low, 0.5) / all_low, max(high, 0.5) / all_high
    return log(g / b), (g - b) * log(g / b)


def monotone_runs(counts: list[tuple[int, int]], all_low: int, all_high: int) -> list[tuple[int, int]]:
    """Merge neighbouring bins, given as rows labelled 0 and 1, into runs (start, end) whose
    weight of evidence strictly rises or strictly falls, with the highest information value.

    Whether a run may follow depends on the run before it alone, so the best merging that
    ends in a run builds on the best ones that end where it starts.
    """
    n, choices = len(counts), []
    for rising in (True, False):
        best: dict[tuple[int, int], tuple[float, Fraction, list[tuple[int, int]]]] = {}
        for end in range(1, n + 1):
            for start in range(end):
                low, high = (sum(c[k] for c in counts[start:end]) for k in (0, 1))
                odds = Fraction(max(2 * low, 1), max(2 * high, 1))  # exact, so that equal evidence is never a rise
                before = [b for (_, e), b in best.items() if e == start and (b[1] < odds if rising else b[1] > odds)]
                if start == 0 or before:
                    value, _, runs = max(before, key=lambda b: b[0]) if start else (0.0, odds, [])
                    best[start, end] = value + _evidence(low, high, all_low, all_high)[1], odds, [*runs, (start, end)]
        choices += [b for (_, e), b in best.items() if e == n]
    return max(choices, key=lambda b: b[0])[2] if choices else []


def fit_bins(rows: DataFrame, label: str) -> list[Bin]:
    """Bins of every input over featured rows with a 0/1 ``label``, without points."""
    rows = input_bins.inputs(rows.where(F.col(label).isin(0, 1)), [(F.col(label) == 1).alias("_high")])
    edges = input_bins.tenths(rows)
    found = (input_bins.bin_counts(rows, edges, "_high")
             .select("column_name", "bin", (F.col("row_count") - F.col("flagged")).alias("low"), F.col("flagged").alias("high"))
             .limit(MAX_CATEGORIES + 1).collect())
    if len(found) > MAX_CATEGORIES:
        raise ValueError(f"the inputs have more than {MAX_CATEGORIES} bins: a text column is no category")
    counts = {(r["column_name"], r["bin"]): (r["low"], r["high"]) for r in found}
    all_low, all_high = (sum(c[k] for (name, _), c in counts.items() if name == INPUTS[0]) for k in (0, 1))
    if not all_low or not all_high:
        raise ValueError("a scorecard needs training rows of both labels")

    def one(name: str, bin_: str, low: int, high: int, lower: float | None = None, upper: float | None = None) -> Bin:
        return Bin(name, bin_, lower, upper, low + high, high, _evidence(low, high, all_low, all_high)[0])

    bins = []
    for name in INPUTS:
        tenths = sorted(int(b) for c, b in counts if c == name and b != "null") if name in NUMERIC_FEATURES else []
        runs = monotone_runs([counts[name, str(k)] for k in tenths], all_low, all_high)
        for number, (start, end) in enumerate(runs):
            low, high = (sum(counts[name, str(k)][i] for k in tenths[start:end]) for i in (0, 1))
            bins.append(one(name, str(number), low, high, edges[name][tenths[start - 1]] if start else None,
                            edges[name][tenths[end - 1]] if end < len(tenths) else None))
        bins += [one(name, b, *counts[c, b]) for c, b in sorted(counts) if c == name and (b == "null" or name in CATEGORICAL_FEATURES)]
    return bins


class Scorecard:
    """Bins with their points, and the intercept."""

    def __init__(self, bins: list[Bin], intercept: float = 0.0):
        self.bins, self.intercept = bins, intercept

    def _of_row(self, name: str, what: str) -> Column:
        """``what`` (woe or points) of the bin of a row's value; 0 where no bin holds it."""
        own = [b for b in self.bins if b.column_name == name]
        missing = next((getattr(b, what) for b in own if b.bin == "null"), 0.0)
        own = [b for b in own if b.bin != "null"]
        if name in NUMERIC_FEATURES:
            value = F.round(nan_to_null(F.col(name).cast("double")), 4)
            cuts = [b.upper for b in own if b.upper is not None]
            place = F.size(F.filter(F.lit(cuts), lambda cut: cut < value)) if cuts else F.lit(0)
        else:
            value = F.col(name)
            place = F.array_position(F.lit([b.bin[1:] for b in own]), value).cast("int") - 1 if own else F.lit(0)
        known = F.coalesce(F.get(F.lit([float(getattr(b, what)) for b in own]), place), F.lit(0.0)) if own else F.lit(0.0)
        return F.when(value.isNull(), F.lit(float(missing))).otherwise(known)

    def evidence(self) -> Column:
        """Weights of evidence of a row's values, in the order of INPUTS."""
        return F.array(*[self._of_row(name, "woe") for name in INPUTS])

    def score(self, featured: DataFrame) -> DataFrame:
        """``featured`` with ``log_odds``, ``probability`` of high risk and ``prediction`` at 0.5."""
        total = F.lit(float(self.intercept))
        for name in INPUTS:
            total = total + self._of_row(name, "points")
        return (featured.withColumn("log_odds", total).withColumn("probability", sigmoid(F.col("log_odds")))
                .withColumn("prediction", (F.col("probability") > 0.5).cast("int")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the scorecard as a table at a new path: one row for each bin and one for the intercept."""
        rows = [astuple(b) for b in [*self.bins, Bin(INTERCEPT, INTERCEPT, None, None, None, None, None, self.intercept)]]
        spark.createDataFrame(rows, BIN_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        bins = [Bin(**r.asDict()) for r in spark.read.parquet(path).collect()]
        # Numeric bins are looked up by place.
        ordered = sorted((b for b in bins if b.column_name != INTERCEPT), key=lambda b: (b.lower is not None, b.lower or 0.0))
        return cls(ordered, next(b.points for b in bins if b.column_name == INTERCEPT))


def fit_scorecard(rows: DataFrame, label: str, penalty: training.Spec) -> Scorecard:
    """Bins and points from featured training rows with a 0/1 ``label``."""
    card = Scorecard(fit_bins(rows, label))
    vectors = stored(rows.select(array_to_vector(card.evidence()).alias(training.VEC), F.col(label).cast("double").alias(training.LABEL)))
    n = vectors.count()
    vectors = vectors.coalesce(partitions_for(rows.sparkSession, n, FIT_ROWS_PER_PARTITION)).persist(StorageLevel.MEMORY_AND_DISK)
    coefficients = dict(training.coefficient_table(training.fit(penalty, vectors, len(INPUTS), n), INPUTS))
    vectors.unpersist()
    return Scorecard([replace(b, points=coefficients[b.column_name] * b.woe) for b in card.bins], coefficients[INTERCEPT])
