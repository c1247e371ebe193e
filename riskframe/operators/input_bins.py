"""Model inputs in bins, to compare two sets of rows: drift of a new batch against the
history, and how each bin of an input relates to the risk label.

Numeric inputs are cut at the tenths of a reference set, exactly; text inputs have a bin
for each value; nulls are a bin of their own. Rows are counted by (input, bin) with a
grouped aggregate that combines before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import nan_to_null
from riskframe.functions.quantiles import order_statistics, placed
from riskframe.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from riskframe.session import stored

WHOLE = ("tinyint", "smallint", "int", "bigint")


def _values() -> dict[str, Column]:
    return {c: F.round(nan_to_null(F.col(c).cast("double")), 4) for c in NUMERIC_FEATURES}


def inputs(featured: DataFrame, keep: list[Column]) -> DataFrame:
    """``keep`` and the model inputs with numbers as they are binned, stored: rounding costs
    more than all else that is done with a value, and every pass would do it again."""
    whole = {c for c, kind in featured.dtypes if kind in WHOLE}
    numbers = [(F.col(c).cast("double") if c in whole else v).alias(c) for c, v in _values().items()]
    return stored(featured.select(*keep, *numbers, *CATEGORICAL_FEATURES))


def tenths(rows: DataFrame) -> dict[str, list[float]]:
    """Nine edges for each numeric input of ``inputs``: edge k is the smallest value with at
    least k tenths of the non-null rows at or below it."""
    counts = rows.agg(*[F.count(c).alias(c) for c in NUMERIC_FEATURES]).first().asDict()
    ranks = {c: [-(-k * n // 10) - 1 for k in range(1, 10)] for c, n in counts.items() if n}
    found = order_statistics(rows, {c: F.col(c) for c in NUMERIC_FEATURES}, ranks, counts)
    return {c: [found[c, r] for r in ranks.get(c, [])] for c in NUMERIC_FEATURES}


def binned(featured: DataFrame, edges: dict[str, list[float]], keep: list[Column]) -> DataFrame:
    """``keep``, ``column_name`` and ``bin`` for every row, numeric input with ``edges`` and text
    input. A bin is the number of edges below the value, '=' and the text itself, or 'null'."""
    def number(value: Column, cuts: list[float]) -> Column:
        return F.size(F.filter(F.lit(cuts), lambda edge: edge < value)).cast("string") if cuts else F.lit("0")

    bins = {c: number(v, edges[c]) for c, v in _values().items() if c in edges}
    missing = {c: v.isNull() for c, v in _values().items()} | {c: F.col(c).isNull() for c in CATEGORICAL_FEATURES}
    bins |= {c: F.concat(F.lit("="), F.col(c)) for c in CATEGORICAL_FEATURES}
    return featured.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.when(missing[c], "null").otherwise(b).alias("bin"))
        for c, b in bins.items()])))


def bin_counts(rows: DataFrame, edges: dict[str, list[float]], flag: str) -> DataFrame:
    """``rows`` of ``inputs`` counted by ``column_name`` and ``bin`` as in ``binned``: all of them as
    ``row_count``, and those with a true ``flag`` as ``flagged``."""
    distinct = {c: sorted(set(e)) for c, e in edges.items()}
    below = F.create_map(*[x for c, cuts in distinct.items() for x in (  # edges below each place; repeated ones count again
        F.lit(c), F.array(*[F.lit(sum(e < cut for e in edges[c])) for cut in cuts], F.lit(len(edges[c]))))])
    numbers = placed(rows, {c: F.col(c) for c in edges}, distinct, F.col(flag)).select(
        F.col("column").alias("column_name"), F.when(F.col("place") < 0, "null").otherwise(
            F.get(below[F.col("column")], F.floor(F.col("place") / 2).cast("int")).cast("string")).alias("bin"), "by", "n")
    texts = binned(rows, {}, [F.col(flag).alias("by")]).groupBy("column_name", "bin", "by").agg(F.count(F.lit(1)).alias("n"))
    return numbers.unionByName(texts).groupBy("column_name", "bin").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("by"), F.col("n"))), F.lit(0)).alias("flagged"))


def _share(count: str, total: Column | int) -> Column:
    """Share of all rows, where no row counts as half a row."""
    return F.try_divide(F.greatest(F.col(count).cast("double"), F.lit(0.5)),
                        total if isinstance(total, Column) else F.lit(float(total)))


def population_stability(history: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per input: ``psi`` between the two sets of featured rows (null if one has no
    rows) and the null values on either side."""
    history, batch = (inputs(rows, [F.lit(new).alias("new")]) for rows, new in ((history, False), (batch, True)))
    counts = bin_counts(history.unionByName(batch), tenths(history), "new").select(
        "column_name", "bin", (F.col("row_count") - F.col("flagged")).alias("before"), F.col("flagged").alias("after"))
    p, q = _share("before", history.count()), _share("after", batch.count())
    nulls = F.col("bin") == "null"
    return counts.groupBy("column_name").agg(
        F.sum((q - p) * F.ln(q / p)).alias("psi"),
        F.coalesce(F.max(F.when(nulls, F.col("before"))), F.lit(0)).alias("history_nulls"),
        F.coalesce(F.max(F.when(nulls, F.col("after"))), F.lit(0)).alias("batch_nulls"))


def weight_of_evidence(labelled: DataFrame, label: str) -> DataFrame:
    """One row per input and bin of featured rows with a 0/1 label: its rows, those labelled
    1, the weight of evidence, and the input's information value on all its rows."""
    rows = inputs(labelled, [F.coalesce(F.col(label) == 1, F.lit(False)).alias("_high")])
    counts = (bin_counts(rows, tenths(rows), "_high").withColumnRenamed("flagged", "high_risk")
              .withColumn("_low", F.col("row_count") - F.col("high_risk")))
    of_column = Window.partitionBy("column_name")
    g = _share("_low", F.sum("_low").over(of_column))
    b = _share("high_risk", F.sum("high_risk").over(of_column))
    return (counts.withColumn("_g", g).withColumn("_b", b).withColumn("woe", F.ln(F.try_divide("_g", "_b")))
            .withColumn("information_value", F.sum((F.col("_g") - F.col("_b")) * F.col("woe")).over(of_column))
            .select("column_name", "bin", "row_count", "high_risk", "woe", "information_value"))
