"""The fitted preprocessing of model inputs: median imputation and standard
scaling of the numeric inputs, most-frequent imputation and one-hot encoding
of the categorical ones.

Fitting is one aggregate pass over the featured rows plus the exact median
search (``functions.quantiles``). For each numeric input it takes the median,
the non-null count, mean and squared deviations; the
statistics after imputation follow by merging the non-null group with the
imputed copies of the median (the pairwise variance update). Counts of each
categorical input's values give its mode, gaps and vocabulary.

The fitted preprocessor is a stock ``PipelineModel`` holding one
``SQLTransformer`` whose statement carries the fitted numbers as literals, so
Spark ML persistence saves and loads it and streaming jobs can apply it.
Applying it is a projection: no shuffle, no refit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import sql_double, sql_ident, sql_string
from riskframe.functions.quantiles import exact_quantiles
from riskframe.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES

FEATURES_COL = "features"
# Values of one text column that can become matrix columns.
MAX_CATEGORIES = 10_000


@dataclass
class NumericFit:
    name: str
    median: float
    filled: int
    mean: float
    scale: float


@dataclass
class CategoricalFit:
    name: str
    mode: str | None
    filled: int
    categories: list[str] = field(default_factory=list)


def _value(name: str, dtype: T.DataType):
    """A numeric input as double; NaN counts as missing."""
    v = F.col(name).cast("double")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        v = F.nanvl(v, F.lit(None).cast("double"))
    return v


def fit_statistics(df: DataFrame, numeric: list[str], categorical: list[str],
                   exact: bool = True, accuracy: int = 10_000) -> tuple[list[NumericFit], list[CategoricalFit]]:
    """All fitted numbers in one aggregate pass; a few values per column reach
    the driver. ``exact=False`` takes the median from a mergeable sketch with
    rank error at most 1 / ``accuracy`` for very large tables."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    values = {c: _value(c, df.schema[c].dataType) for c in numeric}
    for i, c in enumerate(numeric):
        v = values[c]
        if not exact:
            aggs.append(F.percentile_approx(v, 0.5, accuracy).cast("double").alias(f"med{i}"))
        aggs += [F.count(v).alias(f"c{i}"), F.avg(v).alias(f"mu{i}"), F.var_pop(v).alias(f"vp{i}"),
                 (F.min(v) == F.max(v)).alias(f"same{i}")]
    row = df.agg(*aggs).first()
    n = row["_n"]
    if exact and numeric:
        medians = exact_quantiles(df, values, [0.5], {c: row[f"c{i}"] for i, c in enumerate(numeric)})
    nums = []
    for i, c in enumerate(numeric):
        cnt = row[f"c{i}"]
        if not cnt:
            continue  # no value to fit: the column is left out of the matrix
        med = medians[c][0] if exact else float(row[f"med{i}"])
        mu, m2 = float(row[f"mu{i}"]), float(row[f"vp{i}"]) * cnt
        k = n - cnt
        delta = med - mu
        mean = mu + delta * k / n
        m2_all = m2 + delta * delta * cnt * k / n
        var = m2_all / n
        scale = var ** 0.5 if var > 0 else 1.0
        if row[f"same{i}"]:  # sums of equal values round; the column is constant all the same
            mean, scale = med, 1.0
        nums.append(NumericFit(c, med, k, mean, scale))
    return nums, fit_categories(df, categorical) if categorical else []


def fit_categories(df: DataFrame, columns: list[str]) -> list[CategoricalFit]:
    """Mode (the smallest of the most frequent values), gaps and sorted values of each text
    column. Values are counted by a shuffled aggregate, whatever their number. Each one
    becomes a matrix column, so more than MAX_CATEGORIES are an error, not a model."""
    values = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("value")) for i, c in enumerate(columns)])))
    counts = values.groupBy("i", "value").agg(F.count(F.lit(1)).alias("n")).persist()
    known = F.col("value").isNotNull()
    summary = {r["i"]: r for r in counts.groupBy("i").agg(
        F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value")))["value"].alias("mode"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("gaps"), F.count("value").alias("kinds")).collect()}
    for i, row in summary.items():
        if row["kinds"] > MAX_CATEGORIES:
            raise ValueError(f"column {columns[i]} has {row['kinds']} values; one-hot encoding takes at most {MAX_CATEGORIES}")
    found = counts.where(known).select("i", "value").collect()
    counts.unpersist()
    return [CategoricalFit(c, summary[i]["mode"] if i in summary else None, summary[i]["gaps"] if i in summary else 0,
                           sorted(r["value"] for r in found if r["i"] == i)) for i, c in enumerate(columns)]


class Preprocessor:
    """Fitted preprocessing: numbers, the feature names and the Spark stage."""

    def __init__(self, numeric: list[NumericFit], categorical: list[CategoricalFit],
                 model: PipelineModel | None = None, names: list[str] | None = None):
        self.numeric = numeric
        self.categorical = categorical
        self._model = model
        self._names = names

    # ---- fitted numbers as SQL -------------------------------------------

    def _expressions(self) -> list[tuple[str, str]]:
        out = []
        for f in self.numeric:
            x = f"CAST({sql_ident(f.name)} AS DOUBLE)"
            x = f"coalesce(nanvl({x}, CAST(NULL AS DOUBLE)), {sql_double(f.median)})"
            out.append((f"num__{f.name}", f"(({x} - {sql_double(f.mean)}) / {sql_double(f.scale)})"))
        for f in self.categorical:
            v = sql_ident(f.name)
            if f.mode is not None:
                v = f"coalesce({v}, {sql_string(f.mode)})"
            for cat in f.categories:
                out.append((f"cat__{f.name}_{cat}", f"(CASE WHEN {v} = {sql_string(cat)} THEN 1.0 ELSE 0.0 END)"))
        return out

    @property
    def feature_names(self) -> list[str]:
        if self._names is None:
            self._names = [n for n, _ in self._expressions()]
        return self._names

    @property
    def feature_inputs(self) -> list[str]:
        """The input that each matrix column comes from."""
        return [f.name for f in self.numeric] + [f.name for f in self.categorical for _ in f.categories]

    @property
    def model(self) -> PipelineModel:
        if self._model is None:
            body = ", ".join(e for _, e in self._expressions())
            stmt = f"SELECT *, array({body}) AS {FEATURES_COL} FROM __THIS__"
            self._model = PipelineModel(stages=[SQLTransformer(statement=stmt)])
        return self._model

    # ---- use ---------------------------------------------------------------

    def transform(self, df: DataFrame) -> DataFrame:
        """Input columns plus ``features`` (ARRAY<DOUBLE>, matrix order)."""
        return self.model.transform(df)

    def named_columns(self, df: DataFrame, keep: list[str], label: str | None = None) -> DataFrame:
        """One named column per matrix position, then the label."""
        feats = [F.col(FEATURES_COL)[i].alias(n) for i, n in enumerate(self.feature_names)]
        tail = [F.col(label)] if label else []
        return self.transform(df).select(*keep, *feats, *tail)

    def statistics(self, spark: SparkSession) -> DataFrame:
        rows = [(f.name, "numeric", f.median, f.filled, f.mean, f.scale, None, None) for f in self.numeric]
        rows += [(f.name, "categorical", None, f.filled, None, None, f.mode, f.categories)
                 for f in self.categorical]
        return spark.createDataFrame(rows, "column_name STRING, kind STRING, median DOUBLE, filled BIGINT, "
                                           "mean DOUBLE, scale DOUBLE, mode STRING, categories ARRAY<STRING>")

    # ---- storage -----------------------------------------------------------

    def save(self, spark: SparkSession, path: str, mode: str = "errorifexists") -> None:
        """Store the Spark stage, the fitted numbers and the feature names; an
        existing store is an error unless ``mode="overwrite"``."""
        writer = self.model.write()
        (writer.overwrite() if mode == "overwrite" else writer).save(f"{path}/pipeline")
        self.statistics(spark).coalesce(1).write.mode(mode).parquet(f"{path}/statistics")
        (spark.createDataFrame(list(enumerate(self.feature_names, start=1)), "position INT, feature_name STRING")
         .coalesce(1).write.mode(mode).parquet(f"{path}/feature_names"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        model = PipelineModel.read().session(spark).load(f"{path}/pipeline")
        names = [r["feature_name"] for r in
                 spark.read.parquet(f"{path}/feature_names").orderBy("position").collect()]
        stats = spark.read.parquet(f"{path}/statistics").collect()
        nums = [NumericFit(r["column_name"], r["median"], r["filled"], r["mean"], r["scale"])
                for r in stats if r["kind"] == "numeric"]
        cats = [CategoricalFit(r["column_name"], r["mode"], r["filled"], list(r["categories"] or []))
                for r in stats if r["kind"] == "categorical"]
        order = {n: i for i, n in enumerate(NUMERIC_FEATURES + CATEGORICAL_FEATURES)}
        nums.sort(key=lambda f: order.get(f.name, 1 << 30))
        cats.sort(key=lambda f: order.get(f.name, 1 << 30))
        return cls(nums, cats, model=model, names=names)


def fit_preprocessor(featured: DataFrame, numeric: list[str] | None = None,
                     categorical: list[str] | None = None, exact: bool = True) -> Preprocessor:
    nums, cats = fit_statistics(featured, NUMERIC_FEATURES if numeric is None else numeric,
                                CATEGORICAL_FEATURES if categorical is None else categorical, exact=exact)
    return Preprocessor(nums, cats)


def matrix_feature_names(pre: Preprocessor, spark: SparkSession, label: str = "is_high_risk") -> DataFrame:
    names = pre.feature_names + [label]
    return spark.createDataFrame(list(enumerate(names, start=1)), "position INT, feature_name STRING")


def one_hot_lookup(pre: Preprocessor, df: DataFrame, key: str) -> DataFrame:
    """Per row and categorical input: the value after mode imputation and the
    indicator column it sets, or null when the value was not seen at fit."""
    structs = []
    for f in pre.categorical:
        v = F.col(f.name)
        if f.mode is not None:
            v = F.coalesce(v, F.lit(f.mode))
        known = F.array(*[F.lit(c) for c in f.categories]) if f.categories else F.array().cast("array<string>")
        name = F.when(F.array_contains(known, v), F.concat(F.lit(f"cat__{f.name}_"), v))
        structs.append(F.struct(F.lit(f.name).alias("column_name"), v.alias("value"), name.alias("feature_name")))
    return df.select(key, F.inline(F.array(*structs)))
