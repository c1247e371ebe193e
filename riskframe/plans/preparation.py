"""Preparation jobs: fitted preprocessing and the labelled model matrix.

``prepare_training_set`` is the whole preparation job: transactions to
features, proxy labels and the preprocessed matrix, with the processed table,
the fitted preprocessor and the feature names written for training and
scoring. Run it from the command line with input and output locations:

    python -m riskframe.plans.preparation --transactions <parquet> --output <folder>
    python -m riskframe.plans.preparation --csv <files> --output <folder>
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import features as feats
from riskframe.operators import segments
from riskframe.operators.preprocess import (FEATURES_COL, Preprocessor, fit_preprocessor,
                                            matrix_feature_names as names_table, one_hot_lookup)
from riskframe.plans import intake
from riskframe.session import build_session, stored, work_dir
from riskframe.sources.tables import read_table
from riskframe.sources.upload_csv import TRAINING_SCHEMA, parse_text_columns, read_csv_text, read_scoring_lines

LABEL = "is_high_risk"
KEYS = ["customer_id", "transaction_id", "transaction_date"]


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def featured_once(tx: DataFrame) -> DataFrame:
    """The features of all transactions, computed once: fitting reads them several times."""
    return stored(feats.create_features(tx))


def fitted_preprocessor(tx: DataFrame, exact: bool = True) -> Preprocessor:
    return fit_preprocessor(featured_once(tx), exact=exact)


# ------------------------------------------------------------ fitted numbers

def impute_median(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    """Median fill value and gap count of each numeric model input."""
    pre = fitted_preprocessor(transactions(spark, data_dir), exact=exact)
    return pre.statistics(spark).where(F.col("kind") == "numeric").select("column_name", "median", "filled")


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``impute_median`` with medians from a quantile sketch."""
    return impute_median(spark, data_dir, exact=False)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale of each numeric model input after imputation."""
    pre = fitted_preprocessor(transactions(spark, data_dir))
    return pre.statistics(spark).where(F.col("kind") == "numeric").select("column_name", "mean", "scale")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value (smallest on a tie) and gap count of each categorical input."""
    pre = fit_preprocessor(transactions(spark, data_dir), numeric=[])
    return pre.statistics(spark).where(F.col("kind") == "categorical").select("column_name", "mode", "filled")


def matrix_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix column names in order, label last."""
    return names_table(fitted_preprocessor(transactions(spark, data_dir)), spark, LABEL)


# The eleven numeric inputs of every featured transaction, as doubles.
_NUMERIC_INPUTS_CTE = """
f AS (SELECT * REPLACE (CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS transaction_amount)
      FROM transactions),
c AS (SELECT customer_id, sum(transaction_amount) AS s, avg(transaction_amount) AS a,
             count(transaction_amount) AS n, stddev_samp(transaction_amount) AS sd
      FROM f WHERE customer_id IS NOT NULL GROUP BY customer_id),
x AS (SELECT f.transaction_amount, CAST(f.age AS DOUBLE) AS age, f.income,
             CAST(hour(f.transaction_date) AS DOUBLE) AS transaction_hour,
             CAST(day(f.transaction_date) AS DOUBLE) AS transaction_day,
             CAST(month(f.transaction_date) AS DOUBLE) AS transaction_month,
             CAST(year(f.transaction_date) AS DOUBLE) AS transaction_year,
             CASE WHEN f.customer_id IS NULL THEN NULL ELSE coalesce(c.s, 0.0) END AS total_transaction_amount,
             c.a AS average_transaction_amount, CAST(c.n AS DOUBLE) AS transaction_count,
             coalesce(c.sd, 0.0) AS std_dev_transaction_amounts
      FROM f LEFT JOIN c ON f.customer_id = c.customer_id)
"""

IMPUTE_MEDIAN_SQL = f"WITH {_NUMERIC_INPUTS_CTE}" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, median({c}) AS median, count(*) - count({c}) AS filled FROM x "
    f"HAVING count({c}) > 0" for c in feats.NUMERIC_FEATURES)

IMPUTE_MODE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       (SELECT {c} FROM transactions WHERE {c} IS NOT NULL GROUP BY {c}
        ORDER BY count(*) DESC, {c} COLLATE C LIMIT 1) AS mode,
       (SELECT count(*) - count({c}) FROM transactions) AS filled"""
    for c in feats.CATEGORICAL_FEATURES)

STANDARD_SCALE_SQL = f"WITH {_NUMERIC_INPUTS_CTE}" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, avg(coalesce({c}, m)) AS mean,
       CASE WHEN stddev_pop(coalesce({c}, m)) = 0 THEN 1.0 ELSE stddev_pop(coalesce({c}, m)) END AS scale
FROM x, (SELECT median({c}) AS m FROM x)""" for c in feats.NUMERIC_FEATURES)


# Featured rows with keys, the eleven numeric inputs as doubles and the
# categorical inputs, for the matrix statements below.
_FEATURED_ROWS_CTE = """
f AS (SELECT * REPLACE (CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS transaction_amount)
      FROM transactions),
c AS (SELECT customer_id, sum(transaction_amount) AS s, avg(transaction_amount) AS a,
             count(transaction_amount) AS n, stddev_samp(transaction_amount) AS sd
      FROM f WHERE customer_id IS NOT NULL GROUP BY customer_id),
x AS (SELECT f.customer_id, f.transaction_id, f.transaction_date, f.gender, f.education, f.marital_status,
             f.transaction_amount, CAST(f.age AS DOUBLE) AS age, f.income,
             CAST(hour(f.transaction_date) AS DOUBLE) AS transaction_hour,
             CAST(day(f.transaction_date) AS DOUBLE) AS transaction_day,
             CAST(month(f.transaction_date) AS DOUBLE) AS transaction_month,
             CAST(year(f.transaction_date) AS DOUBLE) AS transaction_year,
             CASE WHEN f.customer_id IS NULL THEN NULL ELSE coalesce(c.s, 0.0) END AS total_transaction_amount,
             c.a AS average_transaction_amount, CAST(c.n AS DOUBLE) AS transaction_count,
             coalesce(c.sd, 0.0) AS std_dev_transaction_amounts
      FROM f LEFT JOIN c ON f.customer_id = c.customer_id)
"""


def _fit_sql() -> str:
    """CTEs of the featured history (``x``) and the fitted numbers (``fit``):
    medians, means, scales, modes and sorted category lists."""
    nums = feats.NUMERIC_FEATURES
    cats = feats.CATEGORICAL_FEATURES
    med = ", ".join(f"median({c}) AS m_{c}" for c in nums)
    modes = ", ".join(
        f"(SELECT {c} FROM x WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} COLLATE C LIMIT 1) "
        f"AS mode_{c}, (SELECT list_sort(list(DISTINCT {c})) FROM x WHERE {c} IS NOT NULL) AS cats_{c}"
        for c in cats)
    scale = ", ".join(
        f"avg(coalesce({c}, m_{c})) AS mu_{c}, "
        f"CASE WHEN stddev_pop(coalesce({c}, m_{c})) = 0 THEN 1.0 ELSE stddev_pop(coalesce({c}, m_{c})) END AS sc_{c}"
        for c in nums)
    return (f"{_FEATURED_ROWS_CTE}, med AS (SELECT {med} FROM x), "
            f"fit AS (SELECT med.*, {modes}, {scale} FROM x, med GROUP BY ALL)")


def _features_sql() -> tuple[str, str]:
    """The features list and the names list of a featured row joined with ``fit``."""
    nums = feats.NUMERIC_FEATURES
    cats = feats.CATEGORICAL_FEATURES
    num_values = ", ".join(f"(coalesce({c}, m_{c}) - mu_{c}) / sc_{c}" for c in nums)
    hot = ", ".join(
        f"list_transform(cats_{c}, lambda v: CASE WHEN coalesce({c}, mode_{c}) = v THEN 1.0 ELSE 0.0 END)"
        for c in cats)
    names = ", ".join(f"list_transform(cats_{c}, lambda v: 'cat__{c}_' || v)" for c in cats)
    num_names = ", ".join(f"'num__{c}'" for c in nums)
    return f"list_concat([{num_values}], {hot})", f"list_concat([{num_names}], {names})"


def _matrix_sql() -> str:
    features, names = _features_sql()
    return (f"WITH {_fit_sql()}, mx AS (SELECT x.customer_id, x.transaction_id, x.transaction_date, "
            f"{features} AS features, {names} AS names FROM x, fit)")


MATRIX_CTE = _matrix_sql()

MATRIX_FEATURE_NAMES_SQL = MATRIX_CTE + """
SELECT CAST(i AS INTEGER) AS position, n[i] AS feature_name
FROM (SELECT n, unnest(range(1, len(n) + 1)) AS i
      FROM (SELECT list_append(any_value(names), 'is_high_risk') AS n FROM mx))
"""

_SCORING_KINDS = [("customer_id", "int"), ("transaction_amount", "dbl"), ("transaction_date", "ts"),
                  ("age", "int"), ("income", "dbl"), ("gender", "str"), ("education", "str"),
                  ("marital_status", "str")]

# Typed lines of the scoring batch with the fields that did not parse.
SCORE_BATCH_LINES_CTE = (
    "sbt AS (SELECT batch_row_id, source_file, line_no, "
    + ", ".join(intake.typed_column_sql(c, k) for c, k in _SCORING_KINDS) + ", "
    + ", ".join(f"{c} AS raw_{c}" for c, _ in _SCORING_KINDS) + " FROM score_batch), "
    "sb AS (SELECT *, list_filter(["
    + ", ".join(f"CASE WHEN {c} IS NULL AND raw_{c} NOT IN ({intake.MISSING_SQL}) THEN '{c}' END"
                for c, k in _SCORING_KINDS if k != "str")
    + "], lambda x: x IS NOT NULL) AS bad_fields FROM sbt)")


def _batch_matrix_sql() -> str:
    features, names = _features_sql()
    return (f"WITH {_fit_sql()}, {SCORE_BATCH_LINES_CTE}, "
            "acc AS (SELECT * FROM sb WHERE len(bad_fields) = 0), "
            "c2 AS (SELECT customer_id, sum(transaction_amount) AS s, avg(transaction_amount) AS a, "
            "count(transaction_amount) AS n, stddev_samp(transaction_amount) AS sd "
            "FROM acc WHERE customer_id IS NOT NULL GROUP BY customer_id), "
            "x2 AS (SELECT acc.batch_row_id, acc.customer_id, acc.gender, acc.education, acc.marital_status, "
            "acc.transaction_amount, CAST(acc.age AS DOUBLE) AS age, acc.income, "
            "CAST(hour(acc.transaction_date) AS DOUBLE) AS transaction_hour, "
            "CAST(day(acc.transaction_date) AS DOUBLE) AS transaction_day, "
            "CAST(month(acc.transaction_date) AS DOUBLE) AS transaction_month, "
            "CAST(year(acc.transaction_date) AS DOUBLE) AS transaction_year, "
            "CASE WHEN acc.customer_id IS NULL THEN NULL ELSE coalesce(c2.s, 0.0) END AS total_transaction_amount, "
            "c2.a AS average_transaction_amount, CAST(c2.n AS DOUBLE) AS transaction_count, "
            "coalesce(c2.sd, 0.0) AS std_dev_transaction_amounts "
            "FROM acc LEFT JOIN c2 ON acc.customer_id = c2.customer_id), "
            f"bx AS (SELECT x2.batch_row_id, x2.customer_id, {features} AS features, {names} AS names "
            "FROM x2, fit)")


BATCH_MATRIX_CTE = _batch_matrix_sql()

PREPROCESS_APPLY_SQL = BATCH_MATRIX_CTE + "\nSELECT batch_row_id, features FROM bx"

ONE_HOT_SQL = (f"WITH {_fit_sql()}, {SCORE_BATCH_LINES_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT batch_row_id, '{c}' AS column_name, coalesce({c}, mode_{c}) AS value,
       CASE WHEN list_contains(cats_{c}, coalesce({c}, mode_{c})) THEN 'cat__{c}_' || coalesce({c}, mode_{c}) END
         AS feature_name
FROM sb, fit""" for c in feats.CATEGORICAL_FEATURES))


PREPROCESS_FIT_TRANSFORM_SQL = MATRIX_CTE + "\nSELECT customer_id, transaction_id, transaction_date, features FROM mx"


# ------------------------------------------------------------- the matrix

def preprocess_fit_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense model matrix of every transaction, fitted on all of them."""
    featured = featured_once(transactions(spark, data_dir))
    pre = fit_preprocessor(featured)
    return pre.transform(featured).select(*KEYS, FEATURES_COL)


def score_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines of the scoring batch (typed columns and ``bad_fields``)."""
    raw = read_table(spark, data_dir, "score_batch")
    return read_scoring_lines(raw, "batch_row_id", ["source_file", "line_no", "loaded_at"])


def accepted_batch(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.size("bad_fields") == 0)


def apply_to_batch(pre: Preprocessor, parsed: DataFrame) -> DataFrame:
    """Features of the accepted lines, customer aggregates within the batch alone."""
    return pre.transform(feats.create_features(accepted_batch(parsed).drop("bad_fields")))


def preprocess_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history's preprocessing applied to a new batch without refitting."""
    pre = fitted_preprocessor(transactions(spark, data_dir))
    return apply_to_batch(pre, score_batch_lines(spark, data_dir)).select("batch_row_id", FEATURES_COL)


def preprocessor_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, store, reload in a new session and apply to the scoring batch."""
    pre = fitted_preprocessor(transactions(spark, data_dir))
    path = f"{work_dir(spark, 'preprocessor')}/preprocessor"
    pre.save(spark, path)
    other = spark.newSession()
    loaded = Preprocessor.load(other, path)
    return apply_to_batch(loaded, score_batch_lines(other, data_dir)).select("batch_row_id", FEATURES_COL)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator column hit by each categorical value of each scoring line
    (null for a value unseen in the history)."""
    pre = fit_preprocessor(transactions(spark, data_dir), numeric=[])
    return one_hot_lookup(pre, score_batch_lines(spark, data_dir), "batch_row_id")


# -------------------------------------------------------- whole preparation

@dataclass
class PreparedSet:
    rows: DataFrame
    preprocessor: Preprocessor
    segmentation: segments.Segmentation


def prepare(tx: DataFrame, seed: int = 42) -> PreparedSet:
    """Features, proxy labels and the preprocessed matrix of every transaction."""
    featured = featured_once(tx)
    pre = fit_preprocessor(featured)
    seg = segments.segment_customers(tx, seed=seed)
    rows = pre.transform(feats.with_labels(featured, seg.labels())).select(*KEYS, FEATURES_COL, LABEL)
    return PreparedSet(rows, pre, seg)


def write_prepared(prep: PreparedSet, spark: SparkSession, output: str, mode: str = "errorifexists") -> dict:
    """Write the processed table (named features, label last) as CSV with a
    header, the fitted preprocessor, and the feature names. By default an
    existing output is an error; ``mode="overwrite"`` replaces it."""
    names = prep.preprocessor.feature_names
    paths = {"processed_csv": f"{output}/processed", "preprocessor": f"{output}/preprocessor",
             "feature_names": f"{output}/feature_names", "matrix": f"{output}/matrix"}
    # the matrix is computed once; the named CSV is derived from the written table
    prep.rows.write.mode(mode).parquet(paths["matrix"])
    matrix = spark.read.parquet(paths["matrix"])
    table = matrix.select(*[F.col(FEATURES_COL)[i].alias(n) for i, n in enumerate(names)], LABEL)
    table.write.mode(mode).option("header", True).option("escape", '"').csv(paths["processed_csv"])
    prep.preprocessor.save(spark, paths["preprocessor"], mode)
    names_table(prep.preprocessor, spark, LABEL).coalesce(1).write.mode(mode) \
        .option("header", True).csv(paths["feature_names"])
    return paths


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled model matrix of every transaction; the processed table,
    preprocessor and names are written below the job's work folder."""
    prep = prepare(transactions(spark, data_dir))
    paths = write_prepared(prep, spark, work_dir(spark, "prepared"))
    return spark.read.parquet(paths["matrix"])


def prepare_csv(spark: SparkSession, source: str, processed: str, preprocessor: str) -> DataFrame:
    """The whole preparation from raw CSV files with a header: writes the processed table
    (named features, label last) as CSV and the fitted preprocessor, and returns the
    labelled matrix. Fields that don't parse count as missing."""
    text = read_csv_text(spark, source, [c for c, _ in TRAINING_SCHEMA], multi_line=True)
    # Parsed once, for the fitted numbers, the segments and the matrix alike.
    tx = stored(parse_text_columns(text, TRAINING_SCHEMA, []).drop("bad_fields"))
    prep = prepare(tx)
    rows = stored(prep.rows)
    names = prep.preprocessor.feature_names
    (rows.select(*[F.col(FEATURES_COL)[i].alias(n) for i, n in enumerate(names)], LABEL)
     .write.option("header", True).option("escape", '"').csv(processed))
    prep.preprocessor.save(spark, preprocessor)
    return rows


def export_processed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed table as headed CSV (named features, then the label),
    replacing the content of the job's export folder; returns the written
    files' lines (one header line per part file, then its rows)."""
    prep = prepare(transactions(spark, data_dir))
    out = work_dir(spark, "export")
    names = prep.preprocessor.feature_names
    table = prep.rows.select(*[F.col(FEATURES_COL)[i].alias(n) for i, n in enumerate(names)], LABEL)
    table.write.mode("overwrite").option("header", True).option("escape", '"').csv(out)
    return spark.read.text(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Prepare the labelled model matrix.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--transactions", help="Parquet table of transactions")
    source.add_argument("--csv", help="CSV files of transactions, with a header")
    parser.add_argument("--output", required=True, help="folder for the processed table and preprocessor")
    args = parser.parse_args(argv)
    spark = build_session("prepare-training-set")
    if args.csv:
        if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
            spark.sparkContext.setCheckpointDir(f"{args.output}/checkpoints")
        prepare_csv(spark, args.csv, f"{args.output}/processed", f"{args.output}/preprocessor")
        return
    prep = prepare(spark.read.parquet(args.transactions))
    for name, path in write_prepared(prep, spark, args.output).items():
        print(f"{name}: {path}")


if __name__ == "__main__":
    main()
