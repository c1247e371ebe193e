"""Exploration and evaluation jobs over the payment events table.

The profiling steps accept any table; these jobs run them on
``payment_events`` (the exploration dataset, with a fraud label and an
upstream risk score). ``*_SQL`` constants restate the results in plain SQL
over views named after the tables, for comparison in the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import metrics, profile, splits
from riskframe.sources.tables import read_table

TABLE = "payment_events"
KEY = "event_id"
TARGET = "fraud_result"
SCORE = "risk_score"
# Columns of the payment events table by kind, in table order.
NUMERIC = ["event_id", "batch_id", "account_id", "country_code", "amount", "value",
           "pricing_tier", "risk_score", "fraud_result"]
TEXT = ["provider", "product_id", "product_category", "channel", "currency_code"]
ALL_COLUMNS = ["event_id", "batch_id", "account_id", "provider", "product_id", "product_category",
               "channel", "currency_code", "country_code", "amount", "value", "event_time",
               "pricing_tier", "risk_score", "fraud_result"]


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def columns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.columns_by_type(events(spark, data_dir))


COLUMNS_BY_TYPE_SQL = _union(
    [f"SELECT {i + 1} AS position, '{c}' AS column_name, "
     f"'{'numeric' if c in NUMERIC else 'text'}' AS kind"
     for i, c in enumerate(ALL_COLUMNS) if c in NUMERIC or c in TEXT])


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.schema_profile(events(spark, data_dir))


def _simple_type(c: str) -> str:
    return "string" if c in TEXT else "timestamp_ntz" if c == "event_time" else \
        "double" if c in ("amount", "risk_score") else "bigint"


SCHEMA_PROFILE_SQL = _union(
    [f"SELECT {i + 1} AS position, '{c}' AS column_name, '{_simple_type(c)}' AS data_type, "
     f"count({c}) AS non_null, count(*) AS rows FROM payment_events"
     for i, c in enumerate(ALL_COLUMNS)])


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview(events(spark, data_dir), KEY)


PREVIEW_SQL = "SELECT * FROM payment_events ORDER BY event_id LIMIT 5"


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(events(spark, data_dir))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(events(spark, data_dir), exact=False)


DESCRIBE_SQL = _union(
    [f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
     f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
     f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM payment_events"
     for c in NUMERIC])


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_balance(events(spark, data_dir), TARGET)


CLASS_BALANCE_SQL = """
SELECT fraud_result, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM payment_events WHERE fraud_result IS NOT NULL GROUP BY fraud_result
"""


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(events(spark, data_dir))


def _histogram_sql() -> str:
    parts = []
    for c in NUMERIC:
        integral = c not in ("amount", "risk_score")
        h = ("least(greatest(2 * (q75 - q25) / cbrt(n), rng / (2 * sqrt(n))), rng / (log2(n) + 1))")
        if integral:
            h = f"greatest({h}, 1.0)"
        parts.append(f"""
SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM payment_events WHERE {c} IS NOT NULL""")
    values = _union(parts)
    params = _union([
        f"""SELECT '{c}' AS column_name, count({c}) AS n, CAST(min({c}) AS DOUBLE) AS mn,
       CAST(max({c}) AS DOUBLE) AS mx, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.75) AS q75,
       {str(c not in ('amount', 'risk_score')).upper()} AS integral
FROM payment_events WHERE {c} IS NOT NULL""" for c in NUMERIC])
    return f"""
WITH v AS ({values}),
s AS (SELECT * , mx - mn AS rng FROM ({params}) WHERE n > 0),
w AS (SELECT *, CASE WHEN rng = 0 THEN NULL ELSE
        CASE WHEN integral THEN greatest(least(greatest(2 * (q75 - q25) / cbrt(n), rng / (2 * sqrt(n))), rng / (log2(n) + 1)), 1.0)
             ELSE least(greatest(2 * (q75 - q25) / cbrt(n), rng / (2 * sqrt(n))), rng / (log2(n) + 1)) END END AS h
      FROM s),
p AS (SELECT column_name,
             CASE WHEN rng = 0 THEN 1 ELSE CAST(ceil(rng / h) AS BIGINT) END AS k,
             CASE WHEN rng = 0 THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN rng = 0 THEN 1.0 ELSE rng END AS r
      FROM w),
b AS (SELECT p.*, g.bin, lo + ((g.bin - 1) * r) / k AS lower,
             CASE WHEN g.bin = k THEN lo + r ELSE lo + (g.bin * r) / k END AS upper
      FROM p, LATERAL (SELECT unnest(range(1, k + 1)) AS bin) g),
c AS (SELECT b.column_name, b.bin, count(v.v) AS rows
      FROM b LEFT JOIN v ON v.column_name = b.column_name
        AND v.v >= b.lower AND (v.v < b.upper OR (b.bin = b.k AND v.v <= b.upper))
      GROUP BY b.column_name, b.bin)
SELECT b.column_name, CAST(b.bin AS INTEGER) AS bin, b.lower, b.upper, c.rows
FROM b JOIN c USING (column_name, bin)
"""


HISTOGRAM_SQL = _histogram_sql()


def kde(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.kde(events(spark, data_dir))


KDE_SQL = """
WITH v AS (""" + _union([f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM payment_events "
                         f"WHERE {c} IS NOT NULL" for c in NUMERIC]) + """),
s AS (SELECT column_name, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS b, min(x) AS lo, max(x) AS hi
      FROM v GROUP BY column_name HAVING min(x) < max(x)),
g AS (SELECT s.*, p.point, lo + (p.point - 1) * (hi - lo) / 199 AS gx
      FROM s, (SELECT unnest(range(1, 201)) AS point) p)
SELECT g.column_name, CAST(g.point AS INTEGER) AS point, g.gx AS x,
       sum(exp(-0.5 * ((g.gx - v.x) / g.b) * ((g.gx - v.x) / g.b))) / (any_value(g.n) * any_value(g.b) * sqrt(2 * pi())) AS density
FROM g JOIN v ON v.column_name = g.column_name
GROUP BY g.column_name, g.point, g.gx
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(events(spark, data_dir))


VALUE_COUNTS_SQL = """
WITH v AS (""" + _union([f"SELECT '{c}' AS column_name, {c} AS value FROM payment_events WHERE {c} IS NOT NULL"
                         for c in TEXT]) + """),
c AS (SELECT column_name, value, count(*) AS rows FROM v GROUP BY column_name, value)
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value COLLATE C) AS INTEGER) AS rank
FROM c
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(events(spark, data_dir))


CORRELATION_MATRIX_SQL = _union([
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({b}, {a}) AS rows,
       CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
            THEN {'1.0' if a == b else f'greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))))'}
       END AS corr FROM payment_events"""
    for a in NUMERIC for b in NUMERIC])


def missing_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_map(events(spark, data_dir), KEY)


MISSING_MAP_SQL = """
WITH n AS (SELECT *, (row_number() OVER (ORDER BY event_id) - 1) // 10000 AS block FROM payment_events)
""" + _union([f"SELECT CAST(block AS BIGINT) AS block, '{c}' AS column_name, count(*) AS rows, "
              f"count(*) - count({c}) AS missing FROM n GROUP BY block" for c in ALL_COLUMNS])


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_outliers(events(spark, data_dir))


BOX_OUTLIERS_SQL = """
WITH q AS (""" + _union([
    f"SELECT '{c}' AS column_name, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q3 FROM payment_events WHERE {c} IS NOT NULL HAVING count({c}) > 0"
    for c in NUMERIC]) + """),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
v AS (""" + _union([f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM payment_events "
                    f"WHERE {c} IS NOT NULL" for c in NUMERIC]) + """)
SELECT f.column_name, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(x) FILTER (WHERE x >= lo) AS lower_whisker, max(x) FILTER (WHERE x <= hi) AS upper_whisker,
       count(*) FILTER (WHERE x < lo) AS outliers_low, count(*) FILTER (WHERE x > hi) AS outliers_high
FROM f JOIN v USING (column_name) GROUP BY f.column_name
"""


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.outlier_rows(events(spark, data_dir), "amount", [KEY, "account_id"]) \
        .select(KEY, "account_id", "amount", "side")


OUTLIER_ROWS_SQL = """
WITH q AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM payment_events),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT event_id, account_id, amount, CASE WHEN amount < lo THEN 'low' ELSE 'high' END AS side
FROM payment_events, f WHERE amount < lo OR amount > hi
"""


# ------------------------------------------------------------ evaluation

def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and metrics of the risk score at threshold 0.5."""
    rows = metrics.scored_rows(events(spark, data_dir), TARGET, SCORE)
    return metrics.confusion_metrics(rows, TARGET, metrics.threshold_prediction(SCORE))


CLASSIFICATION_METRICS_SQL = """
WITH r AS (SELECT fraud_result AS y, CASE WHEN risk_score > 0.5 THEN 1 ELSE 0 END AS p
           FROM payment_events WHERE risk_score IS NOT NULL AND fraud_result IS NOT NULL),
c AS (SELECT count(*) AS rows,
             count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
             count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 1 AND p = 0) AS fn FROM r)
SELECT rows, tp, fp, tn, fn,
       coalesce((tp + tn) / nullif(rows, 0), 0.0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1_score
FROM c
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(events(spark, data_dir), TARGET, SCORE)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_roc_auc(events(spark, data_dir), TARGET, SCORE)


ROC_AUC_SQL = """
WITH r AS (SELECT risk_score AS s, fraud_result AS y FROM payment_events
           WHERE risk_score IS NOT NULL AND fraud_result IS NOT NULL),
g AS (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM r GROUP BY s),
c AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) AS roc_auc
FROM c
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, class-stratified 80/20 split of the labelled events."""
    split, _ = splits.stratified_split(events(spark, data_dir).select(KEY, TARGET), TARGET, KEY)
    return split.select(KEY, TARGET, "is_test")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three class-balanced folds of the training events."""
    split, quotas = splits.stratified_split(events(spark, data_dir).select(KEY, TARGET), TARGET, KEY)
    return splits.stratified_folds(split, quotas, TARGET).select(KEY, TARGET, "fold")


_SPLIT_CTE = """
r AS (SELECT event_id, fraud_result,
             row_number() OVER (PARTITION BY fraud_result ORDER BY md5('42:' || CAST(event_id AS VARCHAR)), event_id) - 1 AS rk
      FROM payment_events WHERE fraud_result IS NOT NULL),
n AS (SELECT count(*) AS n, CAST(ceil(count(*) * 2 / 10.0) AS BIGINT) AS t FROM r),
c AS (SELECT fraud_result, count(*) AS nc FROM r GROUP BY fraud_result),
q AS (SELECT c.fraud_result, (nc * t) // n AS base, (nc * t) % n AS rem, t FROM c, n),
o AS (SELECT *, row_number() OVER (ORDER BY rem DESC, fraud_result) AS ord,
             any_value(t) OVER () - sum(base) OVER () AS leftover FROM q),
quota AS (SELECT fraud_result, base + CASE WHEN ord <= leftover THEN 1 ELSE 0 END AS quota FROM o)
"""

STRATIFIED_SPLIT_SQL = f"""
WITH {_SPLIT_CTE}
SELECT r.event_id, r.fraud_result, r.rk < quota.quota AS is_test FROM r JOIN quota USING (fraud_result)
"""

STRATIFIED_FOLDS_SQL = f"""
WITH {_SPLIT_CTE}
SELECT r.event_id, r.fraud_result, CAST((r.rk - quota.quota) % 3 AS INTEGER) AS fold
FROM r JOIN quota USING (fraud_result) WHERE r.rk >= quota.quota
"""


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploration of the table as one long report."""
    return profile.eda_report(events(spark, data_dir), key=KEY, target=TARGET)
