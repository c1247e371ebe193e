"""Jobs over the transaction history: features, RFM, segments and labels.

Each job takes a Spark session and the folder holding the tables and returns
a DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
views named after the tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import features, profile, rfm, segments
from riskframe.sources.tables import read_table

# The busiest customer, used as the default customer for history lookups.
LOOKUP_CUSTOMER = 299000000042


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reference point for recency: one day after the latest transaction."""
    return rfm.snapshot_date(transactions(spark, data_dir))


SNAPSHOT_DATE_SQL = """
SELECT max(transaction_date) + INTERVAL 1 DAY AS snapshot FROM transactions
"""


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of each customer."""
    return rfm.rfm(transactions(spark, data_dir))


RFM_SQL = """
WITH t AS (
  SELECT customer_id, transaction_id, transaction_date,
         CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS amount
  FROM transactions),
s AS (SELECT max(transaction_date) + INTERVAL 1 DAY AS snapshot FROM t)
SELECT customer_id,
       CAST((epoch_us(any_value(s.snapshot)) - epoch_us(max(transaction_date))) // 86400000000 AS BIGINT) AS Recency,
       count(transaction_id) AS Frequency,
       coalesce(sum(amount), 0.0) AS Monetary
FROM t CROSS JOIN s
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each transaction's wall-clock timestamp."""
    tx = transactions(spark, data_dir).select("transaction_id", "transaction_date")
    return features.date_parts(tx)


DATE_PARTS_SQL = """
SELECT transaction_id, transaction_date,
       CAST(hour(transaction_date) AS INTEGER) AS transaction_hour,
       CAST(day(transaction_date) AS INTEGER) AS transaction_day,
       CAST(month(transaction_date) AS INTEGER) AS transaction_month,
       CAST(year(transaction_date) AS INTEGER) AS transaction_year
FROM transactions
"""


def create_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts and whole-history customer aggregates on every row."""
    return features.create_features(transactions(spark, data_dir))


_CUSTOMER_STATS_CTE = """
t AS (
  SELECT * REPLACE (CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS transaction_amount)
  FROM transactions),
c AS (
  SELECT customer_id,
         coalesce(sum(transaction_amount), 0.0) AS total_transaction_amount,
         avg(transaction_amount) AS average_transaction_amount,
         count(transaction_amount) AS transaction_count,
         coalesce(stddev_samp(transaction_amount), 0.0) AS std_dev_transaction_amounts,
         count(*) AS rows
  FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""

CREATE_FEATURES_SQL = f"""
WITH {_CUSTOMER_STATS_CTE}
SELECT t.customer_id, t.transaction_id, t.transaction_amount, t.transaction_date, t.age, t.income,
       t.gender, t.education, t.marital_status, t.target,
       CAST(hour(t.transaction_date) AS INTEGER) AS transaction_hour,
       CAST(day(t.transaction_date) AS INTEGER) AS transaction_day,
       CAST(month(t.transaction_date) AS INTEGER) AS transaction_month,
       CAST(year(t.transaction_date) AS INTEGER) AS transaction_year,
       c.total_transaction_amount, c.average_transaction_amount, c.transaction_count,
       coalesce(c.std_dev_transaction_amounts, 0.0) AS std_dev_transaction_amounts
FROM t LEFT JOIN c ON t.customer_id = c.customer_id
"""


def customer_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with the amount aggregates used as features."""
    return features.customer_amount_stats(transactions(spark, data_dir))


CUSTOMER_AMOUNT_STATS_SQL = f"""
WITH {_CUSTOMER_STATS_CTE}
SELECT * FROM c
"""


def feature_label_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs only: identifiers, timestamp and legacy target dropped."""
    return features.feature_label_projection(create_features(spark, data_dir))


FEATURE_LABEL_PROJECTION_SQL = f"""
WITH f AS ({CREATE_FEATURES_SQL})
SELECT transaction_amount, age, income, gender, education, marital_status,
       transaction_hour, transaction_day, transaction_month, transaction_year,
       total_transaction_amount, average_transaction_amount, transaction_count,
       std_dev_transaction_amounts
FROM f
"""


def customer_lookup(spark: SparkSession, data_dir: str,
                    customer_id: int = LOOKUP_CUSTOMER) -> DataFrame:
    """Every transaction of one customer, unchanged."""
    return features.transactions_of(transactions(spark, data_dir), customer_id)


CUSTOMER_LOOKUP_SQL = f"""
SELECT * FROM transactions WHERE customer_id = {LOOKUP_CUSTOMER}
"""


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in floating columns) per column of the
    transaction table, only for columns that have some."""
    return profile.missing_counts(transactions(spark, data_dir))


MISSING_COUNTS_SQL = """
WITH u AS (
  UNPIVOT (SELECT
      count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
      count(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id,
      count(*) FILTER (WHERE transaction_amount IS NULL OR isnan(transaction_amount)) AS transaction_amount,
      count(*) FILTER (WHERE transaction_date IS NULL) AS transaction_date,
      count(*) FILTER (WHERE age IS NULL) AS age,
      count(*) FILTER (WHERE income IS NULL OR isnan(income)) AS income,
      count(*) FILTER (WHERE gender IS NULL) AS gender,
      count(*) FILTER (WHERE education IS NULL) AS education,
      count(*) FILTER (WHERE marital_status IS NULL) AS marital_status,
      count(*) FILTER (WHERE target IS NULL) AS target
    FROM transactions)
  ON COLUMNS(*) INTO NAME column_name VALUE missing)
SELECT column_name, missing FROM u WHERE missing > 0
"""


# ---------------------------------------------------------------- segments

def rfm_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized RFM values over all customers."""
    return segments.rfm_scaled(customer_rfm(spark, data_dir))


RFM_SCALED_SQL = f"""
WITH r AS ({RFM_SQL}),
m AS (SELECT avg(Recency) AS ar, stddev_pop(Recency) AS sr,
             avg(Frequency) AS af, stddev_pop(Frequency) AS sf,
             avg(Monetary) AS am, stddev_pop(Monetary) AS sm FROM r)
SELECT customer_id,
       CASE WHEN sr = 0 THEN 0.0 ELSE (Recency - ar) / sr END AS Recency_scaled,
       CASE WHEN sf = 0 THEN 0.0 ELSE (Frequency - af) / sf END AS Frequency_scaled,
       CASE WHEN sm = 0 THEN 0.0 ELSE (Monetary - am) / sm END AS Monetary_scaled
FROM r CROSS JOIN m
"""


def kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten Lloyd steps from fixed centres: a reproducible segmentation."""
    return segments.kmeans_fixed_start(rfm_scaled(spark, data_dir))


def _fixed_start_sql(steps: int = 10) -> str:
    """The fixed-start k-means unrolled as one CTE per Lloyd step."""
    (a0, b0, c0), (a1, b1, c1), (a2, b2, c2) = segments.FIXED_START_CENTERS
    parts = [f"p AS ({RFM_SCALED_SQL})",
             f"k0 AS (SELECT {a0} AS r0, {b0} AS f0, {c0} AS m0, {a1} AS r1, {b1} AS f1, "
             f"{c1} AS m1, {a2} AS r2, {b2} AS f2, {c2} AS m2)"]

    def assign(k: str) -> str:
        d = ("(p.Recency_scaled - {r}) * (p.Recency_scaled - {r}) + "
             "(p.Frequency_scaled - {f}) * (p.Frequency_scaled - {f}) + "
             "(p.Monetary_scaled - {m}) * (p.Monetary_scaled - {m})")
        d0 = d.format(r=f"{k}.r0", f=f"{k}.f0", m=f"{k}.m0")
        d1 = d.format(r=f"{k}.r1", f=f"{k}.f1", m=f"{k}.m1")
        d2 = d.format(r=f"{k}.r2", f=f"{k}.f2", m=f"{k}.m2")
        return (f"SELECT customer_id, Recency_scaled, Frequency_scaled, Monetary_scaled, d0, d1, d2, "
                f"CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS cluster "
                f"FROM (SELECT p.*, {d0} AS d0, {d1} AS d1, {d2} AS d2 FROM p CROSS JOIN {k})")

    for i in range(1, steps + 1):
        prev = f"k{i - 1}"
        parts.append(f"a{i} AS ({assign(prev)})")
        cols = []
        for j in range(3):
            for name, src in (("r", "Recency_scaled"), ("f", "Frequency_scaled"), ("m", "Monetary_scaled")):
                cols.append(f"coalesce((SELECT round(avg({src}), 6) FROM a{i} WHERE cluster = {j}), "
                            f"{prev}.{name}{j}) AS {name}{j}")
        parts.append(f"k{i} AS (SELECT {', '.join(cols)} FROM {prev})")
    final = assign(f"k{steps}")
    return ("WITH " + ",\n".join(parts) +
            f"\nSELECT customer_id, CAST(cluster AS INTEGER) AS cluster, "
            f"CASE cluster WHEN 0 THEN d0 WHEN 1 THEN d1 ELSE d2 END AS cost FROM ({final})")


KMEANS_FIXED_START_SQL = _fixed_start_sql()


def _segmentation(spark: SparkSession, data_dir: str) -> segments.Segmentation:
    return segments.segment_customers(transactions(spark, data_dir))


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means segments of customers, best of ten seeded starts."""
    return _segmentation(spark, data_dir).segments


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and scaled RFM centre of each segment."""
    return _segmentation(spark, data_dir).center_table()


def high_risk_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least recently active segment."""
    return segments.high_risk_cluster(_segmentation(spark, data_dir).center_table())


def proxy_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer proxy default label."""
    return _segmentation(spark, data_dir).labels()


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sizes and mean RFM in plain units, with the high-risk flag."""
    return _segmentation(spark, data_dir).profile()


def attach_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The proxy label on every transaction of the customer."""
    tx = transactions(spark, data_dir)
    return segments.attach_label(tx, segments.segment_customers(tx).labels())
