"""Jobs that look at customers and payments as they stood at some moment: features for a
model that must not see the future, reversals of payments, and risk labels over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators import segments, timeline
from riskframe.session import stored
from riskframe.sources.tables import read_table


def features_at_transaction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its customer's amount aggregates as known at that moment."""
    tx = read_table(spark, data_dir, "transactions").select("customer_id", "transaction_id", "transaction_date", "transaction_amount")
    return timeline.features_as_of(tx)


FEATURES_AT_TRANSACTION_TIME_SQL = """
WITH t AS (SELECT customer_id, transaction_id, transaction_date,
                  CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS transaction_amount FROM transactions),
a AS (SELECT *, sum(transaction_amount) OVER w AS s, avg(transaction_amount) OVER w AS m, count(transaction_amount) OVER w AS n,
             stddev_samp(transaction_amount) OVER w AS sd
      FROM t WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date))
SELECT customer_id, transaction_id, transaction_date, transaction_amount,
       CASE WHEN customer_id IS NOT NULL THEN coalesce(s, 0.0) END AS total_transaction_amount,
       CASE WHEN customer_id IS NOT NULL THEN m END AS average_transaction_amount,
       CASE WHEN customer_id IS NOT NULL THEN n END AS transaction_count,
       CASE WHEN customer_id IS NOT NULL THEN coalesce(sd, 0.0) ELSE 0.0 END AS std_dev_transaction_amounts
FROM a
"""


def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credit beside the payment that it reverses, with the fraud result of both."""
    found = timeline.match_reversals(read_table(spark, data_dir, "payment_events"), keep=["fraud_result"])
    return found.select("event_id", "account_id", "amount", "fraud_result", F.col("payment.event_id").alias("payment_event_id"),
                        F.col("payment.fraud_result").alias("payment_fraud_result"))


# The payments and credits of an account and size open and close like brackets.
MATCH_REVERSALS_SQL = """
WITH e AS (SELECT *, abs(amount) AS size, CASE WHEN amount > 0 THEN 1 ELSE -1 END AS step
           FROM payment_events WHERE amount <> 0 AND NOT isnan(amount)),
s AS (SELECT *, sum(step) OVER (PARTITION BY account_id, size ORDER BY event_time, event_id) AS o FROM e),
d AS (SELECT *, o - least(0, min(o) OVER (PARTITION BY account_id, size ORDER BY event_time, event_id))
                + CASE WHEN step < 0 THEN 1 ELSE 0 END AS depth FROM s),
p AS (SELECT *, lag(step) OVER w AS s0, lag(event_id) OVER w AS id0, lag(fraud_result) OVER w AS f0
      FROM d WINDOW w AS (PARTITION BY account_id, size, depth ORDER BY event_time, event_id))
SELECT event_id, account_id, amount, fraud_result, CASE WHEN s0 > 0 THEN id0 END AS payment_event_id,
       CASE WHEN s0 > 0 THEN f0 END AS payment_fraud_result
FROM p WHERE step < 0
"""


def customer_risk_history(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """RFM values and proxy label of every customer at the end of each quarter, beside the
    label of the quarter before. Each quarter is segmented by itself."""
    values = stored(timeline.rfm_by_quarter(read_table(spark, data_dir, "transactions")))
    quarters = [r["quarter"] for r in values.select("quarter").distinct().orderBy("quarter").collect()]
    labelled = []
    for quarter in quarters:
        rfm = values.where(F.col("quarter") == F.lit(quarter)).drop("quarter")
        labels = segments.segment_rfm(rfm, seed=seed).labels()
        labelled.append(rfm.join(labels, "customer_id").select(F.lit(quarter).alias("quarter"), *rfm.columns, "is_high_risk"))
    if not labelled:
        return values.withColumns({c: F.lit(None).cast("long") for c in ("is_high_risk", "previous_is_high_risk")})
    before = F.lag("is_high_risk").over(Window.partitionBy("customer_id").orderBy("quarter"))
    return reduce(DataFrame.unionByName, labelled).withColumn("previous_is_high_risk", before)
