"""Recency, frequency and monetary value per customer.

The snapshot is one day after the latest transaction of the whole table (rows
without a customer included): a global max over the one timestamp column,
combined per task before a single-partition merge, broadcast to the
per-customer aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import AMOUNT, CUSTOMER, TXN_DATE, TXN_ID, elapsed_days, nan_to_null


def _one_day():
    return F.expr("INTERVAL 1 DAY")


def snapshot_date(tx: DataFrame, ts: str = TXN_DATE) -> DataFrame:
    """One row: the latest timestamp plus exactly 24 hours."""
    return tx.agg((F.max(ts) + _one_day()).alias("snapshot"))


def rfm(tx: DataFrame, key: str = CUSTOMER, txn_id: str = TXN_ID, amount: str = AMOUNT,
        ts: str = TXN_DATE) -> DataFrame:
    """One row per non-null customer: Recency (whole elapsed days from the last
    transaction to the snapshot), Frequency (non-null transaction ids, repeats
    included) and Monetary (signed sum of non-null amounts, 0 if none)."""
    per_customer = (tx.groupBy(key)
                    .agg(F.max(ts).alias("_last"),
                         F.count(txn_id).alias("Frequency"),
                         F.coalesce(F.sum(nan_to_null(amount)), F.lit(0.0)).alias("Monetary")))
    snapshot = tx.agg((F.max(ts) + _one_day()).alias("_snapshot"))
    return (per_customer.where(F.col(key).isNotNull())
            .crossJoin(F.broadcast(snapshot))
            .select(key,
                    elapsed_days("_last", "_snapshot").alias("Recency"),
                    "Frequency", "Monetary"))
