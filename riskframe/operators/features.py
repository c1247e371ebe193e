"""Transaction features: calendar parts and per-customer amount aggregates.

The per-customer aggregates cover the customer's whole history, later
transactions included. They are computed with a grouped aggregate (partial
aggregation before the shuffle, so a customer holding a large share of the
rows costs no more than any other) and joined back on ``customer_id``. Adaptive
execution splits the join partition of a very busy customer, which it only does
where both sides come straight from a shuffle (``splittable``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import AMOUNT, CUSTOMER, TXN_DATE, date_part_columns, nan_to_null

DATE_PART_COLUMNS = ["transaction_hour", "transaction_day", "transaction_month", "transaction_year"]
AGGREGATE_COLUMNS = ["total_transaction_amount", "average_transaction_amount",
                     "transaction_count", "std_dev_transaction_amounts"]

# Model inputs, in matrix order.
NUMERIC_FEATURES = [
    "transaction_amount", "age", "income",
    "transaction_hour", "transaction_day", "transaction_month", "transaction_year",
    "total_transaction_amount", "average_transaction_amount", "transaction_count",
    "std_dev_transaction_amounts",
]
CATEGORICAL_FEATURES = ["gender", "education", "marital_status"]


def clean_amounts(tx: DataFrame, amount: str = AMOUNT) -> DataFrame:
    """NaN amounts become null; every other column is kept as is."""
    return tx.withColumn(amount, nan_to_null(amount))


def customer_amount_stats(tx: DataFrame, key: str = CUSTOMER, amount: str = AMOUNT) -> DataFrame:
    """One row per non-null customer: total, mean, count and sample deviation of
    the non-null amounts, plus the customer's row count."""
    amt = nan_to_null(amount)
    return (tx.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.coalesce(F.sum(amt), F.lit(0.0)).alias("total_transaction_amount"),
                 F.avg(amt).alias("average_transaction_amount"),
                 F.count(amt).alias("transaction_count"),
                 F.coalesce(F.stddev_samp(amt), F.lit(0.0)).alias("std_dev_transaction_amounts"),
                 F.count(F.lit(1)).alias("rows")))


def date_parts(tx: DataFrame, ts: str = TXN_DATE) -> DataFrame:
    return tx.select("*", *date_part_columns(ts))


def splittable(customers: DataFrame, key: str = CUSTOMER) -> DataFrame:
    """A table of one row per customer, to be joined to many rows. An aggregate or join by
    the same key would pass its partitioning on to the join, whose busy partitions
    then stay whole; one more shuffle of this narrow table makes it independent."""
    return customers.repartition(F.xxhash64(key))


def create_features(tx: DataFrame, key: str = CUSTOMER, amount: str = AMOUNT,
                    ts: str = TXN_DATE, labels: DataFrame | None = None) -> DataFrame:
    """Every input row with calendar parts and its customer's amount aggregates.

    Rows without a customer get null total, mean and count and deviation 0.
    Input columns keep their order; NaN amounts become null. The columns of
    ``labels`` (one row per customer) come last, null where a customer has none.
    """
    stats, label_cols = customer_amount_stats(tx, key, amount).drop("rows"), []
    if labels is not None:
        stats = stats.join(labels, key, "left")
        label_cols = [c for c in labels.columns if c != key]
    stats = splittable(stats, key)
    base = clean_amounts(tx, amount)
    joined = base.join(stats, on=key, how="left")
    out_cols = [c for c in tx.columns]
    return joined.select(
        *[F.col(c) for c in out_cols],
        *date_part_columns(ts),
        F.col("total_transaction_amount"),
        F.col("average_transaction_amount"),
        F.col("transaction_count"),
        F.coalesce(F.col("std_dev_transaction_amounts"), F.lit(0.0)).alias("std_dev_transaction_amounts"),
        *label_cols,
    )


def with_labels(featured: DataFrame, labels: DataFrame, key: str = CUSTOMER) -> DataFrame:
    """Featured rows with the columns of ``labels`` (one row per customer) at the end."""
    return featured.join(splittable(labels, key), key, "left").select(*featured.columns, *[c for c in labels.columns if c != key])


def feature_label_projection(featured: DataFrame) -> DataFrame:
    """Only the model inputs: identifiers, raw timestamp and legacy target dropped."""
    keep = ["transaction_amount", "age", "income", "gender", "education", "marital_status",
            *DATE_PART_COLUMNS, *AGGREGATE_COLUMNS]
    return featured.select(*keep)


def transactions_of(tx: DataFrame, customer_id: int, key: str = CUSTOMER) -> DataFrame:
    """All rows of one customer, unchanged (the filter reaches the Parquet scan)."""
    return tx.where(F.col(key) == F.lit(customer_id).cast("bigint"))
