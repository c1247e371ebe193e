"""Rows seen in the order of their time, within a customer or an account: aggregates as
they stood at each transaction, and credits matched to the payments they reverse.

One customer may hold a large part of all rows, so no task orders a whole history.
Histories are cut into blocks of time. Each block is ordered by itself, and what came
before it is added from a table of one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import AMOUNT, CUSTOMER, TXN_DATE, nan_to_null
from riskframe.operators.features import clean_amounts, splittable

BLOCK = "HOUR"


def _so_far(keys: list[str], order: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _earlier(keys: list[str], order: str) -> Window:
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def features_as_of(tx: DataFrame, key: str = CUSTOMER, amount: str = AMOUNT, ts: str = TXN_DATE) -> DataFrame:
    """Every row with total, mean, count and sample deviation of its customer's known
    amounts up to and including the row's moment, all rows of that moment counted.

    Later transactions change no row, so a model can learn from these without seeing the
    future. Rows without a customer get null total, mean and count and deviation 0.
    """
    rows = clean_amounts(tx, amount)
    known = F.col(amount).isNotNull()
    # Squares are summed as distances from the customer's first amount: it is part of every
    # later aggregate, so their rounding error stays small against the deviation.
    first = (rows.where(F.col(key).isNotNull() & known).groupBy(key)
             .agg(F.min(F.struct(ts, amount))[amount].alias("_first")))
    away = F.col(amount) - F.col("_first")
    parts = ["_sum", "_n", "_away", "_squares"]
    # Dealt by block after the join: grouped as the join leaves them, all rows of a customer would stay in one task.
    moments = (rows.where(F.col(key).isNotNull()).select(key, ts, amount, F.date_trunc(BLOCK, ts).alias("_block"))
               .join(splittable(first, key), key, "left").repartition(key, "_block")
               .groupBy(key, "_block", ts).agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias("_sum"), F.count(amount).alias("_n"),
                                     F.coalesce(F.sum(away), F.lit(0.0)).alias("_away"), F.coalesce(F.sum(away * away), F.lit(0.0)).alias("_squares")))
    blocks = moments.groupBy(key, "_block").agg(*[F.sum(p).alias(p) for p in parts])
    before = blocks.select(key, "_block", *[F.coalesce(F.sum(p).over(_earlier([key], "_block")), F.lit(0)).alias(f"{p}_before") for p in parts])
    total, n, away, squares = (F.sum(p).over(_so_far([key, "_block"], [ts])) + F.col(f"{p}_before") for p in parts)
    spread = F.greatest(squares - away * away / n, F.lit(0.0))
    found = (moments.join(before, [key, "_block"])
             .select(key, ts, total.alias("total_transaction_amount"), F.when(n > 0, total / n).alias("average_transaction_amount"),
                     n.alias("transaction_count"), F.when(n > 1, F.sqrt(spread / (n - 1))).otherwise(0.0).alias("std_dev_transaction_amounts")))
    added = ["total_transaction_amount", "average_transaction_amount", "transaction_count"]
    return (rows.join(found.repartition(F.xxhash64(key, ts)), [key, ts], "left")
            .select(*tx.columns, *added, F.coalesce("std_dev_transaction_amounts", F.lit(0.0)).alias("std_dev_transaction_amounts")))


def match_reversals(events: DataFrame, account: str = "account_id", amount: str = "amount", ts: str = "event_time",
                    id_col: str = "event_id", keep: list[str] | None = None) -> DataFrame:
    """Every credit (negative amount) with ``payment``, a struct of the id and the ``keep``
    columns of the payment that it reverses, or null.

    In the order of time and id, a credit reverses the latest payment of its account with
    the opposite amount that no earlier credit has reversed. Payments and credits of one
    account and size thus open and close like brackets: a credit's payment is the event
    before it at its own depth. Zero and NaN amounts are neither.
    """
    keep = keep or []
    value = nan_to_null(amount)
    group, order = [account, "_size"], [ts, id_col]
    steps = (events.where(value != 0).select(account, amount, ts, id_col, *keep, F.abs(amount).alias("_size"), F.signum(amount).cast("long").alias("_step"),
                                             F.date_trunc(BLOCK, ts).alias("_block"))
             .withColumn("_open", F.sum("_step").over(_so_far([*group, "_block"], order)))
             .withColumn("_least", F.min("_open").over(_so_far([*group, "_block"], order))))
    blocks = steps.groupBy(*group, "_block").agg(F.sum("_step").alias("_sum"), F.min("_least").alias("_low"))
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_sum").over(_earlier(group, "_block")), F.lit(0)))
    blocks = blocks.select(*group, "_block", "_before",
                           F.least(F.lit(0), F.min(F.col("_before") + F.col("_low")).over(_earlier(group, "_block"))).alias("_least_before"))
    open_ = F.col("_open") + F.col("_before") - F.least(F.col("_least") + F.col("_before"), F.col("_least_before"))
    event = F.struct(F.col("_step"), F.col(id_col), *keep)
    placed = (steps.join(blocks, [*group, "_block"])
              .select(account, amount, ts, id_col, *keep, "_size", "_step", "_block", (open_ + (F.col("_step") < 0).cast("long")).alias("_depth"),
                      event.alias("_event")))
    # The event before at the same depth: in the block, or the last one of the block before.
    level = [*group, "_depth"]
    last = placed.groupBy(*level, "_block").agg(F.max(F.struct(ts, id_col, "_event"))["_event"].alias("_event"))
    last = last.select(*level, "_block", F.lag("_event").over(Window.partitionBy(*level).orderBy("_block")).alias("_from_before"))
    found = (placed.withColumn("_previous", F.lag("_event").over(Window.partitionBy(*level, "_block").orderBy(*order)))
             .where("_step < 0").join(last, [*level, "_block"])
             .withColumn("_previous", F.coalesce("_previous", "_from_before")))
    payment = F.when(F.col("_previous._step") > 0, F.struct(*[F.col(f"_previous.{c}").alias(c) for c in (id_col, *keep)]))
    return found.select(id_col, account, amount, *keep, payment.alias("payment"))


def rfm_by_quarter(tx: DataFrame, least_customers: int = 3, key: str = CUSTOMER, txn_id: str = "transaction_id",
                   amount: str = AMOUNT, ts: str = TXN_DATE) -> DataFrame:
    """Recency, Frequency and Monetary of every customer as of the end of each quarter with
    a transaction, once so many customers have occurred. One pass over the transactions
    gives each customer's quarters; later ones add up earlier ones."""
    quarter = F.date_trunc("QUARTER", ts).cast("date")
    cells = (tx.groupBy(key, quarter.alias("quarter"))
             .agg(F.max(ts).alias("_last"), F.count(txn_id).alias("_n"), F.coalesce(F.sum(nan_to_null(amount)), F.lit(0.0)).alias("_sum")))
    quarters = (cells.groupBy("quarter").agg(F.max("_last").alias("_last"))
                .select("quarter", (F.max("_last").over(Window.orderBy("quarter")) + F.expr("INTERVAL 1 DAY")).alias("_snapshot")))  # a row per quarter
    seen = cells.where(F.col(key).isNotNull())
    since = seen.groupBy(key).agg(F.min("quarter").alias("_since")).crossJoin(F.broadcast(quarters.agg(F.max("quarter").alias("_until"))))
    listed = (since.select(key, F.explode(F.expr("sequence(_since, _until, INTERVAL 3 MONTH)")).alias("quarter"))
              .join(F.broadcast(quarters), "quarter").join(seen, [key, "quarter"], "left"))
    so_far = _so_far([key], ["quarter"])
    found = listed.select("quarter", key, F.timestamp_diff("DAY", F.max("_last").over(so_far), F.col("_snapshot")).alias("Recency"),
                          F.sum("_n").over(so_far).alias("Frequency"), F.sum("_sum").over(so_far).alias("Monetary"))
    enough = found.groupBy("quarter").agg(F.count(F.lit(1)).alias("_customers")).where(F.col("_customers") >= least_customers)
    return found.join(F.broadcast(enough.select("quarter")), "quarter")
