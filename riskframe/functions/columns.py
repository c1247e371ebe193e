"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default column names of the transaction schema.
CUSTOMER = "customer_id"
TXN_ID = "transaction_id"
AMOUNT = "transaction_amount"
TXN_DATE = "transaction_date"

TRANSACTION_COLUMNS = [
    "customer_id", "transaction_id", "transaction_amount", "transaction_date",
    "age", "income", "gender", "education", "marital_status", "target",
]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN is a missing value in the source data; Spark keeps it as a number."""
    return F.nanvl(col_of(c), F.lit(None).cast(T.DoubleType()))


def is_missing(c, dtype: T.DataType) -> Column:
    """Null, or NaN for floating columns."""
    c = col_of(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def date_part_columns(ts="transaction_date", prefix: str = "transaction") -> list[Column]:
    """Hour, day of month, month and year of a wall-clock timestamp."""
    ts = col_of(ts)
    return [
        F.hour(ts).alias(f"{prefix}_hour"),
        F.dayofmonth(ts).alias(f"{prefix}_day"),
        F.month(ts).alias(f"{prefix}_month"),
        F.year(ts).alias(f"{prefix}_year"),
    ]


def elapsed_days(start, end) -> Column:
    """Whole days of elapsed time from ``start`` to ``end`` (not calendar days)."""
    return F.timestamp_diff("DAY", col_of(start), col_of(end))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def seeded_md5_key(id_col, seed: int = 42) -> Column:
    """Lowercase hex MD5 of '<seed>:<id>', a reproducible pseudo-random order
    that any SQL engine can recompute."""
    text = F.coalesce(col_of(id_col).cast("string"), F.lit(""))
    return F.md5(F.concat(F.lit(f"{seed}:"), text))


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ident(name: str) -> str:
    """A backquoted Spark SQL identifier; names may carry data (category values)."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """A double literal that round-trips exactly."""
    if value != value or value in (float("inf"), float("-inf")):
        raise ValueError(f"not a finite number: {value}")
    return f"CAST({value!r} AS DOUBLE)"


def numeric_fields(schema: T.StructType) -> list[str]:
    """Integer and floating columns, in table order."""
    kinds = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
    return [f.name for f in schema.fields if isinstance(f.dataType, kinds)]


def string_fields(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
