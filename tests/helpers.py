"""Comparison helpers shared by the tests."""

import datetime as dt
import math

import pandas as pd

# Fixture A: a published worked example: seven transactions of four customers with known
# aggregates, RFM values and segments.
FIXTURE_A = [
    (1, 101, 100.0, "2023-01-15 10:30:00", 35, 50000.0, "Male", "Bachelor", "Married", 0),
    (1, 102, 200.0, "2023-01-16 12:00:00", 35, 50000.0, "Male", "Bachelor", "Married", 0),
    (2, 103, 50.0, "2023-01-17 08:00:00", 45, 75000.0, "Female", "Master", "Single", 1),
    (2, 104, 75.0, "2023-01-18 14:00:00", 45, 75000.0, "Female", "Master", "Single", 1),
    (3, 105, 150.0, "2023-01-19 18:45:00", 28, 60000.0, "Male", "PhD", "Married", 0),
    (3, 106, 250.0, "2023-01-20 09:00:00", 28, 60000.0, "Male", "PhD", "Married", 0),
    (4, 107, 300.0, "2023-01-21 11:00:00", 50, 80000.0, "Female", "Bachelor", "Single", 1),
]

TX_DDL = ("customer_id BIGINT, transaction_id BIGINT, transaction_amount DOUBLE, transaction_date TIMESTAMP_NTZ, "
          "age BIGINT, income DOUBLE, gender STRING, education STRING, marital_status STRING, target BIGINT")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def tx_frame(spark, rows):
    return spark.createDataFrame([(*r[:3], ts(r[3]) if isinstance(r[3], str) else r[3], *r[4:]) for r in rows],
                                 TX_DDL)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def close(a, b, tol=1e-6) -> bool:
    if a == b:
        return True
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(close(x, y, tol) for x, y in zip(a, b))
    return False


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, tol=1e-6):
    assert list(got.columns) == list(want.columns)
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w)
    bad = [(x, y) for x, y in zip(g, w) if not close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
