"""Intake of landed upload lines: typed parsing and the upsert into the
transaction table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import ingest
from riskframe.session import work_dir
from riskframe.sources.tables import read_table
from riskframe.sources.upload_csv import read_upload_lines

UPLOAD_EXTRA = ["source_file", "line_no", "loaded_at"]


def parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_upload_lines(read_table(spark, data_dir, "raw_uploads"), "upload_row_id", UPLOAD_EXTRA)


def read_upload_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columns of every upload line, with the fields that did not parse."""
    return parsed_uploads(spark, data_dir).drop(*UPLOAD_EXTRA)


def upsert(transactions: DataFrame, parsed: DataFrame, out: str, earlier: str | None = None) -> DataFrame:
    """One merge run: writes the merged ``transactions``, the ``quarantine`` of rejected
    lines and the keys of all ``merged_lines`` below ``out``, and returns the merged table.
    ``earlier`` is the ``out`` of the run that wrote ``transactions``; lines that it or
    runs before it merged change nothing, so repeating a run is safe."""
    spark = transactions.sparkSession
    merged = spark.read.parquet(f"{earlier}/merged_lines") if earlier else None
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)  # read by all three outputs
    ingest.rejected_lines(parsed).write.parquet(f"{out}/quarantine")
    keys = ingest.new_lines(parsed, merged).select(*ingest.LINE_KEY)
    (keys if merged is None else keys.unionByName(merged)).write.parquet(f"{out}/merged_lines")
    ingest.merge_uploads(transactions, parsed, merged).write.parquet(f"{out}/transactions")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/transactions")


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the upload lines into the transaction table; rejected lines go to
    a quarantine table. Returns the merged table as written."""
    return upsert(read_table(spark, data_dir, "transactions"), parsed_uploads(spark, data_dir), work_dir(spark, "ingest"))


MISSING_SQL = ", ".join("'" + t + "'" for t in
                     ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                      "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"])
_TS = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?"
       r"(?:Z|[+-][0-9]{2}:[0-9]{2})?)?$")


def typed_column_sql(c: str, kind: str) -> str:
    """SQL for one typed field of landed CSV text (missing tokens are null)."""
    m = f"({c} IN ({MISSING_SQL}))"
    if kind == "int":
        v = f"CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+$') THEN TRY_CAST({c} AS BIGINT) END"
    elif kind == "dbl":
        v = (f"CASE WHEN regexp_matches({c}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
             f"THEN TRY_CAST({c} AS DOUBLE) END")
    elif kind == "ts":
        g = [f"regexp_extract({c}, '{_TS}', {i})" for i in range(1, 8)]
        v = (f"CASE WHEN regexp_matches({c}, '{_TS}') THEN CAST(try_strptime(concat({g[0]}, '-', {g[1]}, '-', {g[2]}, ' ', "
             f"coalesce(nullif({g[3]}, ''), '00'), ':', coalesce(nullif({g[4]}, ''), '00'), ':', "
             f"coalesce(nullif({g[5]}, ''), '00'), '.', rpad(left({g[6]}, 6), 6, '0')), '%Y-%m-%d %H:%M:%S.%f') AS TIMESTAMP) END")
    else:
        return f"CASE WHEN {m} THEN NULL ELSE {c} END AS {c}"
    return f"CASE WHEN {m} THEN NULL ELSE {v} END AS {c}"


_UPLOAD_KINDS = [("customer_id", "int"), ("transaction_id", "int"), ("transaction_amount", "dbl"),
                 ("transaction_date", "ts"), ("age", "int"), ("income", "dbl"), ("gender", "str"),
                 ("education", "str"), ("marital_status", "str"), ("target", "int")]

READ_UPLOAD_CSV_SQL = (
    "WITH p AS (SELECT upload_row_id, " + ", ".join(typed_column_sql(c, k) for c, k in _UPLOAD_KINDS) +
    ", " + ", ".join(f"{c} AS raw_{c}" for c, _ in _UPLOAD_KINDS) + " FROM raw_uploads)\n"
    "SELECT upload_row_id, " + ", ".join(c for c, _ in _UPLOAD_KINDS) + ", list_filter([" +
    ", ".join(f"CASE WHEN {c} IS NULL AND raw_{c} NOT IN ({MISSING_SQL}) THEN '{c}' END"
              for c, k in _UPLOAD_KINDS if k != "str") +
    "], lambda x: x IS NOT NULL) AS bad_fields FROM p")

INGEST_UPLOADS_SQL = f"""
WITH parsed AS (SELECT p.*, u.source_file, u.line_no, u.loaded_at
                FROM ({READ_UPLOAD_CSV_SQL}) p JOIN raw_uploads u USING (upload_row_id)),
acc AS (SELECT * FROM parsed WHERE len(bad_fields) = 0),
firsts AS (SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY source_file, line_no
                                                      ORDER BY loaded_at, upload_row_id) = 1),
win AS (SELECT * FROM firsts WHERE transaction_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY transaction_id
                                   ORDER BY loaded_at DESC, source_file COLLATE C DESC, line_no DESC) = 1),
cols AS (SELECT 1)
SELECT customer_id, transaction_id,
       CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS transaction_amount,
       transaction_date, age, income, gender, education, marital_status, target
FROM transactions t WHERE transaction_id IS NULL OR transaction_id NOT IN (SELECT transaction_id FROM win)
UNION ALL
SELECT customer_id, transaction_id, transaction_amount, transaction_date, age, income, gender, education,
       marital_status, target FROM win
UNION ALL
SELECT customer_id, transaction_id, transaction_amount, transaction_date, age, income, gender, education,
       marital_status, target FROM firsts WHERE transaction_id IS NULL
"""
