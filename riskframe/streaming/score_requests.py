"""The scoring service as a stream: validate JSON requests as they land and
score the valid ones with the serving model.

The model's coefficients are read once, when the query starts. Each
micro-batch keeps, per request id, its earliest valid row (then the smaller
body) and emits it unless an earlier batch already emitted a row for that id
that is at least as early, however long ago. Only emitted rows in the batch's range
of ids are consulted: ids ascend with time, so Parquet statistics skip older batch
files, and only a batch with a very late retry reads more. Rejected requests go to a
quarantine sink with their reason. Both sinks are exactly-once per
batch id (see ``sinks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskframe.operators import scoring
from riskframe.streaming.sinks import read_batches, write_batch


def _first_valid(df: DataFrame) -> DataFrame:
    """Per request id, the earliest valid row (then the smaller body)."""
    best = F.min(F.struct("received_at", "body", "features")).alias("_b")
    return (df.where(F.col("is_valid")).groupBy("request_id").agg(best)
            .select("request_id", "_b.received_at", "_b.body", "_b.features"))


def process_requests(spark: SparkSession, batch: DataFrame, batch_id: int, model, out: str) -> None:
    """One micro-batch: quarantine invalid requests, emit first valid rows. A retry of a
    request that was scored before, however long ago, is not written again."""
    checked = scoring.validate_requests(batch).persist()
    write_batch(checked.where(~F.col("is_valid"))
                .select("request_id", "received_at", "client", "body", "reason"),
                f"{out}/rejected", batch_id)
    firsts = _first_valid(checked).persist()
    candidates = firsts
    low, high = firsts.agg(F.min("request_id"), F.max("request_id")).first()
    emitted = read_batches(spark, f"{out}/scores", before=batch_id) if low is not None else None
    if emitted is not None:
        # Ids ascend with time, so this range lets the scan skip old files, unless a very late retry asks for them.
        near = emitted.where(F.col("request_id").between(low, high))
        prior = (near.join(candidates.select("request_id"), "request_id", "left_semi")
                 .groupBy("request_id").agg(F.min(F.struct("received_at", "body")).alias("_p")))
        candidates = (candidates.join(prior, "request_id", "left")
                      .where(F.col("_p").isNull() |
                             (F.struct("received_at", "body") < F.col("_p")))
                      .drop("_p"))
    scored = candidates.select("request_id", "received_at", "body", *model.positional(F.col("features")))
    write_batch(scored, f"{out}/scores", batch_id)
    firsts.unpersist()
    checked.unpersist()


def start(spark: SparkSession, source: str, schema: StructType, model, out: str, checkpoint: str,
          available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Start the scoring stream over the Parquet files landing in ``source``."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: process_requests(spark, df, bid, model, out)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def final_scores(spark: SparkSession, out: str) -> DataFrame:
    """One row per request id with a valid request: the earliest one's score."""
    emitted = read_batches(spark, f"{out}/scores")
    if emitted is None:
        return spark.createDataFrame([], "request_id BIGINT, received_at TIMESTAMP_NTZ, "
                                         "probability DOUBLE, prediction INT")
    best = F.min(F.struct("received_at", "body", "probability", "prediction")).alias("_b")
    return (emitted.groupBy("request_id").agg(best)
            .select("request_id", "_b.received_at", "_b.probability", "_b.prediction"))
