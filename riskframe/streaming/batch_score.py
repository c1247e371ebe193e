"""Raw transaction files scored as a stream.

Each arriving micro-batch is parsed, its rejected lines are quarantined, and
the accepted lines get customer aggregates computed within that micro-batch
alone (as a batch scoring run would), the stored preprocessing and the
serving model's score. Scores are written exactly once per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskframe.operators import features as feats
from riskframe.operators import ingest
from riskframe.operators.preprocess import FEATURES_COL, Preprocessor
from riskframe.sources.upload_csv import read_scoring_lines
from riskframe.streaming.sinks import read_batches, write_batch

EXTRA = ["source_file", "line_no", "loaded_at"]


def process_lines(batch: DataFrame, batch_id: int, pre: Preprocessor, model, out: str) -> None:
    parsed = read_scoring_lines(batch, "batch_row_id", EXTRA).persist()
    write_batch(ingest.rejected_lines(parsed, key="batch_row_id"), f"{out}/rejected", batch_id)
    accepted = parsed.where(F.size("bad_fields") == 0).drop("bad_fields")
    scored = (pre.transform(feats.create_features(accepted))
              .select("batch_row_id", "customer_id", "source_file",
                      *model.named(F.col(FEATURES_COL), pre.feature_names)))
    write_batch(scored, f"{out}/scores", batch_id)
    parsed.unpersist()


def start(spark: SparkSession, source: str, schema: StructType, preprocessor_path: str, model,
          out: str, checkpoint: str, files_per_trigger: int = 1) -> StreamingQuery:
    """Load the stored preprocessor once and start scoring landing files."""
    pre = Preprocessor.load(spark, preprocessor_path)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source))
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, bid: process_lines(df, bid, pre, model, out))
            .trigger(availableNow=True).start())


def scores(spark: SparkSession, out: str) -> DataFrame:
    df = read_batches(spark, f"{out}/scores")
    if df is None:
        return spark.createDataFrame([], "batch_row_id BIGINT, customer_id BIGINT, source_file STRING, "
                                         "probability DOUBLE, prediction INT, batch_id INT")
    return df
