"""Customer transaction analytics and credit-risk scoring on Spark.

The package turns a table of customer transactions into model features, a
proxy default label from recency / frequency / monetary segmentation, a fitted
preprocessing pipeline, tuned classifiers and batch or streaming scores, and it
profiles any table for exploration. Every step is a DataFrame job; only fitted
statistics, cluster centres, coefficients and metrics reach the Spark driver.

Subpackages:
    sources    reading and writing tables, CSV text, model and run stores
    functions  column expressions and distributed helpers (ranks, quantiles)
    operators  DataFrame -> DataFrame building blocks
    plans      whole jobs over a folder of tables, one per published query
    streaming  the Structured Streaming jobs
"""

__version__ = "0.1.0"
