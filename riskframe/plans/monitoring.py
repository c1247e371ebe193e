"""Jobs that watch the credit model: drift of its inputs, what each input says about the
risk label, and why a transaction got its score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import features as feats
from riskframe.operators import input_bins, scoring, segments
from riskframe.operators.preprocess import FEATURES_COL
from riskframe.plans import preparation, serving

INPUTS = [*feats.NUMERIC_FEATURES, *feats.CATEGORICAL_FEATURES]


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability of every model input between the history and the new batch."""
    batch = preparation.accepted_batch(preparation.score_batch_lines(spark, data_dir))
    return input_bins.population_stability(feats.create_features(preparation.transactions(spark, data_dir)),
                                           feats.create_features(batch))


def _bin_sql(c: str) -> str:
    value = f"CAST(len(list_filter(e_{c}, lambda e: e < round({c}, 4))) AS VARCHAR)" if c in feats.NUMERIC_FEATURES \
        else f"'=' || {c}"
    return f"CASE WHEN {c} IS NULL THEN 'null' ELSE {value} END"


INPUT_DRIFT_SQL = preparation.BATCH_MATRIX_CTE + ", edges AS (SELECT " + ", ".join(
    f"""list_transform(range(1, 10), lambda k: list_sort(list(round({c}, 4)) FILTER ({c} IS NOT NULL))
          [CAST(ceil(k * count({c}) / 10) AS BIGINT)]) AS e_{c}""" for c in feats.NUMERIC_FEATURES) + " FROM x)\n" + \
    "\nUNION ALL\n".join(f"""SELECT '{c}' AS column_name, sum((q - p) * ln(q / p)) AS psi,
       CAST(coalesce(max(h) FILTER (bin = 'null'), 0) AS BIGINT) AS history_nulls,
       CAST(coalesce(max(b) FILTER (bin = 'null'), 0) AS BIGINT) AS batch_nulls
FROM (SELECT bin, sum(h) AS h, sum(b) AS b, greatest(sum(h), 0.5) / (SELECT count(*) FROM x) AS p,
             greatest(sum(b), 0.5) / (SELECT count(*) FROM x2) AS q
      FROM (SELECT {_bin_sql(c)} AS bin, 1 AS h, 0 AS b FROM x, edges
            UNION ALL SELECT {_bin_sql(c)}, 0, 1 FROM x2, edges) GROUP BY bin)""" for c in INPUTS)


def weight_of_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of evidence of every bin of every model input against the proxy label."""
    tx = preparation.transactions(spark, data_dir)
    labelled = feats.create_features(tx, labels=segments.segment_customers(tx).labels())
    return input_bins.weight_of_evidence(labelled.where(F.col(preparation.LABEL).isNotNull()), preparation.LABEL)


def explain_batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every scored line of the new batch, what each input added to the log-odds of
    risk, and the inputs that raised it, strongest first."""
    pre = preparation.fitted_preprocessor(preparation.transactions(spark, data_dir))
    model = serving.load_serving_model(spark, data_dir)
    parts = scoring.contributions(FEATURES_COL, pre.feature_names, pre.feature_inputs, INPUTS, model.by_name)
    return (preparation.apply_to_batch(pre, preparation.score_batch_lines(spark, data_dir))
            .select("batch_row_id", "customer_id", model.named(F.col(FEATURES_COL), pre.feature_names)[0],
                    parts.alias("contributions"))
            .withColumn("reasons", scoring.reasons("contributions", INPUTS)))


_INPUT_NAMES_SQL = "[" + ", ".join(f"'{c}'" for c in INPUTS) + "]"

EXPLAIN_BATCH_SCORES_SQL = preparation.BATCH_MATRIX_CTE + f""",
s AS ({serving.RESOLVE_SERVING_MODEL_SQL}),
w AS (SELECT DISTINCT mw.position, mw.feature_name, mw.weight FROM model_weights mw JOIN s
        ON mw.model_name = s.model_name AND mw.version = s.version WHERE s.model_name = 'CreditRiskModel'),
cells AS (SELECT batch_row_id, unnest(features) AS v, unnest(names) AS nm FROM bx),
parts AS (SELECT cells.batch_row_id, [""" + ", ".join(
    f"coalesce(sum(cells.v * w.weight) FILTER (nm = 'num__{c}'), 0.0)" if c in feats.NUMERIC_FEATURES
    else f"coalesce(sum(cells.v * w.weight) FILTER (starts_with(nm, 'cat__{c}_')), 0.0)" for c in INPUTS) + f"""] AS contributions
          FROM cells LEFT JOIN w ON cells.nm = w.feature_name AND w.position > 0 GROUP BY cells.batch_row_id)
SELECT batch_row_id, customer_id,
       1 / (1 + exp(-(coalesce((SELECT weight FROM w WHERE position = 0), 0.0) + list_sum(contributions)))) AS probability,
       contributions,
       list_transform(list_sort(list_filter(
           list_transform(range(1, {len(INPUTS) + 1}), lambda i: {{'c': -contributions[i], 'i': i}}),
           lambda p: p.c < -1e-9)), lambda p: {_INPUT_NAMES_SQL}[p.i]) AS reasons
FROM bx JOIN parts USING (batch_row_id)
"""
