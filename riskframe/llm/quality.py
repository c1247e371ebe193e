"""Document quality: fixed rules on text statistics, then boosted trees over them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.boosting import BoostedTrees, train_trees
from riskframe.llm.storage import bounded_sample

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 5000
# Share of good held-out documents that the trees may reject at most.
GOOD_LOST = 0.002

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Inputs of the trees, and whether more of it may only lower (-1) the quality.
FEATURES = {"words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
            "upper_share": -1, "shout_share": -1, "digit_share": -1, "stop_share": 0, "distinct_share": 0,
            "line_words": 0}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    if len(words) < 4:
        return 0
    index: dict[bytes, int] = {}
    ids = np.array([index.setdefault(w, len(index)) for w in words])
    pairs = ids[:-2] * len(index) + ids[1:-1]
    if len(index) ** 3 >= 1 << 62:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, same, counts = np.unique(pairs * len(index) + ids[2:], return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[same] > 1)
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[again + k] = True
    return int(inside.sum())


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts named in COUNTS and the inputs named in FEATURES, of a whole text.
    Words end at ASCII white space; a null text has none."""
    text = text or ""
    data = text.encode()
    words = data.split()
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = len(text) - int(seen[9:14].sum() + seen[32])
    symbols = int(seen[list(b"#*$%&|<>")].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    dup_lines, repeats = len(lines) - len(set(lines)), repeated_words(words)
    n, c = max(len(words), 1), max(chars, 1)
    return ([len(words), chars, symbols, dup_lines, repeats],
            [np.log1p(len(words)), chars / n, symbols / c, dup_lines / max(len(lines), 1), repeats / n,
             seen[65:91].sum() / c, seen[33] / c, seen[48:58].sum() / c, (seen[44] + seen[46]) / n,
             len(set(words)) / n, n / max(len(lines), 1)])


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """The fixed rules: too few words, or most of them in repeated windows."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


@dataclass
class QualityModel:
    """Trees that give the probability of a good document, and the least one to keep it.
    Without labelled rows there are no trees, and only the fixed rules hold."""
    trees: BoostedTrees | None
    threshold: float = 0.0


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", rows: int = SAMPLE_ROWS) -> QualityModel:
    """Trained on at most ``rows`` labelled rows, chosen by a hash of their ids. The
    threshold keeps all but a small share (GOOD_LOST) of the good rows in a held-out fifth."""
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t)[1] for t in texts])

    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = (bounded_sample(known, F.col(id_col), rows)
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("good")).limit(rows))
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(chosen), "id")  # at most ``rows`` rows
              .select("id", "good", features("text").alias("x")).limit(rows).toPandas().sort_values("id"))
    good = sample["good"].to_numpy()
    if len(set(good)) < 2:
        return QualityModel(None)
    x, held = np.array(sample["x"].tolist()), np.arange(len(good)) % 5 == 4
    trees = train_trees(x[~held], good[~held], list(FEATURES.values()))
    kept = trees.probabilities(x[held & (good == 1)])
    return QualityModel(trees, min(0.5, float(np.quantile(kept, GOOD_LOST))) if len(kept) else 0.5)


def quality(text: Column, model: QualityModel) -> Column:
    """Struct of the counts in COUNTS (long) and ``score``, for whole texts."""
    @F.pandas_udf(f"struct<{', '.join(f'{c} long' for c in COUNTS)}, score double>")
    def measured(texts: pd.Series) -> pd.DataFrame:
        found = [text_statistics(t) for t in texts]
        out = pd.DataFrame([f[0] for f in found], columns=COUNTS, dtype="int64")
        score = model.trees.probabilities(np.array([f[1] for f in found])) if model.trees and found else 1.0
        return out.assign(score=score)
    return measured(text)


def with_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, counts, ``base_failed``, ``score`` and ``kept``.
    Null and empty texts have no words and fail; repeated rows are judged alike."""
    return (docs.select(id_col, quality(F.col(text_col), model).alias("q")).select(id_col, "q.*")
            .withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= model.threshold)))
