"""Language identification: averaged hashed subword embeddings with a linear softmax.

A text is the mean of the embeddings of its subwords, letter sequences of two to four
characters hashed into a fixed number of rows. The model is trained by stochastic
gradient descent on a bounded sample and applied to whole texts, where embedding and
output layer fold into one small table of scores for a subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.storage import join_side

BUCKET_BITS = 15
# Rows of each language that the model learns from.
SAMPLE_ROWS = 1000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def subwords(text: str, step: int = 1 << 20) -> Iterator[np.ndarray]:
    """Buckets of all subwords of a text, a bounded number of characters at a time. A
    subword has letters inside and may have one other character, read as a gap, at
    either end."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    for k in range(0, len(codes) - 1, step):
        part = codes[k:k + step + 3]
        letter = _letters()[part]
        part = np.where(letter, part, np.uint32(32))
        for size in (2, 3, 4):
            n = min(step, len(part) - size + 1)
            if n < 1:
                continue
            inner = letter[1:1 + n] if size > 2 else letter[:n] | letter[1:1 + n]
            if size == 4:
                inner = inner & letter[2:2 + n]
            hashed = np.full(n, size, np.uint32)
            for i in range(size):
                hashed = (hashed ^ part[i:i + n]) * np.uint32(0x9E3779B1)
                hashed ^= hashed >> np.uint32(15)
            yield hashed[inner] >> np.uint32(32 - BUCKET_BITS)


def bucket_counts(text: str) -> np.ndarray:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for found in subwords(text):
        counts += np.bincount(found, minlength=len(counts))
    return counts


@dataclass
class LanguageModel:
    """``scores``: the logit that a subword adds for each language. ``sharpness``
    scales logits so that probabilities agree with how often predictions are right."""
    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0

    def logits(self, text: str) -> np.ndarray | None:
        """None for a text without a letter."""
        total, n = np.zeros(len(self.languages)), 0
        for found in subwords(text):
            total += np.bincount(found, minlength=len(self.scores)) @ self.scores if len(found) > 1 << 14 \
                else self.scores[found].sum(0)
            n += len(found)
        return total / n + self.bias if n else None

    def predict(self, text: str | None) -> tuple[str, float]:
        logits = self.logits(text) if text and self.languages else None
        if logits is None:
            return UNKNOWN, 0.0
        p = softmax(self.sharpness * logits)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train_language_model(rows: list[tuple[str, np.ndarray, np.ndarray]], size: int = 16, epochs: int = 4,
                         rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit on (language, subword buckets, their counts). Every fifth row is left out of
    the descent and used to calibrate the probabilities."""
    languages = sorted({r[0] for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0))
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (1 << BUCKET_BITS, size))
    out, bias = rng.normal(0, 0.1, (size, len(languages))), np.zeros(len(languages))
    data = [(languages.index(lang), buckets, (counts / counts.sum()).astype(np.float32)) for lang, buckets, counts in rows]
    fit = [d for i, d in enumerate(data) if i % 5 != 4]
    for epoch in range(epochs):
        for k in rng.permutation(len(fit)):
            y, buckets, share = fit[k]
            mean = share @ embed[buckets]
            error = softmax(mean @ out + bias)
            error[y] -= 1
            step = rate * (1 - epoch / epochs)
            towards = out @ error
            out -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            # rows share the step by their weight; the factor makes up for long texts' small weights
            embed[buckets] -= step * np.outer(share * min(len(share), 200), towards)
    model = LanguageModel(languages, embed @ out, bias)
    held = data[4::5] or data
    logits = np.array([share @ model.scores[buckets] + bias for _, buckets, share in held])
    truth = np.array([y for y, *_ in held])
    grid = np.geomspace(0.1, 10, 41)
    loss = [-np.log(softmax(s * logits)[np.arange(len(truth)), truth] + 1e-12).mean() for s in grid]
    model.sharpness = float(grid[int(np.argmin(loss))])
    return model


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Model of the languages in ``labelled``, trained on at most ``rows`` rows of each,
    chosen by a hash of their ids, so that rare languages are learned too. Whole texts are read where they lie; only subword
    counts, of bounded size, reach the driver. Rows without language or letter are skipped."""
    @F.pandas_udf("struct<buckets binary, counts binary>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        found = [bucket_counts(t) for t in texts]
        at = [np.flatnonzero(c) for c in found]
        return pd.DataFrame({"buckets": [i.astype("<u2").tobytes() for i in at],
                             "counts": [c[i].clip(max=2 ** 32 - 1).astype("<u4").tobytes() for c, i in zip(found, at)]})

    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    keyed = known.select(F.col(lang_col).cast("string").alias("lang"), F.xxhash64(id_col).alias("digest"), F.col(text_col).alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("digest"))
    # The cuts are found without reading texts. A language's smallest hashes lie in its share of the range of hashes;
    # twice that share is ranked, not all rows. Rows that share an id share its hash, so the second pass counts again.
    ranked, n = 2 * max(rows, 50), F.count(F.lit(1))
    shares = join_side(keyed.groupBy("lang").agg(
        F.when(n > ranked, (2.0 ** 64 * ranked / n - 2.0 ** 63).cast("long")).otherwise(2 ** 63 - 1).alias("most")))
    cuts = join_side(keyed.select("lang", "digest").join(shares, "lang").where("digest <= most").select("lang", "digest", place.alias("place"))
                     .where(F.col("place") <= rows).groupBy("lang").agg(F.max("digest").alias("cut")))
    sample = (keyed.join(cuts, "lang").where("digest <= cut").select("lang", "digest", counted("text").alias("found"))
              .withColumn("place", place).where(F.col("place") <= rows).select("lang", "found.buckets", "found.counts").toArrow())
    learned = [(lang.as_py(), np.frombuffer(buckets.as_py(), "<u2"), np.frombuffer(counts.as_py(), "<u4"))
               for lang, buckets, counts in zip(*sample.columns) if buckets.as_py()]
    return train_language_model(sorted(learned, key=lambda r: (int(r[2].sum()), int(r[1].sum()))))


def language_of(text: Column, model: LanguageModel, min_score: float = 0.5) -> Column:
    """Struct of ``lang``, ``score`` (calibrated probability) and ``rejected``, for whole
    texts. Null texts and those without a letter are `und` with score 0. A text is
    rejected if it is `und`, or if its language is more likely wrong than right."""
    @F.pandas_udf("struct<lang string, score double, rejected boolean>")
    def identified(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])
        return found.assign(rejected=found["score"] < min_score)
    return identified(text)
