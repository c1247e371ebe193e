"""Personal data in texts: fixed patterns, then candidates scored by boosted trees.

Generators propose overlapping spans that might be personal data, many of them not.
Trees judge a candidate by its format and what stands around it. They learn from the
fixed patterns' own verdicts on a sample of documents, also with the telltale country
code taken away and in other groups of digits, so they find the same data where its
writer left that out, and tell it from the numbers beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.boosting import BoostedTrees, train_trees
from riskframe.llm.storage import bounded_sample

# The last kind is what only the trees find.
KINDS = ["email", "ip", "card", "phone", "likely"]
SAMPLE_ROWS = 20_000
# Share of held-out spans above the threshold that must be right.
PRECISION = 0.99
# Candidates of a text that are scored at once.
BATCH = 1 << 14

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Possessive, and from the start of a number only: one pass however long the digits run.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_NUMBERS = re.compile(r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9])+")
_GROUP = re.compile("[0-9]+")
_COUNTRY_CODE = re.compile(r"\+[0-9]+[^0-9(]*")
_MAIL_LIKE = re.compile(r"(?<!\S)[^\s@]{1,64}(?:@|\x20?[(\[]at[)\]]\x20?)[^\s@]{3,253}")
_HINT = re.compile(r"(phone|tel|mobile|call|fax|cell|whatsapp|contact|mail|write|card|visa|account|ip|host|address)\W*$", re.I)
_AMOUNT = re.compile(r"^\s?(%|[$€£]|km|kg|cm|mm|usd|eur|percent|pages?|years?)", re.I)
FEATURES = ["digits", "length", "groups", "last_group", "spaces", "dashes", "dots", "brackets", "at_sign",
            "dot_behind_at", "letters", "luhn", "in_word", "hint", "money", "amount"]


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Found from the @ outward, so long runs without one cost nothing."""
    found, done = [], 0
    for m in _DOMAIN.finditer(text):
        before = text[max(done, text.rfind("@", 0, m.start()) + 1):m.start()]
        start = m.start() - len(before) + len(before.rstrip(_LOCAL))
        if start < m.start():
            found.append((start, m.end()))
            done = m.end()
    return found


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by the fixed patterns, by kind and then start. A match that
    fails its check is passed over whole."""
    spans = [("email", *s) for s in _emails(text)] if "@" in text else []
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (x.lstrip("0") for x in m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 15 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _address_like(text: str) -> Iterator[tuple[int, int]]:
    if "@" in text or "at)" in text or "at]" in text:
        yield from (m.span() for m in _MAIL_LIKE.finditer(text))


def _number_runs(text: str) -> Iterator[tuple[int, int]]:
    """Every run of neighbouring digit groups with 7 to 19 digits, so that a number is
    proposed alone whatever other numbers stand beside it."""
    for m in _NUMBERS.finditer(text):
        groups = [g.span() for g in _GROUP.finditer(text, *m.span())]
        for i, (start, _) in enumerate(groups):
            opened, digits = start > m.start() and text[start - 1] in "+(", 0
            for first, end in groups[i:i + 19]:
                digits += end - first
                if digits > 19:
                    break
                if digits >= 7:
                    yield start - opened, end


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Overlapping spans that might be personal data: what looks like an address, and
    runs of digit groups."""
    return chain(_address_like(text), _number_runs(text))


def features(text: str, start: int, end: int) -> list[float]:
    """The inputs named in FEATURES: the span's format, then its surroundings."""
    span, before, after = text[start:end], text[max(0, start - 16):start], text[end:end + 8]
    digits, groups = _digits(span), re.findall("[0-9]+", span)
    return [len(digits), end - start, len(groups), len(groups[-1]) if groups else 0, span.count(" "), span.count("-"),
            span.count("."), span.count("("), "@" in span, "." in span.partition("@")[2], sum(map(str.isalpha, span)),
            len(digits) > 12 and luhn(digits), before[-1:].isalnum() or after[:1].isalnum(),
            bool(_HINT.search(before)), before.rstrip()[-1:] in ("$", "€", "£"), bool(_AMOUNT.search(after))]


def _covered(text: str, spans: list[tuple[str, int, int]]) -> bytearray:
    """One byte for each character: 1 inside a span."""
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    return covered


def _rewritten(text: str, kind: str, start: int, end: int) -> list[list[float]]:
    """Features and verdicts for a card or phone number in other customary groups, and for
    its digits in groups that no such number has. Phone numbers stand twice in a row; a
    card's groups would pass the checksum across both."""
    digits, rows = _digits(text[start:end]), []
    groups = _GROUP.findall(text, start, end)[1:] if kind == "phone" else [digits[i:i + 4] for i in range(0, len(digits), 4)]
    odd = [digits[i:i + n] for i, n in ((0, 1), (1, 3), (4, 2), (6, 3), (9, 1), (10, 2), (12, 3), (15, 4)) if i < len(digits)]
    before, after = text[max(0, start - 16):start], text[end:end + 8]
    for written, right in [(mark.join(groups), True) for mark in " -."] + [(" ".join(odd), False)]:
        times = 2 if kind == "phone" else 1
        starts = [len(before) + i * (len(written) + 1) for i in range(times)]
        whole = {(s, s + len(written)) for s in starts if right}
        changed = before + " ".join([written] * times) + after
        rows += [[*map(float, features(changed, *c)), float(c in whole)] for c in _number_runs(changed)]
    return rows


def labelled_candidates(text: str) -> list[list[float]]:
    """Features and, last, the fixed patterns' verdict on each candidate of a text.

    A number is right if it is all that a pattern finds, or a phone number without its
    country code; parts of it are wrong. Where the patterns find nothing because of the
    numbers around, they judge the candidate by itself."""
    fixed = fixed_spans(text)
    covered = _covered(text, fixed)
    right = {(s, e) for _, s, e in fixed} | {(_COUNTRY_CODE.match(text, s).end(), e) for k, s, e in fixed if k == "phone"}
    rows = [[*map(float, features(text, *c)), float(any(s <= c[0] and c[1] <= e or c[0] <= s and e <= c[1] for _, s, e in fixed))]
            for c in _address_like(text)]
    for start, end in _number_runs(text):
        alone = covered.find(1, start, end) < 0 and any((s, e) == (0, end - start) for _, s, e in fixed_spans(text[start:end]))
        rows.append([*map(float, features(text, start, end)), float(alone or (start, end) in right)])
    return rows + [row for k, s, e in fixed if k in ("card", "phone") for row in _rewritten(text, k, s, e)]


@dataclass
class PersonalDataModel:
    trees: BoostedTrees | None = None
    threshold: float = 1.0

    def find(self, text: str | None) -> list[tuple[str, int, int]]:
        """All spans of a text by kind as in KINDS, then start. ``likely`` spans don't
        touch others; where candidates overlap, the best scored one stands."""
        if not text:
            return []
        fixed = fixed_spans(text)
        covered, scored, likely = _covered(text, fixed), [], []
        for batch in batched(candidates(text) if self.trees else (), BATCH):
            if open_ := [c for c in batch if covered.find(1, *c) < 0]:
                scores = self.trees.probabilities(np.array([features(text, *c) for c in open_], float))
                scored += [(-score, *c) for score, c in zip(scores, open_) if score >= self.threshold]
        for _, start, end in sorted(scored):
            if covered.find(1, start, end) < 0:
                covered[start:end] = b"\1" * (end - start)
                likely.append((start, end))
        return fixed + [("likely", *s) for s in sorted(likely)]


def fit_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      rows: int = SAMPLE_ROWS) -> PersonalDataModel:
    """Learn from the candidates of at most ``rows`` documents, chosen by a hash of their
    ids. The threshold is the least score above which PRECISION of a held-out
    fifth is right. Without both verdicts in the sample only the fixed patterns hold."""
    @F.pandas_udf("array<array<double>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([labelled_candidates(t) for t in texts])

    sample = (bounded_sample(docs.where(F.col(id_col).isNotNull()), F.col(id_col), rows)
              .where(F.col(text_col).rlike("[0-9@]"))
              .select(F.col(id_col).alias("id"), F.explode(found(text_col)).alias("x")).limit(5 * rows).toPandas())
    data = np.array(sample.sort_values("id")["x"].tolist()) if len(sample) else np.zeros((0, len(FEATURES) + 1))
    x, good = data[:, :-1], data[:, -1]
    held = np.arange(len(data)) % 5 == 4
    if len(set(good[~held])) < 2:
        return PersonalDataModel()
    trees = train_trees(x[~held], good[~held], [0] * len(FEATURES))
    score, right = trees.probabilities(x[held]), good[held]
    order = np.argsort(-score)
    precise = np.cumsum(right[order]) >= PRECISION * np.arange(1, len(order) + 1)
    return PersonalDataModel(trees, max(0.5, float(score[order][precise][-1])) if precise.any() else 1.0)


def personal_spans(text: Column, model: PersonalDataModel) -> Column:
    """Array of (kind, start, end in characters) for whole texts, by kind as in KINDS and
    then start; empty for null texts."""
    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def scanned(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(kind=k, start=s, end=e) for k, s, e in model.find(t)] for t in texts])
    return scanned(text)
