"""Secrets in texts: fixed patterns, then values in a credential's place that are hard to guess.

How hard is the number of guesses an attacker needs: the value is cut into common
words, dates, repeats, keyboard walks and single characters to try out, and dynamic
programming finds the cut with the fewest guesses. A placeholder or an ordinary word is
guessed soon; a random value is not. Which words are ordinary, the documents tell.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from math import log10

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import stored

KINDS = ["assign", "access", "hex", "credential"]
# Powers of ten of guesses from which a value counts as secret.
MIN_GUESSES = 10.0
REDACTED = "[SECRET]"
# Words of the documents that count as known, those in most documents first.
DICTIONARY_WORDS = 50_000
LONGEST_WORD = 24
# Rank of a word that only the text itself uses repeatedly.
LOCAL_RANK = 1000

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")

# What may stand before a credential, and the value behind it.
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|credentials?|secret|token|bearer|auth(?:orization)?|(?:api|access|private|"""
    r"""client|secret|encryption|signing)[ _-]?key)["']?\s{0,4}(?::=|=>|[:=]|\bis\b|(?<=bearer))\s{0,4}(?:(?:bearer|basic)\s)?"""
    r"""["'`]?([^\s"'`<>,;]{6,}+)|://[^\s/:@]++:([^\s/@]{6,}+)@""", re.I | re.A)
_CONTEXT_WORDS = ("pass", "pwd", "credential", "secret", "token", "bearer", "auth", "key", "://")

# Words that people put into passwords and placeholders, most common first.
COMMON_WORDS = ["password", "admin", "welcome", "login", "user", "test", "example", "changeme", "secret", "default",
                "letmein", "master", "guest", "root", "monkey", "dragon", "football", "baseball", "sunshine", "princess",
                "shadow", "superman", "iloveyou", "hello", "summer", "winter", "spring", "autumn", "love", "pass", "demo",
                "sample", "your", "here", "token", "key", "value", "string", "none", "null", "true", "false", "undefined",
                "placeholder", "redacted", "hidden", "database", "server", "localhost", "secure", "public", "private",
                "company", "office", "orange", "banana", "cookie", "freedom", "whatever", "trustno", "starwars",
                "computer", "internet", "google", "michael", "jordan", "charlie", "thomas", "daniel", "jessica"]
_ROWS = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "qazwsxedcrfvtgbyhnujm"]
_STEPS = {a + b for row in _ROWS for line in (row, row[::-1]) for a, b in zip(line, line[1:])}
_DATE = re.compile(r"(?:19|20)\d\d(?:([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
_DATE_GUESSES = log10(366 * 120)


def frequent_words(docs: DataFrame, text_col: str = "text", words: int = DICTIONARY_WORDS) -> list[str]:
    """At most so many words, those found in most documents first, from two documents on.
    What stands in a credential's place is left out, or copies of a document would make
    its credentials known. Null texts have no words.

    Words are taken by levels of about as many documents (within a tenth), and a level
    that no longer fits is left out whole, so only chosen words reach the driver.
    """
    outside = F.lower(F.regexp_replace(text_col, f"(?i){_CONTEXT.pattern}", " "))
    found = F.array_distinct(F.regexp_extract_all(outside, F.lit(rf"\p{{L}}{{3,{LONGEST_WORD}}}"), F.lit(0)))
    counts = stored(docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                    .where("n > 1").withColumn("level", F.floor(8 * F.log2("n"))))
    least, total = None, 0
    for level, size in sorted(counts.groupBy("level").count().collect(), reverse=True):
        total += size
        if total > words:
            break
        least = level
    chosen = counts.where(F.col("level") >= least).collect() if least is not None else []
    return [r["word"] for r in sorted(chosen, key=lambda r: (-r["n"], r["word"]))]


def ranked(words: Iterable[str] = ()) -> dict[str, int]:
    """Ranks from 1 of the common password words and, behind them, of ``words``."""
    return {w: i for i, w in enumerate(dict.fromkeys([*COMMON_WORDS, *words]), 1)}


def guess_cost(value: str, words: dict[str, int], local: Collection[str] = ()) -> float:
    """Power of ten of the guesses for the cheapest cut of ``value``. ``words`` ranks
    known words from 1; ``local`` ones count as LOCAL_RANK. Each piece also costs a
    factor of two for where it ends."""
    low, n = value.lower(), len(value)
    cost = [0.0] + [float("inf")] * n

    def offer(start: int, end: int, guesses: float) -> None:
        cost[end] = min(cost[end], cost[start] + guesses + log10(2))

    walk_end = repeat_end = 0
    for i in range(n):
        c = value[i]
        alphabet = 10 if c.isdigit() else 26 if c.isalpha() else 33
        cost[i + 1] = min(cost[i + 1], cost[i] + log10(alphabet))
        for end in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            word = low[i:end]
            if rank := words.get(word) or (word in local and LOCAL_RANK):
                shifted = value[i:end] not in (word, word.capitalize())
                offer(i, end, log10(rank) + (end - i) * log10(2) * shifted)
        if date := _DATE.match(value, i):
            offer(i, date.end(), _DATE_GUESSES)
        # A run is followed once; from inside it, only the way to its end is of use.
        if repeat_end <= i + 1:
            repeat_end = i + 1
            while repeat_end < n and value[repeat_end] == c:
                repeat_end += 1
        if repeat_end - i > 2:
            offer(i, repeat_end, log10(alphabet * (repeat_end - i)))
        if walk_end <= i + 1:
            walk_end = i + 1
            while walk_end < n and low[walk_end - 1:walk_end + 1] in _STEPS:
                walk_end += 1
        if walk_end - i > 2:
            offer(i, walk_end, log10(40 * (walk_end - i)))
    return cost[n]


def find_secrets(text: str | None, known: dict[str, int] | None = None,
                 min_guesses: float = MIN_GUESSES) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in a whole text, by start and then kind as in
    KINDS. ``credential`` spans are whole values found by guess cost, unless a
    fixed pattern already covers all of one. ``known`` words are guessed by their rank
    (the common ones if None), and so are words that the text uses repeatedly outside
    such values."""
    if not text:
        return []
    low, spans = text.lower(), []
    if any(w in low for w in _ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if any(w in low for w in _CONTEXT_WORDS):
        local, fixed = None, spans[:]
        known = known or ranked()
        values = [m.span(1 if m[1] else 2) for m in _CONTEXT.finditer(text)]
        for start, end in values:
            end = start + len(text[start:end].rstrip(".!?)]}"))
            if end - start < 6 or any(s <= start and end <= e for _, s, e in fixed):
                continue
            if local is None:
                local = _repeated_words(text, values)
            if guess_cost(text[start:end], known, local) >= min_guesses:
                spans.append(("credential", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _repeated_words(text: str, values: list[tuple[int, int]]) -> set[str]:
    """Words that a text uses repeatedly outside ``values``. Inside, a repeated credential
    would make itself known."""
    once, twice = set(), set()
    for start, end in zip([0, *(e for _, e in values)], [*(s for s, _ in values), len(text)]):
        for word in re.findall(rf"[^\W\d_]{{3,{LONGEST_WORD}}}", text[start:end].lower()):
            (twice if word in once else once).add(word)
    return twice


def redact(text: str | None, spans: list[tuple[str, int, int]], mark: str = REDACTED) -> str | None:
    """The text with each run of overlapping spans replaced by ``mark``."""
    if not spans:
        return text
    parts, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def secrets(text: Column, words: Iterable[str] = ()) -> Column:
    """Struct of ``spans`` (array of kind, start, end in characters) and ``redacted`` for
    whole texts. ``words`` are ordinary ones, as ``frequent_words`` finds them. Null and
    empty texts have no spans and stay as they are; equal texts get equal results."""
    known = ranked(words)

    @F.pandas_udf("struct<spans array<struct<kind string, start int, end int>>, redacted string>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        found = [find_secrets(t, known) for t in texts]
        return pd.DataFrame({"spans": [[dict(kind=k, start=s, end=e) for k, s, e in f] for f in found],
                             "redacted": [redact(t, f) for t, f in zip(texts, found)]})
    return scanned(text)


def secret_spans(text: Column, words: Iterable[str] = ()) -> Column:
    """The ``spans`` of ``secrets`` alone."""
    known = ranked(words)

    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def scanned(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(kind=k, start=s, end=e) for k, s, e in find_secrets(t, known)] for t in texts])
    return scanned(text)
