"""Benchmark passages in training documents, also with other numbers, names and units.

Texts are compared as templates: numbers, names (capitalised words) and units are
replaced by typed placeholders. Documents are cut into consecutive windows of a few
words, benchmark items into windows from every word on, so a shared run of words holds
whole windows of the document wherever it starts. Windows are joined by the hash of
their template, or of their words if most are placeholders. Short items are compared
whole, with the document's words from every word on. What stood in the placeholders
must then correspond one to one between item and document, as it does in a copy and in
a question with new values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import join_side

WINDOW_WORDS = 5
# Windows in line that make a leak. A shared run of 3 * 5 - 1 = 14 words always has two.
LEAST_WINDOWS = 2
# Windows of all items together that are broadcast; beyond, both sides are shuffled.
BROADCAST_WINDOWS = 1_000_000

UNITS = ["mm", "cm", "m", "km", "inches", "feet", "miles", "mg", "g", "kg", "pounds", "tons", "ml", "liters", "litres",
         "gallons", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "cents", "dollars", "euros",
         "percent", "degrees"]

# Matches begin at the first character of a word only. Trying every character would take
# time quadratic in the length of a word, and some texts hold one of a megabyte.
_START = r"(?<![\p{L}\p{N}])"
_WORD = r"[\p{L}\p{N}]++[^\p{L}\p{N}]*+"


def word_windows(text: Column, words: int) -> Column:
    """Consecutive windows of so many words. Words are runs of letters and digits; a
    shorter rest is no window."""
    return F.regexp_extract_all(text, F.lit(f"{_START}(?:{_WORD}){{{words}}}"), F.lit(0))


def every_window(text: Column, words: int) -> Column:
    """Windows of so many words from every word on."""
    return F.regexp_extract_all(text, F.lit(rf"{_START}(?=((?:{_WORD}){{{words}}}))[\p{{L}}\p{{N}}]++"), F.lit(1))


def short_lines(text: Column, below: int) -> Column:
    """Whole lines of one word and more, but fewer than ``below``."""
    word = r"[\p{L}\p{N}]++[^\p{L}\p{N}\n]*+"
    return F.regexp_extract_all(text, F.lit(rf"(?m)^[^\p{{L}}\p{{N}}\n]*+((?:{word}){{1,{below - 1}}})$"), F.lit(1))


def plain(window: Column) -> Column:
    """The words alone, one space between them."""
    return F.trim(F.regexp_replace(window, r"[^\p{L}\p{N}]+", " "))


def template(words: Column) -> Column:
    """``plain`` words with numbers as 0, units behind a number as 1 and names as 2."""
    numbers = F.regexp_replace(words, _START + r"\p{L}*+\p{N}[\p{L}\p{N}]*+", "0")
    units = F.regexp_replace(numbers, rf"(?<=0 )(?:{'|'.join(UNITS)})(?= |$)", "1")
    return F.regexp_replace(units, r"\p{Lu}\p{L}*+", "2")


def slots(words: Column, pattern: Column) -> Column:
    """What stands at the placeholders of a template."""
    return F.transform(F.filter(F.arrays_zip(F.split(words, " ").alias("word"), F.split(pattern, " ").alias("kind")),
                                lambda x: x["kind"].isin("0", "1", "2")), lambda x: F.concat(x["kind"], x["word"]))


def match_key(words: Column, pattern: Column) -> Column:
    """What two windows must share: the template, or the words themselves where most are
    placeholders, as in titles and lists of names, whose template says nothing."""
    kinds = F.split(pattern, " ")
    return F.when(2 * F.size(F.filter(kinds, lambda x: x.isin("0", "1", "2"))) > F.size(kinds), words).otherwise(pattern)


def item_windows(items: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """Distinct windows of all items from every word on."""
    shifted = F.array(*[word_windows(F.regexp_replace(F.col(text_col), rf"^[^\p{{L}}\p{{N}}]*+(?:{_WORD}){{{s}}}", ""), words)
                        for s in range(words)])
    return (items.select(F.col(id_col).alias("item_id"), F.posexplode(shifted).alias("shift", "windows"))
            .select("item_id", "shift", F.posexplode("windows").alias("nth", "window"))
            .select("item_id", (F.col("nth") * words + F.col("shift")).alias("item_at"), plain(F.col("window")).alias("item_words"))
            .withColumn("pattern", template(F.col("item_words")))
            .withColumn("item_key", match_key(F.col("item_words"), F.col("pattern")))
            .select("item_id", "item_at", F.xxhash64("item_key").alias("hash"), "item_key", "pattern",
                    slots(F.col("item_words"), F.col("pattern")).alias("item_slots")).distinct())


def short_item_matches(docs: DataFrame, items: DataFrame, below: int, words: int, id_col: str, text_col: str,
                       item_id_col: str, item_text_col: str) -> DataFrame | None:
    """Where documents hold a whole item of fewer than ``below`` words; None without such
    items. Documents are cut into windows of only the lengths that items have. An item of
    fewer than ``words`` words, such as a name, is looked for as a line of its own."""
    whole = (items.select(F.col(item_id_col).alias("item_id"), plain(F.col(item_text_col)).alias("item_words"))
             .withColumn("length", F.size(F.split("item_words", " "))).where((F.col("item_words") != "") & (F.col("length") < below))
             .withColumn("pattern", template(F.col("item_words")))
             .withColumn("item_key", match_key(F.col("item_words"), F.col("pattern")))
             .select("item_id", "length", F.xxhash64("item_key").alias("hash"), "item_key", "pattern",
                     slots(F.col("item_words"), F.col("pattern")).alias("item_slots")).distinct())
    whole = join_side(whole, BROADCAST_WINDOWS)
    lengths = sorted(r["length"] for r in whole.select("length").distinct().collect())
    if not lengths:
        return None
    windows = [every_window(F.col(text_col), n) for n in lengths if n >= words]
    if lengths[0] < words:
        windows.append(short_lines(F.col(text_col), words))
    return (docs.select(F.col(id_col).alias("id"), F.explode(F.concat(*windows)).alias("window"))
            .select("id", plain(F.col("window")).alias("doc_words"))
            .withColumn("doc_pattern", template(F.col("doc_words")))
            .withColumn("doc_key", match_key(F.col("doc_words"), F.col("doc_pattern")))
            .withColumn("hash", F.xxhash64("doc_key"))
            .join(whole, "hash").where("doc_key = item_key")
            .select("id", "item_id", (F.col("length") >= words).cast("long").alias("n_windows"),
                    F.array_distinct(F.arrays_zip("item_slots", slots(F.col("doc_words"), F.col("pattern")).alias("doc_slots"))).alias("pairs")))


def leaked_items(docs: DataFrame, benchmark: DataFrame, words: int = WINDOW_WORDS, least_windows: int = LEAST_WINDOWS,
                 id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                 item_text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark item it repeats: the document's id,
    ``item_id``, ``n_windows`` (shared windows in line) and ``reworded`` (true if
    numbers, names or units differ).

    A run of ``(least_windows + 1) * words - 1`` shared words is always found, with other
    numbers, names and units too unless they are most of a window, and less than
    ``least_windows * words`` never is. An item shorter than that run is found wherever
    it stands whole, as one window. One of fewer than ``words`` words is found only where it
    is a whole line, with 0 windows: too little to call the document a copy. Null texts and those without a word match nothing.
    Documents with the same id, or none, are reported as one.
    """
    windows = join_side(item_windows(benchmark, words, item_id_col, item_text_col), BROADCAST_WINDOWS)
    met = (docs.select(F.col(id_col).alias("id"), F.posexplode(word_windows(F.col(text_col), words)).alias("nth", "window"))
           .select("id", "nth", plain(F.col("window")).alias("doc_words"))
           .withColumn("doc_pattern", template(F.col("doc_words")))
           .withColumn("doc_key", match_key(F.col("doc_words"), F.col("doc_pattern")))
           .withColumn("hash", F.xxhash64("doc_key"))
           .join(windows, "hash").where("doc_key = item_key")
           .select("id", "item_id", "item_at", (F.col("nth") * words - F.col("item_at")).alias("line"),
                   F.arrays_zip("item_slots", slots(F.col("doc_words"), F.col("pattern")).alias("doc_slots")).alias("pairs")))
    # A line has each window of its item once, so what is gathered is as long as the item.
    lines = (met.groupBy("id", "item_id", "line")
             .agg(F.count_distinct("item_at").alias("n_windows"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
             .where(F.col("n_windows") >= least_windows).select("id", "item_id", "n_windows", "pairs"))
    short = short_item_matches(docs, benchmark, (least_windows + 1) * words - 1, words, id_col, text_col, item_id_col, item_text_col)
    lines = ((lines if short is None else lines.unionByName(short))
             .withColumn("values", F.size(F.array_distinct(F.transform("pairs", lambda p: p["item_slots"]))))
             .where(4 * (F.size("pairs") - F.col("values")) <= F.size("pairs")))
    return (lines.withColumn("reworded", F.exists("pairs", lambda p: p["item_slots"] != p["doc_slots"]))
            .groupBy("id", "item_id").agg(F.max("n_windows").alias("n_windows"), F.min("reworded").alias("reworded"))
            .withColumnRenamed("id", id_col))
