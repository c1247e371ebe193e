"""Conversations as training text that can be read back turn by turn.

Grammar of a formatted conversation, whose control strings are `[INST]`, `[/INST]`,
`<s>` and `</s>`:

    other turn:      [INST]role, line end, text, line end[/INST]
    assistant turn:  <s>text, line end</s>

A control string inside a text gets a backslash in front, as does one that already
has backslashes; the parser takes one away again. Formatting first tries the text as
it is, parses the result, and escapes only what does not come back identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANSWER_ROLE = "assistant"

_CONTROL = r"\[/?INST\]|</?s>"
_OTHER_TURN = r"(?<!\\)\[INST\]([^\n]*+)\n(.*?)\n\[/INST\]"
_ANSWER_TURN = r"(?<!\\)<s>(.*?)\n</s>"
TURN = rf"(?s){_OTHER_TURN}|{_ANSWER_TURN}"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"(\\*+)({_CONTROL})", r"\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(\\*+)({_CONTROL})", "$1$2")


def rendered(role: Column, text: Column) -> Column:
    """One turn by the grammar. Roles are written as in URLs, so none has a line end."""
    return F.when(role == ANSWER_ROLE, F.concat(F.lit("<s>"), text, F.lit("\n</s>"))).otherwise(
        F.concat(F.lit("[INST]"), F.url_encode(role), F.lit("\n"), text, F.lit("\n[/INST]")))


def parsed(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    def group(n: int) -> Column:
        return F.regexp_extract_all(formatted, F.lit(TURN), F.lit(n))
    turns = F.arrays_zip(group(0).alias("whole"), group(1).alias("role"), group(2).alias("other"), group(3).alias("answer"))
    return F.transform(turns, lambda t: F.when(
        t["whole"].startswith("<s>"), F.struct(F.lit(ANSWER_ROLE).alias("role"), unescaped(t["answer"]).alias("text")))
        .otherwise(F.struct(F.url_decode(t["role"]).alias("role"), unescaped(t["other"]).alias("text"))))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: its id and ``segments``, an array of (text, loss) whose
    texts in a row are the formatted conversation. ``loss`` marks what a model is
    trained on, the assistant's texts (escaped as in the output).

    Turns follow by number (null first), then role and text; repeated rows stay. Null
    roles and texts count as empty. Rows without conversation id form one conversation.
    Escaping and checking run turn by turn; only the finished pieces of a conversation
    meet in one place, as its result is one row.
    """
    turns = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                         F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))

    def returns(content: Column) -> Column:
        back = parsed(rendered(F.col("role"), content))
        return (F.size(back) == 1) & (back[0]["role"] == F.col("role")) & (back[0]["text"] == F.col("text"))

    content = F.when(returns(F.col("text")), F.col("text")).otherwise(escaped(F.col("text")))
    checked = turns.withColumn("content", content)
    checked = checked.withColumn("content", F.when(returns(F.col("content")), F.col("content")).otherwise(
        F.raise_error(F.lit("a turn does not come back from its formatted text"))))
    opening = F.when(F.col("role") == ANSWER_ROLE, "<s>").otherwise(
        F.concat(F.lit("[INST]"), F.url_encode("role"), F.lit("\n")))
    closing = F.when(F.col("role") == ANSWER_ROLE, "\n</s>").otherwise(F.lit("\n[/INST]"))
    pieces = F.array(F.struct(opening.alias("text"), F.lit(False).alias("loss")),
                     F.struct(F.col("content").alias("text"), (F.col("role") == ANSWER_ROLE).alias("loss")),
                     F.struct(closing.alias("text"), F.lit(False).alias("loss")))
    rows = F.sort_array(F.collect_list(F.struct("turn", "role", "text", pieces.alias("pieces"))))
    return (checked.groupBy("conv").agg(rows.alias("rows"))
            .select(F.col("conv").alias(conv_col), F.flatten(F.transform("rows", lambda r: r["pieces"])).alias("segments")))


def read_conversations(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Read the output of ``format_conversations`` back: ``turns`` by the parser,
    ``answers`` (all text under the loss mask, unescaped) and ``formatted`` (the text)."""
    return (formatted.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
            .select(conv_col, parsed(F.col("formatted")).alias("turns"),
                    F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
                    .alias("answers"), "formatted"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations of a table, read them back and return counts and digests."""
    back = read_conversations(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length("answers").cast("long").alias("loss_chars"), F.sha2("answers", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
