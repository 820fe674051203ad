"""Chat formatting that can be read back exactly.

A conversation becomes one string of turns:

    <|turn|>role<|text|>text<|end|>

The string is parsed again and compared with its source.  If they differ,
because a role or text holds a control string, such places are escaped and
the result is parsed and compared once more.  An escape puts a backslash
between ``<`` and ``|``; places that already look escaped get one more, so
escaping can always be undone.  Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _rendered(turns: Column, change) -> Column:
    return F.transform(turns, lambda t: F.concat(F.lit(TURN), change(t["role"]), F.lit(TEXT), change(t["text"]), F.lit(END)))


def parsed(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation.

    Blocks begin at each turn mark.  In a block the first text mark ends the
    role and the end mark must close the text; a block without them gives a
    null, which no source equals.
    """
    blocks = F.slice(F.split(formatted, r"<\|turn\|>", -1), F.lit(2), F.greatest(F.size(F.split(formatted, r"<\|turn\|>", -1)) - 1, F.lit(0)))

    def turn(block: Column) -> Column:
        middle, last = F.instr(block, TEXT), F.length(block) - len(END)
        whole = (middle > 0) & block.endswith(F.lit(END)) & (F.instr(block, END) == last + 1)
        role = F.substring(block, F.lit(1), middle - 1)
        text = F.substring(block, middle + len(TEXT), last - middle - len(TEXT) + 1)
        return F.when(whole, F.struct(unescaped(role).alias("role"), unescaped(text).alias("text")))

    return F.transform(blocks, turn)


def format_conversations(rows: DataFrame) -> DataFrame:
    """conv_id, ``formatted`` and ``loss`` of each conversation in ``rows``
    (conv_id, turn, role, text).

    Turns are in order of ``turn``, nulls first, ties by role and text.  Null
    roles and texts are empty.  ``loss`` marks what a model is trained on: for
    each turn the first character of its text in ``formatted`` counted from
    the turn's own mark, and the number of characters, which is 0 for all but
    assistant turns.  A conversation is one value, at most 2 GB of text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_sorted"))
    source = F.transform("_sorted", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    plain = grouped.select("conv_id", source.alias("_turns")).withColumn("_blocks", _rendered(F.col("_turns"), lambda c: c))

    def exact() -> Column:
        return parsed(F.array_join("_blocks", "")).eqNullSafe(F.col("_turns"))

    safe = plain.withColumn("_blocks", F.when(exact(), F.col("_blocks")).otherwise(_rendered(F.col("_turns"), escaped)))
    checked = F.when(exact(), F.array_join("_blocks", "")).otherwise(F.raise_error(F.lit("a conversation can't be read back")))

    def span(block: Column, turn: Column) -> Column:
        start = F.instr(block, TEXT) + len(TEXT) - 1
        trained = turn["role"] == TRAINED_ROLE
        return F.struct(start.alias("start"), F.when(trained, F.length(block) - len(END) - start).otherwise(0).alias("length"))

    return safe.select("conv_id", checked.alias("formatted"), F.zip_with("_blocks", "_turns", span).alias("loss"))


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    blocks = F.filter(F.split(formatted, r"(?=<\|turn\|>)", -1), lambda b: b != "")
    return F.array_join(F.zip_with(blocks, loss, lambda b, s: unescaped(F.substring(b, s["start"] + 1, s["length"]))), "")
