"""Chat formatting as a relational job: turns in, one training text per conversation out.

Turns are collected per conversation and sorted; neighbours of one role share a message; all
pieces are joined with Spark expressions only. The template is

    <|start|>role<|text|>first turn<|next|>second turn of the same role<|end|>

Control strings inside texts and roles are escaped with one backslash after their first
character, which can be undone exactly. Each piece of the output says whether it is under
the loss mask: the texts of the trained role are, everything else is not.

Null text or role reads as empty. Rows with null turn come first; rows that tie on turn are
ordered by role and text, and repeated rows are repeated turns. Null conversation ids form
one conversation. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Openings that a chat template may read as control strings: <|...|>, <s>, </s>, [INST], [/INST].
_CONTROL = r"(<|\[)(\\*)(\||/?s>|/?INST\])"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Make control strings harmless: ``<|`` becomes ``<\\|``, and one more backslash where some stand already."""
    return F.regexp_replace(text, _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _CONTROL.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", trained_role: str = TRAINED_ROLE) -> DataFrame:
    """(conversation, pieces array<struct<text, loss>>, formatted string)."""
    plain = lambda name: escape(F.coalesce(F.col(name).cast("string"), F.lit("")))
    rows = turns.select(F.col(conversation).alias("conversation"),
                        F.struct(F.col(turn).alias("turn"), plain(role).alias("role"), plain(text).alias("text")).alias("row"))
    sorted_ = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def pieces(row: Column, i: Column) -> Column:
        # Arrays are indexed from 0 by get(), which gives null past either end.
        first = ~F.coalesce(F.get("rows", i - 1)["role"] == row["role"], F.lit(False))
        last = ~F.coalesce(F.get("rows", i + 1)["role"] == row["role"], F.lit(False))
        opening = F.when(first, F.concat(F.lit("<|start|>"), row["role"], F.lit("<|text|>"))).otherwise("<|next|>")
        piece = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
        return F.array(piece(opening, F.lit(False)), piece(row["text"], row["role"] == escape(F.lit(trained_role))),
                       piece(F.when(last, "<|end|>").otherwise(""), F.lit(False)))

    return sorted_.select("conversation", F.flatten(F.transform("rows", pieces)).alias("pieces")).withColumn(
        "formatted", F.array_join(F.transform("pieces", lambda p: p["text"]), ""))


def read_turns(formatted: str | Column) -> Column:
    """The turns of a formatted conversation, array<struct<role, text>>, unescaped."""
    messages = F.filter(F.split(formatted, r"<\|start\|>"), lambda m: m != "")

    def turns(message: Column) -> Column:
        body = F.split(F.regexp_replace(message, r"<\|end\|>$", ""), r"<\|text\|>|<\|next\|>")
        return F.transform(F.slice(body, 2, F.size(body)), lambda t: F.struct(
            unescape(F.get(body, 0)).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def read_trained_texts(pieces: str | Column) -> Column:
    """The unescaped texts under the loss mask, in order (array<string>)."""
    return F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"]))
