"""Conversations as marked-up training text with a loss mask, and back.

A conversation's turns are sorted, neighbouring turns of one role share a
block, and the whole is joined by Spark expressions. A block reads
``<|im_start|>role\\ntext<|im_end|>\\n``; turns inside it are divided by
``<|im_next|>``. Control strings that occur in a text get one more backslash
after their first character, which reading back removes again.

A conversation is one row of the output, so its turns meet in one group; a
string value of at most 2 GB bounds that group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.llm.text import let

OPEN, CLOSE, NEXT, LINE = "<|im_start|>", "<|im_end|>\n", "<|im_next|>", "<|im_line|>"
# What follows the first character of each control string: this template's own,
# and those that common tokenizers turn into special ids.
CONTROL_TAILS = r"\|im_(?:start|end|next|line)\|>|/?s>|/?INST\]|</?SYS>>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text in which no control string is left whole."""
    return F.regexp_replace(text, rf"([<\[]\\*)(?={CONTROL_TAILS})", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[]\\*)\\(?={CONTROL_TAILS})", "$1")


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: conv_id, segments, formatted.

    ``segments`` are the pieces of ``formatted`` in order, each with in_loss set
    for the texts of ``trained_role``. Turns are ordered by turn, then role and
    text, nulls first; repeated rows stay. Null roles and texts count as empty,
    a null conv_id is a conversation like others. Other columns are ignored.
    """
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def pieces(all_turns: Column) -> Column:
        def one(t: Column, i: Column) -> Column:
            opened = F.when((i > 0) & (F.get(all_turns, i - 1)["role"] == t["role"]), "").otherwise(
                F.concat(F.lit(OPEN), F.replace(escape(t["role"]), F.lit("\n"), F.lit(LINE)),
                         F.lit("\n")))
            closed = F.when(F.get(all_turns, i + 1)["role"] == t["role"], NEXT).otherwise(CLOSE)
            return F.array(
                F.struct(opened.alias("text"), F.lit(False).alias("in_loss")),
                F.struct(escape(t["text"]).alias("text"),
                         (t["role"] == trained_role).alias("in_loss")),
                F.struct(closed.alias("text"), F.lit(False).alias("in_loss")))
        return F.flatten(F.transform(all_turns, one))

    return grouped.select("conv_id", let(F.col("turns"), pieces).alias("segments")) \
        .withColumn("formatted", F.array_join(F.col("segments")["text"], ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: F.length(b) > 0)

    def turns_of(block: Column) -> Column:
        at = F.instr(block, F.lit("\n"))
        role = F.substring(block, F.lit(len(OPEN) + 1), at - len(OPEN) - 1)
        role = unescape(F.replace(role, F.lit(LINE), F.lit("\n")))
        body = F.substring(block, at + 1, F.length(block))
        return let(role, lambda r: F.transform(
            F.split(body, r"<\|im_next\|>"),
            lambda t: F.struct(r.alias("role"), unescape(t).alias("text"))))
    return F.flatten(F.transform(blocks, turns_of))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]),
                                    lambda s: unescape(s["text"])), "")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and digests what reading them back gives.

    turns_sha256 covers role, newline, text, newline of each turn; loss_sha256
    the text under the loss mask.
    """
    read = format_conversations(turns).select(
        "conv_id", F.length("formatted").cast("bigint").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
