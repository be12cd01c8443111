"""Turns conversations into training examples, one for each reply.

An example is the formatted conversation up to and including one assistant
turn, of which only that turn's text is trained on. Turns stand between control
strings:

    <|im_start|>role
    text<|im_end|>

A text that itself holds "<|" gets a backslash inside ("<\\|"), one more where
there are some already, so control strings never occur in texts and every text
can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role ends at its line's end, so its own line feeds are escaped too."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def reply_examples(turns: DataFrame) -> DataFrame:
    """One example for each assistant turn, with all turns before it as context.

    turns has conv_id, turn, role and text. Returns conv_id, position (from 1,
    by turn; ties by role, then text), text, loss_start and loss_end (the
    characters to train on, the end exclusive) and whole (no turn follows). A
    conversation that doesn't end with a reply gets a last example that trains
    on nothing, so that the output holds every turn.

    Null roles and texts count as empty, null turns come first, and rows
    without conv_id form one conversation. Repeated rows are turns of their
    own, and other columns are left out. The output's size grows with the
    square of a conversation's length, as every example repeats its context.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    piece = F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n"), escape(F.col("text")), F.lit(END))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    text = F.array_join(F.collect_list("piece").over(so_far), "")
    examples = rows.withColumn("piece", piece).select(
        "conv_id",
        "role",
        F.length(escape(F.col("text"))).alias("n"),
        F.row_number().over(in_order).alias("position"),
        F.lead(F.lit(1)).over(in_order).isNull().alias("whole"),
        text.alias("text"),
    )
    reply = F.col("role") == "assistant"
    end = F.length("text") - len(END)
    return examples.where(reply | F.col("whole")).select(
        "conv_id",
        "position",
        "text",
        F.when(reply, end - F.col("n")).otherwise(F.length("text")).alias("loss_start"),
        F.when(reply, end).otherwise(F.length("text")).alias("loss_end"),
        "whole",
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of structs role and text."""
    pieces = F.filter(F.split(text, r"<\|im_start\|>", -1), lambda piece: piece != "")
    return F.transform(
        pieces,
        lambda piece: F.struct(
            unescape_role(F.substring_index(piece, "\n", 1)).alias("role"),
            unescape(
                F.substring(
                    piece,
                    F.length(F.substring_index(piece, "\n", 1)) + 2,
                    F.length(piece) - F.length(F.substring_index(piece, "\n", 1)) - 1 - len(END),
                )
            ).alias("text"),
        ),
    )


def example_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from them:
    conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for
    each turn), loss_chars and loss_sha256 (of all text to train on, unescaped)
    and formatted_chars (of all examples)."""
    trained = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    found = examples.groupBy("conv_id").agg(
        F.max(F.when(F.col("whole"), F.col("text"))).alias("text"),
        F.array_sort(F.collect_list(F.struct("position", trained.alias("trained")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    loss = F.array_join("replies.trained", "")
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.withColumn("turns", read_turns(F.col("text"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
