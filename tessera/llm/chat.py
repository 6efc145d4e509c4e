"""Conversations rebuilt from event logs and rendered for training.

A chat log records what happened, not how the conversation ended up: messages,
streamed pieces, edits and regenerated answers.  Folding a conversation's
events in sequence gives its final messages, which are then rendered as

    <|im_start|>role
    text<|im_end|>

with a mask over the assistant's texts, the part a model is trained to write.
Control strings inside texts are escaped by one more backslash between ``<``
and ``|``, which reading back removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.quality_rules import bind

START, END, NEWLINE = "<|im_start|>", "<|im_end|>\n", "<|nl|>"
# Events that begin a turn's text anew; any other event adds to it.
RESTARTS = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    """No ``<|`` is left in the result, and ``unescape`` restores the text."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def events_from_rows(rows: DataFrame) -> DataFrame:
    """One ``message`` event for each row of ``conv_id, turn, role, text``.

    Rows are taken by turn, rows of one turn by role and text, and every row
    stays a message of its own, repeated ones too.  A null turn comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    slot = F.row_number().over(order).cast("long")
    return rows.select("conv_id", slot.alias("turn"), "role", "text").select(
        "conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text"
    )


def fold_events(events: DataFrame) -> DataFrame:
    """``(conv_id, messages)``: final ``(turn, role, text)`` in order, from ``conv_id, turn, seq, kind, role, text``.

    ``message``, ``edit`` and ``regenerate`` start the turn's text anew and
    ``delta`` adds to it.  An edit also discards what later turns held before it,
    as the conversation went on from the edited turn.  A turn's role is the last
    one its remaining events name.  An event delivered twice counts once; null
    texts are empty; events without a conversation form one of their own.
    """
    conversation = Window.partitionBy("conv_id").orderBy("turn")
    earlier = conversation.rangeBetween(Window.unboundedPreceding, -1)
    turn = Window.partitionBy("conv_id", "turn")
    live = (
        events.withColumn("cut", F.max(F.when(F.col("kind") == "edit", F.col("seq"))).over(earlier))
        .where(F.col("cut").isNull() | (F.col("seq") > F.col("cut")))
        .withColumn("begin", F.max(F.when(F.col("kind").isin(*RESTARTS), F.col("seq"))).over(turn))
        .where(F.col("begin").isNull() | (F.col("seq") >= F.col("begin")))
    )
    piece = F.struct("turn", "seq", F.coalesce("text", F.lit("")).alias("text"), "role")
    per_turn = live.groupBy("conv_id", "turn").agg(F.sort_array(F.collect_set(piece)).alias("pieces"))
    role = F.try_element_at(F.filter(F.col("pieces.role"), lambda r: r.isNotNull()), F.lit(-1))
    message = F.struct("turn", F.coalesce(role, F.lit("")).alias("role"), F.array_join("pieces.text", "").alias("text"))
    return per_turn.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))


def render(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Add ``segments``: pieces ``(text, loss)`` whose texts in a row are the training string.

    ``loss`` marks the pieces a model learns to write: the texts of
    ``trained_role``, escaped as they stand in the string.
    """
    def pieces(m: Column) -> Column:
        head = F.concat(F.lit(START), F.replace(escape(m["role"]), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n"))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(m["text"]).alias("text"), (m["role"] == trained_role).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    return conversations.withColumn("segments", F.flatten(F.transform("messages", pieces)))


def training_string(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the mask, unescaped, nothing between the pieces."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse(string: Column) -> Column:
    """The ``(role, text)`` turns that a training string holds."""
    def turn(part: Column) -> Column:
        line_end = F.instr(part, "\n")
        role = F.substring(part, F.lit(1), line_end - 1)
        text = F.substring(part, line_end + 1, F.length(part) - line_end - len(END))
        return F.struct(
            unescape(F.replace(role, F.lit(NEWLINE), F.lit("\n"))).alias("role"), unescape(text).alias("text")
        )

    parts = F.split(string, r"<\|im_start\|>", -1)
    return bind(parts, lambda p: F.transform(F.slice(p, F.lit(2), F.size(p)), turn))
