"""Chat formatting with Spark expressions only.

A conversation's turns are collected as structs and sorted, neighbours of one
role share a block, and the blocks are joined into one text:

    <|im_start|>ROLE\\nTEXT<|im_end|>\\n

Turns of one role in a row are parted by ``<|im_sep|>``. Inside roles and texts
each ``<|`` is written ``<||``, so that no text can imitate a mark and every text
can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END, LINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|line|>"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_chats(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text; other columns are ignored) as one
    row per conversation: conv_id, segments (text, loss) and formatted, which is
    the segments' texts in a row. Under ``loss`` lie the assistant's texts, each
    a segment of its own without any mark.

    Turns are ordered by turn, then role, then text (nulls first); repeated rows
    stay. Null roles and texts are empty. Rows without a conv_id form one
    conversation.
    """
    rows = turns.select(
        "conv_id", F.struct(F.col("turn"),
                            F.coalesce(F.col("role"), F.lit("")).alias("role"),
                            F.coalesce(F.col("text"), F.lit("")).alias("text")).alias("said"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    # Each turn with the roles before and after it tells where its block begins and ends.
    nothing = F.array(F.lit(None).cast("string"))
    roles = F.transform("said", lambda s: s["role"])
    chats = chats.withColumn("turns", F.arrays_zip(
        "said", F.concat(nothing, F.slice(roles, 1, F.size("said") - 1)).alias("before"),
        F.concat(F.slice(roles, 2, F.size("said")), nothing).alias("after")))

    def segments(t: Column) -> Column:
        role, plain = t["said"]["role"], F.lit(False)
        opening = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
        return F.array(
            _segment(F.when(t["before"].eqNullSafe(role), F.lit(SEP)).otherwise(opening), plain),
            _segment(escape(t["said"]["text"]), role == LOSS_ROLE),
            _segment(F.when(t["after"].eqNullSafe(role), F.lit("")).otherwise(F.lit(END)), plain))

    return (chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) written in a formatted conversation."""
    def block(b: Column) -> Column:
        role = unescape(F.replace(F.substring_index(b, "\n", 1), F.lit(LINE), F.lit("\n")))
        body = F.substring(b, F.locate("\n", b) + 1, F.length(b))
        return F.transform(F.split(body, r"<\|im_sep\|>", -1),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))
    blocks = F.split(formatted, r"<\|im_start\|>", -1)
    bodies = F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))),
                         lambda b: F.substring(b, F.lit(1), F.length(b) - len(END)))
    return F.flatten(F.transform(bodies, block))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")
