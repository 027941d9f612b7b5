"""Chat training examples: every assistant turn becomes one, with all preceding turns as its context.

The template writes a turn as ``<|start|>role<|message|>text<|end|>``. Control strings inside roles
and texts, those of other common templates included, get a backslash after their first character,
and backslashes are doubled, so that a text never acts as a control string and can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
_CONTROL = r"([<\[])(\||/?s>|/?INST\]|</?SYS>>)"
_ESCAPED = r"([<\[])\\(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, _ESCAPED, "$1$2"), F.lit("\\\\"), F.lit("\\"))


def reply_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn of ``turns`` (conv_id, turn, role, text), in the order of ``turn``.

    ``text`` is the whole formatted prompt up to and including the reply; only its characters from
    ``loss_start`` (counted from 0), ``loss_length`` of them, are trainable. A conversation that ends
    with another role gets one more row, with its whole text and nothing trainable, so that the
    output holds all of it. ``is_last`` marks the row that holds the whole conversation.

    Null roles and texts are empty; rows without a conv_id form one conversation; equal turns are
    ordered by role and text, and repeated rows stay. Other columns are ignored.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(MESSAGE), escape(t["text"]), F.lit(END)))
    each = conversations.withColumn("written", written).select("conv_id", "written", F.posexplode("turns").alias("example", "t"))
    is_last = F.col("example") == F.size("written") - 1
    reply = F.col("t.role") == "assistant"
    length = F.when(reply, F.length(escape(F.col("t.text")))).otherwise(0)
    return (
        each.where(reply | is_last)
        .select("conv_id", "example", is_last.alias("is_last"), F.array_join(F.slice("written", F.lit(1), F.col("example") + 1), "").alias("text"), length.alias("loss_length"))
        .withColumn("loss_start", F.when(F.col("loss_length") > 0, F.length("text") - len(END) - F.col("loss_length")).otherwise(0))
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    parts = F.split(text, r"<\|end\|>")
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(len(START) + 1)), MESSAGE, 1)).alias("role"),
            unescape(F.substr(p, F.locate(MESSAGE, p) + len(MESSAGE))).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted examples of each conversation hold, read back from them.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` all trainable text.
    """
    examples = reply_examples(turns)
    back = F.when(F.col("is_last"), read_turns(F.col("text")))
    whole = F.array_join(F.transform(back, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    reply = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_length")))
    read = examples.select("conv_id", "example", F.size(back).alias("n"), F.sha2(whole, 256).alias("digest"), reply.alias("reply"), F.length("text").alias("chars"), "is_last")
    per = read.groupBy("conv_id").agg(
        F.max(F.when(F.col("is_last"), F.col("n"))).cast("long").alias("n_turns"), F.max("digest").alias("turns_sha256"),
        F.array_sort(F.collect_list(F.struct("example", "reply"))).alias("replies"), F.sum("chars").alias("formatted_chars"),
    )
    loss = F.array_join(F.transform("replies", lambda x: x["reply"]), "")
    return per.select("conv_id", "n_turns", "turns_sha256", F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
