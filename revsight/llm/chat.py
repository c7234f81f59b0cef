"""Render conversations as training text with a loss mask, and read them back.

A rendered conversation is a chain of messages::

    <s>[INST]role[/INST]text</s>

Adjacent turns of one role share a message; ``<|turn|>`` stands between their
texts.  Control strings inside roles and texts are escaped by a backslash after
their first character (``[INST]`` becomes ``[\\INST]``), and one more for each
that stands there already, so every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE_OPENS, ROLE_CLOSES = "<s>[INST]", "[/INST]"
NEXT_TURN, MESSAGE_ENDS = "<|turn|>", "</s>"
CONTROL = r"(/?s>|\|turn\|>|/?INST\])"  # each control string without its first character


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_chats(
    turns: DataFrame,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``formatted`` and its ``loss_spans``.

    Turns go by ``order`` (null first), ties by role, then text; repeated rows
    are turns of their own.  Null roles and texts count as empty.  A span holds
    start (from 0) and length in code points of one text of ``learned_role``.
    Turns with a null key form one conversation.  An empty table gives no
    rows; other columns are not read.
    """
    turn = F.struct(
        F.col(order).alias("order"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    chats = turns.groupBy(F.col(key).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def neighbour_role(i: Column, step: int) -> Column:
        return F.get("turns", i + step)["role"]

    def parts(t: Column, i: Column) -> Column:
        opens = F.concat(F.lit(ROLE_OPENS), escape(t["role"]), F.lit(ROLE_CLOSES))
        return F.struct(
            F.when(neighbour_role(i, -1).eqNullSafe(t["role"]), F.lit(NEXT_TURN)).otherwise(opens).alias("before"),
            escape(t["text"]).alias("text"),
            F.when(neighbour_role(i, 1).eqNullSafe(t["role"]), F.lit("")).otherwise(F.lit(MESSAGE_ENDS)).alias("after"),
            (t["role"] == learned_role).alias("learned"),
        )

    def with_span(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["before"])
        span = F.struct(start.alias("start"), F.length(p["text"]).alias("length"))
        return F.struct(
            (start + F.length(p["text"]) + F.length(p["after"])).alias("at"),
            F.when(p["learned"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return (
        chats.withColumn("parts", F.transform("turns", parts))
        .withColumn(
            "formatted",
            F.array_join(F.transform("parts", lambda p: F.concat(p["before"], p["text"], p["after"])), ""),
        )
        .select("conv_id", "formatted", F.aggregate("parts", start, with_span)["spans"].alias("loss_spans"))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of (role, text)."""
    messages = F.filter(F.split(formatted, MESSAGE_ENDS, -1), lambda m: m != "")

    def turns(message: Column) -> Column:
        cut = F.instr(message, F.lit(ROLE_CLOSES))
        role = F.substring(message, F.lit(len(ROLE_OPENS) + 1), cut - len(ROLE_OPENS) - 1)
        texts = F.split(F.substring(message, cut + len(ROLE_CLOSES), F.length(message)), r"<\|turn\|>", -1)
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    texts = F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))
    return F.array_join(texts, "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of what ``format_chats`` wrote, read back from its output."""
    turns = F.array_join(
        F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
        "",
    )
    learned = learned_text(F.col("formatted"), F.col("loss_spans"))
    return chats.select(
        "conv_id",
        F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
