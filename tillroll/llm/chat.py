r"""Chat formatting: one training example for every assistant turn.

A turn is written as ``<|turn|>role<|says|>text<|end|>``. Inside roles and texts
every backslash, and every ``|`` after a ``<``, gets a backslash before it, so no
text can hold a marker; dropping one backslash from each pair restores it.

An example holds all turns up to its reply, and only the reply's text is
trainable. Its last example so spells out the whole conversation: a conversation
has to fit in one row by the nature of the format, and is put together in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
TRAINABLE_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\|(?<=<)\|", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Explodes conversations into one example per assistant turn.

    Takes conv_id, turn, role and text; other columns are ignored. Turns go by
    ``turn``, equal ones by role and text; repeated rows are turns of their own.
    Null roles and texts count as empty, and null is a conversation id like any
    other. Returns conv_id, position (of the example's last turn, from 1), text,
    loss_start and loss_length (characters of ``text`` that are trainable) and
    whole (the example spells out the whole conversation). A conversation that
    doesn't end with a reply has one more example, with nothing trainable.
    """
    empty = F.lit("")
    turns = conversations.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            F.coalesce(F.col("role").cast("string"), empty).alias("role"),
            F.coalesce(F.col("text").cast("string"), empty).alias("text"),
        ).alias("said"),
    )
    opening = lambda said: F.concat(F.lit(TURN), escape(said["role"]), F.lit(SAYS))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conv_id",
        F.size("said").alias("turns"),
        F.transform(
            "said",
            lambda said: F.struct(
                (said["role"] == TRAINABLE_ROLE).alias("reply"),
                F.length(opening(said)).alias("opening"),
                F.concat(opening(said), escape(said["text"]), F.lit(END)).alias("text"),
            ),
        ).alias("said"),
    )
    last = F.sequence(F.lit(1), F.col("turns"))
    ends = F.filter(last, lambda i: F.element_at("said", i)["reply"] | (i == F.col("turns")))
    examples = whole.withColumn("position", F.explode(ends)).withColumn("own", F.element_at("said", F.col("position")))
    text = F.array_join(F.slice(F.col("said.text"), F.lit(1), F.col("position")), "")
    return examples.withColumn("text", text).select(
        "conv_id",
        "position",
        "text",
        (F.length("text") - F.length("own.text") + F.col("own.opening")).alias("loss_start"),
        F.when(F.col("own.reply"), F.length("own.text") - F.col("own.opening") - len(END)).otherwise(0).alias("loss_length"),
        (F.col("position") == F.col("turns")).alias("whole"),
    )


def turns_of(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    written = F.split(text, r"<\|end\|>")
    written = F.slice(written, F.lit(1), F.size(written) - 1)
    halves = F.transform(written, lambda t: F.split(F.substr(t, F.lit(len(TURN) + 1)), r"<\|says\|>"))
    return F.transform(
        halves, lambda h: F.struct(unescape(h[0]).alias("role"), unescape(h[1]).alias("text"))
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What each conversation says, read back from its examples, for audits.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline per
    turn), loss_chars and loss_sha256 (of all trainable text in order) and
    formatted_chars (characters of all the conversation's examples).
    """
    said = F.when(F.col("whole"), turns_of(F.col("text")))
    lines = F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    reply = unescape(F.substr(F.col("text"), F.col("loss_start") + 1, F.col("loss_length")))
    read = examples.withColumn("said", said).select(
        "conv_id",
        F.length("text").cast("long").alias("chars"),
        F.size("said").alias("turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.struct("position", reply.alias("text")).alias("reply"),
    )
    replies = F.array_join(F.sort_array(F.collect_list("reply"))["text"], "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.max("turns").cast("long").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            replies.alias("replies"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("replies").cast("long").alias("loss_chars"),
            F.sha2("replies", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
