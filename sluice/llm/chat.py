"""Chat formatting: conversations as training text, and one example per assistant reply.

A turn is rendered as ``<s>role``, a line break, the text and ``</s>``.  Control
strings that occur inside a text get a backslash after their first character
(one more if they already have some), which :func:`unescape` takes away again,
so every text survives unchanged and no text can end a turn or start one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
#: What follows the first character of a control string: of this template, and of the common instruction templates.
_REST = r"/?s>|/?INST\]|<SYS>>|</SYS>>|\|[a-z_]+\|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_REST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_REST})", "$1$2$3")


def turn_rank(role: Column) -> Column:
    """Which of several turns with the same number comes first: system, user, assistant, then any other role."""
    return F.when(role == "system", 0).when(role == "user", 1).when(role == "assistant", 2).otherwise(3)


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"), turn["text"], F.lit(CLOSE))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, turns (role and escaped text, in order) and the formatted text.

    Turns are ordered by turn number (null first), equal numbers by role (system, user,
    assistant, others) and text; repeated rows stay repeated turns.  A null role or text is empty; line
    breaks in a role become spaces.  A null conv_id is a conversation like any other.
    A conversation is one text and so is held by one task; its parts are not multiplied.
    """
    clean = lambda c: escape(F.coalesce(F.col(c), F.lit("")))
    parts = turns.select(
        "conv_id",
        F.struct("turn", turn_rank(F.col("role")).alias("rank"), F.translate(clean("role"), "\n", " ").alias("role"), clean("text").alias("text")).alias("t"),
    )
    return (
        parts.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
        .select("conv_id", "turns", F.array_join(F.transform("turns", _rendered), "").alias("text"))
    )


def assistant_examples(formatted: DataFrame, role: str = "assistant") -> DataFrame:
    """Prefix-target expansion: one example per assistant turn.

    ``prompt`` holds all preceding turns and the opening of the reply, ``reply``
    is the only part to train on (``loss_start`` and ``loss_end`` are its
    character offsets in ``prompt || reply``).
    """
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("position")), _rendered), "")
    return (
        formatted.select("conv_id", "turns", F.posexplode("turns").alias("position", "target"))
        .filter(F.col("target.role") == role)
        .select(
            "conv_id",
            "position",
            F.concat(before, F.lit(f"{OPEN}{role}\n")).alias("prompt"),
            F.col("target.text").alias("reply"),
        )
        .withColumn("loss_start", F.length("prompt"))
        .withColumn("loss_end", F.col("loss_start") + F.length("reply"))
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as array<struct<role, text>> with the original texts."""
    pieces = F.split(text, CLOSE, -1)
    body = lambda p: F.substring(p, len(OPEN) + 1, 2**31 - 1)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(
            unescape(F.substring_index(body(p), "\n", 1)).alias("role"),
            unescape(F.substr(p, F.instr(p, F.lit("\n")) + 1)).alias("text"),
        ),
    )


def trained_text(example: DataFrame) -> Column:
    """What an example trains on: the part of prompt and reply that the loss mask covers, with its original characters."""
    whole = F.concat(example["prompt"], example["reply"])
    return unescape(F.substr(whole, example["loss_start"] + 1, example["loss_end"] - example["loss_start"]))


def digest_examples(turns: DataFrame) -> DataFrame:
    """Format conversations, expand them into examples, and report sizes and digests of what can be read back.

    Per conversation: n_turns and turns_sha256 (role and text of each turn, each
    followed by a line break) from the formatted text, loss_chars and loss_sha256 of
    what its examples train on, in order, formatted_chars, and n_examples.
    """
    formatted = format_conversations(turns)
    examples = assistant_examples(formatted)
    trained = (
        examples.select("conv_id", "position", trained_text(examples).alias("text"))
        .groupBy(F.col("conv_id").alias("c"))
        .agg(F.sort_array(F.collect_list(F.struct("position", "text"))).alias("parts"))
    )
    back = read_turns(F.col("text"))
    told = F.array_join(F.transform(back, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.coalesce(F.array_join("parts.text", ""), F.lit(""))
    sha = lambda c: F.sha2(F.encode(c, "UTF-8"), 256)
    return formatted.join(trained, F.col("conv_id").eqNullSafe(F.col("c")), "left").select(
        "conv_id",
        F.size(back).cast("long").alias("n_turns"),
        sha(told).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        sha(loss).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        F.coalesce(F.size("parts"), F.lit(0)).cast("long").alias("n_examples"),
    )
