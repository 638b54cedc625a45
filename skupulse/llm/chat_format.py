r"""Chat examples by prefix-target expansion.

Every assistant turn becomes one training example: all turns before it
are context, and only its own text is trained on. A conversation that
does not end with an assistant turn gives one more example without a
target, so that the output holds every turn.

A turn is written as ``<|role|>text<|end|>``. Wherever a role or text
holds a control string (a marker of this or of other common templates),
a backslash is put after its first character, and one more where some are
there already. Taking one backslash away restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>", "<|end|>"
# What follows the first character of a control string: <|, |>, <s>, </s>, <<SYS>>, [INST]
_REST = r"(?=\||>|/?s>|</?SYS>>|/?INST\])"
_ESCAPE = r"([<\[|])(\\*)" + _REST
_UNESCAPE = r"([<\[|])\\(\\*)" + _REST


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1$2")


def chat_examples(turns: DataFrame) -> DataFrame:
    """conv_id, example (0, 1, ...), formatted, loss_start and loss_chars.

    ``turns`` has conv_id, turn, role and text. The trained span is the
    ``loss_chars`` characters of ``formatted`` after the first
    ``loss_start``; the reply's end marker is left out of it. Null roles
    and texts count as empty, rows with the same turn number are ordered by
    role and text, and null conv_ids form one conversation. Extra columns
    are ignored. Turns of one conversation are gathered in one row.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    written = turns.select(
        "conv_id",
        F.struct(F.col("turn"), role.alias("role"), text.alias("raw"),
                 F.concat(F.lit(OPEN), escape(role), F.lit(CLOSE)).alias("head"),
                 escape(text).alias("body")).alias("t"))
    gathered = written.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    last = F.size("turns") - 1
    numbered = gathered.select(
        "conv_id", "turns",
        F.posexplode(F.filter(
            F.transform("turns", lambda t, i: F.struct(i.alias("i"), t["role"].alias("role"))),
            lambda t: (t["role"] == "assistant") | (t["i"] == last))).alias("example", "end"))
    target = F.element_at("turns", F.col("end.i") + 1)
    trained = F.col("end.role") == "assistant"
    context = F.array_join(F.transform(
        F.slice("turns", 1, F.col("end.i")),
        lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return numbered.select(
        "conv_id", "example", F.concat(context, target["head"]).alias("before"),
        target["body"].alias("reply"), trained.alias("trained")
    ).select(
        "conv_id", "example",
        F.concat("before", "reply", F.lit(END)).alias("formatted"),
        F.length("before").alias("loss_start"),
        F.when(F.col("trained"), F.length("reply")).otherwise(0).alias("loss_chars"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example: an array of (role, text)."""
    parts = F.split(formatted, r"<\|end\|>", -1)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), CLOSE, 1)).alias("role"),
            unescape(F.substr(p, F.locate(CLOSE, p) + len(CLOSE))).alias("text")))


def loss_text(example: DataFrame) -> Column:
    """The text under the loss mask, unescaped."""
    return unescape(F.substr(example["formatted"], example["loss_start"] + 1, example["loss_chars"]))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: the number and SHA-256
    of its turns, length and SHA-256 of all trained text, characters written."""
    whole = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("all_turns"),
        F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("example", loss_text(examples).alias("text")))),
            lambda e: e["text"]), "").alias("loss"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    turns = read_turns(F.col("all_turns"))
    told = F.array_join(F.transform(
        turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
