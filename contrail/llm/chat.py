"""Chat examples for fine-tuning: one per assistant turn, with only that reply trainable.

A turn reads ``<|role|>text<|end|>``. Strings that a template or tokenizer could take for
control text (``<|``, ``|>``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) are escaped inside roles
and texts with ``&`` entities, which ``unescape`` undoes exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    text = F.replace(text, F.lit("|>"), F.lit("&#124;>"))
    text = F.regexp_replace(text, r"<(?=\||&#124;>|/?s>)", "&lt;")
    return F.regexp_replace(text, r"\[(?=/?INST\])", "&#91;")


def unescape(text: Column) -> Column:
    for entity, plain in (("&#91;", "["), ("&lt;", "<"), ("&#124;", "|"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def prefix_examples(turns: DataFrame) -> DataFrame:
    """Expand conversations into training examples.

    ``turns`` holds ``conv_id, turn, role, text``; further columns are ignored. Each assistant
    turn gives one example whose ``text`` is every turn up to and including it, and whose
    ``target_start`` and ``target_chars`` (in characters) span just that reply. Turns after
    the last reply, or a conversation without one, give a last example without a target
    (NULL span), so nothing of the input is lost. NULL roles and texts count as empty. Turns
    that share a number follow the order of role and text; repeated rows stay.
    """
    blank = F.lit("")
    row = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    piece = lambda t: F.struct(
        F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>")).alias("head"),
        escape(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("reply"),
    )
    talks = talks.select("conv_id", F.transform("turns", piece).alias("pieces"))
    last = F.size("pieces") - 1
    cuts = F.filter(F.sequence(F.lit(0), last), lambda i: F.get("pieces", i)["reply"] | (i == last))
    shown = talks.select("conv_id", "pieces", F.posexplode(cuts).alias("example", "cut"))
    join = lambda ps: F.array_join(F.transform(ps, lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    target = F.get("pieces", F.col("cut"))
    shown = shown.select(
        "conv_id",
        "example",
        join(F.slice("pieces", F.lit(1), F.col("cut"))).alias("context"),
        target.alias("target"),
    )
    start = F.char_length("context") + F.char_length("target.head")
    return shown.select(
        "conv_id",
        "example",
        F.concat("context", "target.head", "target.body", F.lit(END)).alias("text"),
        F.when(F.col("target.reply"), start).alias("target_start"),
        F.when(F.col("target.reply"), F.char_length("target.body")).alias("target_chars"),
    )


def read_turns(text: Column) -> Column:
    """The ``(role, text)`` turns of a formatted example, unescaped."""
    pieces = F.split(text, r"<\|end\|>")
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)
    cut = lambda p: F.instr(p, "|>")
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape(F.substring(p, F.lit(3), cut(p) - 3)).alias("role"),
            unescape(F.substring(p, cut(p) + 2, F.char_length(p))).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when they are read back.

    ``turns_sha256`` covers role, newline, text and newline of each turn; ``loss_sha256`` and
    ``loss_chars`` cover the trainable text of all examples in order. The last example of a
    conversation contains all of its turns.
    """
    loss = F.when(
        F.col("target_start").isNotNull(),
        unescape(F.substring("text", F.col("target_start") + 1, F.col("target_chars"))),
    )
    read = prefix_examples(turns).withColumn("loss", loss)
    per = read.groupBy("conv_id").agg(
        F.max(F.struct("example", "text"))["text"].alias("whole"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda e: F.coalesce(e["loss"], F.lit(""))), "").alias("loss"),
        F.sum(F.char_length("text")).alias("formatted_chars"),
    )
    per = per.withColumn("turns", read_turns(F.col("whole")))
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return per.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(flat, "UTF-8"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.encode("loss", "UTF-8"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
