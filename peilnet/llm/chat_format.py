"""Formats conversations of typed content parts as training text with a loss mask.

A turn's parts (text, image, audio, document) are flattened in order: texts are escaped, attachments leave a
placeholder and are recorded with their source and the tokens they will expand to. Everything is made of
DataFrame functions, as is the way back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind:string, text:string, source:string, tokens:long>"
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
ATTACHMENTS = ("image", "audio", "document")


def escaped(text: Column) -> Column:
    r"""Text without any ``<``, so no marker can occur in it: ``\`` becomes ``\s``, then ``<`` becomes ``\l``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("<"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\s"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """The parts of a turn that is plain text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("source"),
                            F.lit(0).cast("long").alias("tokens"))).cast(f"array<{PART}>")


def flattened(part: Column) -> Column:
    """What one part leaves in the text: its escaped text, or a placeholder of its kind."""
    return F.when(part["kind"].isin(*ATTACHMENTS), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(
        escaped(F.coalesce(part["text"], F.lit(""))))


def format_conversations(turns: DataFrame, learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans, attachments, n_attachment_tokens.

    ``turns`` has conv_id, turn, role and parts (an array of ``PART``); other columns are not read.
    ``loss_spans`` gives the first character (from 0) and the length of each body to learn from.
    ``attachments`` lists kind, source, tokens and turn in order of their placeholders. Turns are put in
    order of their number, equal numbers by role and parts, and repeated rows stay. Null roles, parts and
    texts count as empty; an unknown kind of part counts as text.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("parts", F.array().cast(f"array<{PART}>")).alias("parts"))
    told = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))
    marked = told.select("conv_id", "turns", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN), escaped(t["role"]), F.lit(SAYS)).alias("head"),
        F.array_join(F.transform(t["parts"], flattened), "").alias("body"),
        t["role"].isin(*learn_from).alias("learnt"))).alias("marked"))
    # The position of every turn: one running total over the lengths, kept as an array.
    sizes = F.transform("marked", lambda m: F.char_length(m["head"]) + F.char_length(m["body"]) + len(END))
    spans = F.aggregate(
        F.arrays_zip(F.col("marked").alias("m"), sizes.alias("size")),
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<first:int, length:int>>)").alias("spans")),
        lambda found, x: F.struct(
            (found["at"] + x["size"]).alias("at"),
            F.when(x["m"]["learnt"], F.concat(found["spans"], F.array(F.struct(
                (found["at"] + F.char_length(x["m"]["head"])).alias("first"),
                F.char_length(x["m"]["body"]).alias("length"))))).otherwise(found["spans"]).alias("spans")),
        lambda found: found["spans"])
    attached = F.flatten(F.transform("turns", lambda t: F.transform(
        F.filter(t["parts"], lambda p: p["kind"].isin(*ATTACHMENTS)),
        lambda p: F.struct(p["kind"].alias("kind"), p["source"].alias("source"),
                           F.coalesce(p["tokens"], F.lit(0)).alias("tokens"), t["turn"].alias("turn")))))
    formatted = F.array_join(F.transform("marked", lambda m: F.concat(m["head"], m["body"], F.lit(END))), "")
    return marked.select("conv_id", formatted.alias("formatted"), spans.alias("loss_spans"), attached.alias("attachments")
                         ).withColumn("n_attachment_tokens", F.aggregate(
                             "attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation; attachments stay as placeholders."""
    pieces = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda piece: F.struct(
        unescaped(F.substring_index(piece, SAYS, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(piece, SAYS, -1), END, 1)).alias("text")))


def read_learnt(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescaped(
        F.substring(formatted, s["first"] + 1, s["length"]))), "")
