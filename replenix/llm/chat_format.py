"""Conversations as training text, with a loss mask and typed content parts.

A turn is ``<|start|>role<|message|>text<|end|>``. Strings of this and of other
common templates that occur inside a text are escaped, so that no user can write a
turn marker; reading the text back undoes it exactly.

A turn's content may be a list of parts. Text parts are kept in order, and each
image, audio clip or document becomes a placeholder with a number. Its reference and
the tokens that a model will spend on it are recorded beside the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"

# What may follow "<" or "[" in a control string: of this template, and of those with </s> or [INST].
CONTROL = r"(?=\||/?s>|/?INST\])"

BREAK = "\uFFFF"

PART = "struct<type:string,text:string,ref:string,tokens:int>"

ATTACHMENTS = "array<struct<type:string,ref:string,tokens:int>>"


def escape(text: Column) -> Column:
    """Put ``~`` into every control string; strings that already hold some get one more."""
    return F.regexp_replace(text, rf"([<\[])(~*){CONTROL}", "$1$2~")


def unescape(text: Column) -> Column:
    """Take one ``~`` out again."""
    return F.regexp_replace(text, rf"([<\[])(~*)~{CONTROL}", "$1$2")


def flatten_parts(parts: Column) -> tuple[Column, Column, Column]:
    """The escaped text, the attachments and their expanded token count of an array of ``PART``.

    A part with a type other than ``text`` becomes ``<|type|>``; placeholders and
    attachments stand in the same order. Null arrays, null parts and null texts are empty.
    """
    parts = F.filter(F.coalesce(parts, F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())
    # Texts are escaped once joined, as two of them may hold the halves of a control string. Until then BREAK
    # stands around each placeholder's type, and with a 0 for itself.
    raw = F.array_join(F.transform(parts, lambda p: F.when(
        F.coalesce(p["type"], F.lit("text")) == "text", F.replace(F.coalesce(p["text"], F.lit("")), F.lit(BREAK), F.lit(BREAK + "0"))).otherwise(
            F.concat(F.lit(BREAK + "1"), F.regexp_replace(p["type"], r"[^\w]", "_"), F.lit(BREAK + "1")))), "")
    text = F.replace(F.regexp_replace(escape(raw), rf"{BREAK}1(\w*){BREAK}1", "<|$1|>"), F.lit(BREAK + "0"), F.lit(BREAK))
    attached = F.transform(F.filter(parts, lambda p: F.coalesce(p["type"], F.lit("text")) != "text"),
                           lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), F.coalesce(p["tokens"], F.lit(0)).alias("tokens")))
    return text, attached, F.aggregate(attached, F.lit(0).cast("long"), lambda n, p: n + p["tokens"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted``, ``loss_spans``, ``attachments`` and ``attachment_tokens``.

    ``turns`` has conv_id, turn, role, and either ``parts`` (an array of typed
    parts) or ``text``. Turns stand in the order of ``turn``, nulls first; rows with one
    number are ordered by role, then text, and repeated rows are kept. A null
    role is empty. Loss spans mark the texts of assistant turns by byte offset
    and length in the UTF-8 text. Other columns are ignored.
    """
    if "parts" in turns.columns:
        text, attached, tokens = flatten_parts(F.col("parts").cast(f"array<{PART}>"))
    else:
        text, attached, tokens = escape(F.coalesce("text", F.lit(""))), F.array().cast(ATTACHMENTS), F.lit(0).cast("long")
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), attached.alias("attached"), tokens.alias("tokens"))
            .withColumn("head", F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    size = F.octet_length("head") + F.octet_length("text") + len(END)
    # Running sums over the ordered turns place every text, so no turn reads those before it.
    placed = (rows.withColumn("n", F.row_number().over(order))
              .withColumn("at", F.sum(size.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size + F.octet_length("head")))
    grouped = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("n", "head", "text", "role", "at", "attached"))).alias("turns"),
                                            F.sum("tokens").alias("attachment_tokens"))
    return grouped.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: F.struct(
            t["at"].alias("start"), F.octet_length(t["text"]).alias("length"))).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attached"])).alias("attachments"), "attachment_tokens")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text, unescaped."""
    pieces = F.filter(F.split(formatted, r"<\|start\|>"), lambda piece: piece != "")
    def turn(piece: Column) -> Column:
        halves = F.split(F.regexp_replace(piece, r"<\|end\|>$", ""), r"<\|message\|>")
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))
    return F.transform(pieces, turn)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, unescaped and joined without anything between."""
    data = formatted.cast("binary")
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(data, s["start"].cast("int") + 1, s["length"]).cast("string"))), "")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back: turn count, digests of all turns and of the loss text, sizes."""
    made = format_conversations(turns).select("conv_id", "formatted", "loss_spans")
    read = made.select("conv_id", F.length("formatted").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"),
                       read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.col("formatted_chars").cast("long"))
