"""Turn conversations of typed content parts into training text with a loss mask.

Template: ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n`` per turn. Text parts are kept as
they are; image, audio and document parts become placeholders numbered within
their turn, with the attachment's reference and the tokens it expands to listed
beside the text. A ``<|`` inside a role or text gets a second bar, so no control
string can come from content; taking that bar out again restores the content.

Null roles and texts count as empty and null parts are skipped. Turns are ordered
by turn number, then role and text; repeated rows all count. A conversation is one
row of the result, so it is brought together whole; conversations are never merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END, LINE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"

# Tokens that one unit of an attachment takes: an image patch, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 1, "audio": 25, "document": 600}

PARTS = "array<struct<kind:string,text:string,ref:string,units:bigint>>"
ATTACHMENTS = "array<struct<number:int,kind:string,ref:string,tokens:bigint>>"


def escape(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def text_only(text: Column) -> Column:
    """A content list that holds one text part."""
    return F.array(F.struct(F.lit("text"), text, F.lit(None), F.lit(None))).cast(PARTS)


def flatten_parts(parts: Column, tokens_per_unit: dict[str, int] | None = None) -> Column:
    """Visit the parts of a turn in order: struct<text, attachments>."""
    rates = tokens_per_unit or TOKENS_PER_UNIT

    def visit(seen: Column, part: Column) -> Column:
        number = F.size(seen["attachments"]) + 1
        rate = F.coalesce(*[F.when(part["kind"] == kind, F.lit(n)) for kind, n in rates.items()], F.lit(0))
        attachment = F.struct(
            number.alias("number"),
            part["kind"].alias("kind"),
            part["ref"].alias("ref"),
            (rate * F.coalesce(part["units"], F.lit(0))).cast("bigint").alias("tokens"),
        )
        is_text = F.coalesce(part["kind"], F.lit("text")) == "text"
        placeholder = F.concat(F.lit("<|"), escape(part["kind"]), F.lit("_"), number.cast("string"), F.lit("|>"))
        open_text = F.concat(seen["open"], F.coalesce(part["text"], F.lit("")))
        return F.struct(
            F.when(is_text, seen["text"]).otherwise(F.concat(seen["text"], escape(seen["open"]), placeholder)).alias("text"),
            F.when(is_text, open_text).otherwise(F.lit("")).alias("open"),
            F.when(is_text, seen["attachments"])
            .otherwise(F.concat(seen["attachments"], F.array(attachment)))
            .cast(ATTACHMENTS)
            .alias("attachments"),
        )

    # Text parts next to each other are one text, escaped once it is whole.
    start = F.struct(F.lit("").alias("text"), F.lit("").alias("open"), F.array().cast(ATTACHMENTS).alias("attachments"))
    present = F.filter(F.coalesce(parts, F.array().cast(PARTS)), lambda p: p.isNotNull())
    finish = lambda seen: F.struct(F.concat(seen["text"], escape(seen["open"])).alias("text"), seen["attachments"].alias("attachments"))
    return F.aggregate(present, start, visit, finish)


def format_chats(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts", learn: str = "assistant"
) -> DataFrame:
    """One row per conversation: conv_id, formatted, segments, attachments.

    ``segments`` cut the formatted text into pieces with a loss flag, set on the
    content of turns with role ``learn`` and on nothing else.
    """
    header = F.concat(F.lit(TURN_START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))
    learned = F.coalesce(F.col("role") == learn, F.lit(False))
    flat = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), flatten_parts(F.col(parts)).alias("flat")
    ).select("conv_id", F.struct("turn", header.alias("header"), F.col("flat.text").alias("text"), learned.alias("loss"), "flat.attachments").alias("t"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(piece(t["header"], F.lit(False)), piece(t["text"], t["loss"]), piece(F.lit(TURN_END), F.lit(False))),
        )
    )
    attachments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.transform(t["attachments"], lambda a: F.struct(t["turn"].alias("turn"), a["number"], a["kind"], a["ref"], a["tokens"])),
        )
    )
    return (
        flat.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("t")).alias("turns"))
        .select("conv_id", segments.alias("segments"), attachments.alias("attachments"))
        .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "attachments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text: array<struct<role, text>> with their original content."""

    def read(part: Column) -> Column:
        header = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(header) + 2, F.length(part) - F.length(header) - 1 - len(TURN_END))
        return F.struct(unescape(F.replace(header, F.lit(LINE_BREAK), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    parts = F.split(formatted, TURN_START.replace("|", r"\|"))
    return F.transform(F.slice(parts, 2, F.size(parts)), read)


def learned_text(segments: Column) -> Column:
    """All content under the loss mask, in order, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
