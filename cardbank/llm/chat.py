"""Chat formatting with typed content parts, in DataFrame functions only.

A formatted conversation is a run of ``<turn ROLE>BODY</turn>`` lines. Texts and roles escape
``&``, ``<`` and ``>`` as character references, so no text can imitate a marker, and reading back
restores it exactly. Images, audio and documents leave numbered placeholders such as ``<image 2>``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Content parts: ``text`` parts carry text; others a ``uri`` and a number of units.
PARTS = "array<struct<kind string, text string, uri string, units int>>"
#: Tokens per unit: an image tile, a second of audio, a page of a document.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}
OPEN, CLOSE = "<turn ", "</turn>\n"


def escape(text: Column) -> Column:
    for mark, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(mark), F.lit(name))
    return text


def unescape(text: Column) -> Column:
    for mark, name in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(name), F.lit(mark))
    return text


def text_parts(text: Column) -> Column:
    """A plain text as content parts; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("uri"), F.lit(0).alias("units")))


def _visit(parts: Column, seen: Column, unit_tokens: Mapping[str, int]) -> Column:
    """The body of a turn as pieces in order, attachments numbered on from ``seen``."""
    tokens = F.create_map(*[F.lit(x) for pair in unit_tokens.items() for x in pair])

    def piece(part: Column, at: Column) -> Column:
        number = seen + F.size(F.filter(F.slice(parts, 1, at + 1), lambda p: p["kind"] != "text"))
        is_text = part["kind"] == "text"
        return F.struct(
            F.when(is_text, escape(F.coalesce(part["text"], F.lit(""))))
            .otherwise(F.concat(F.lit("<"), part["kind"], F.lit(" "), number, F.lit(">"))).alias("body"),
            F.when(~is_text, number).alias("number"), part["kind"].alias("kind"),
            part["uri"].alias("uri"),
            (F.coalesce(part["units"], F.lit(1)) * F.coalesce(tokens[part["kind"]], F.lit(1)))
            .alias("tokens"))
    return F.transform(parts, piece)


def format_conversations(turns: DataFrame, unit_tokens: Mapping[str, int] = UNIT_TOKENS) -> DataFrame:
    """One row per conversation from rows ``(conv_id, turn, role, parts)``.

    Returns ``conv_id``, ``formatted``, ``loss`` (arrays of ``(start, length)``
    in code points of ``formatted``, covering what the assistant says),
    ``attachments`` (number, kind, uri and expanded tokens, in order) and
    ``attachment_tokens``. Turns are put in order of ``turn``, repeated ones
    then by role and content. Null parts are an empty turn, a null role is an
    empty one, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored.
    """
    conversation = Window.partitionBy("conv_id")
    earlier = conversation.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    own = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("parts", F.array().cast(PARTS)).alias("parts"))
    own = own.withColumn("place", F.row_number().over(conversation.orderBy("turn", "role", "parts")))
    seen = F.coalesce(F.sum(F.size(F.filter("parts", lambda p: p["kind"] != "text"))).over(earlier),
                      F.lit(0))
    own = own.withColumn("seen", seen) \
        .withColumn("pieces", _visit(F.col("parts"), F.col("seen"), unit_tokens)) \
        .withColumn("head", F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(">"))) \
        .withColumn("body", F.array_join("pieces.body", ""))
    length = F.char_length("head") + F.char_length("body") + len(CLOSE)
    own = own.withColumn("start", F.coalesce(F.sum(length).over(earlier), F.lit(0))
                         + F.char_length("head"))
    loss = F.when(F.col("role") == "assistant",
                  F.struct("start", F.char_length("body").cast("long").alias("length")))
    lines = own.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "place", F.concat("head", "body", F.lit(CLOSE)).alias("line"), loss.alias("loss"),
        F.filter("pieces", lambda p: p["number"].isNotNull()).alias("attachments")))).alias("turns"))
    return lines.select(
        "conv_id", F.array_join("turns.line", "").alias("formatted"),
        F.filter("turns.loss", lambda span: span.isNotNull()).alias("loss"),
        F.transform(F.flatten("turns.attachments"), lambda p: p.dropFields("body")).alias("attachments")) \
        .withColumn("attachment_tokens", F.aggregate(
            "attachments", F.lit(0).cast("long"), lambda n, p: n + p["tokens"]))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back.

    Adds ``turns``, an array of ``(role, text)``, and ``learned``, the
    unescaped text under the loss mask.
    """
    def turn(line: Column) -> Column:
        mark = F.instr(line, ">")
        return F.struct(unescape(F.substr(line, F.lit(len(OPEN) + 1), mark - len(OPEN) - 1)).alias("role"),
                        unescape(F.substr(line, mark + 1)).alias("text"))

    lines = F.filter(F.split("formatted", CLOSE), lambda line: line != "")
    return formatted.withColumn("turns", F.transform(lines, turn)).withColumn(
        "learned", F.array_join(F.transform("loss", lambda span: unescape(F.substr(
            F.col("formatted"), (span["start"] + 1).cast("int"), span["length"].cast("int")))), ""))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns ``(conv_id, turn, role, text)`` and digest what reads back.

    Per conversation: ``n_turns``, ``turns_sha256`` over role, newline, text and
    newline of each turn, ``loss_chars`` and ``loss_sha256`` of the text under
    the loss mask, and ``formatted_chars``.
    """
    parts = turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    read = read_conversations(format_conversations(parts))
    said = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
