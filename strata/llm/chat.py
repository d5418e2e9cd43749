"""Chat formatting of turns made of typed content parts, in DataFrame functions only.

A turn is a list of parts: text, image, audio or document. Text goes into the formatted
conversation as it is; every other part leaves a placeholder such as ``<image 2>`` (part 2 of its
turn) and an entry in ``attachments`` with its reference and the tokens it expands to. Turns read

    <turn assistant>
    text
    </turn>

A control string inside a text gets a backslash after its ``<``, which reading takes off again,
so no text can open or close a turn and every text comes back as it was.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS_TYPE = "array<struct<kind:string,text:string,ref:string,units:double>>"
# Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 600.0}

_CONTROL = r"/?(?:turn|image|audio|document)"
_END = "\n</turn>\n"


def escape(text: Column) -> Column:
    """Put a backslash after the ``<`` of every control string, escaped or not."""
    return F.regexp_replace(text, rf"<(\\*{_CONTROL})", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"<\\(\\*{_CONTROL})", "<$1")


def text_parts(text: Column) -> Column:
    """A turn's content as one text part."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"), text.cast("string").alias("text"),
            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units"),
        )
    )


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["kind"].isin(*TOKENS_PER_UNIT), F.lit(False))


def _visit(part: Column, position: Column) -> Column:
    placeholder = F.concat(F.lit("<"), part["kind"], F.lit(" "), (position + 1).cast("string"), F.lit(">"))
    return F.when(_is_attachment(part), placeholder).otherwise(
        escape(F.coalesce(part["text"], F.lit("")))
    )


def format_conversations(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    parts: str = "parts",
    trained_role: str = "assistant",
    tokens_per_unit: Mapping[str, float] = TOKENS_PER_UNIT,
) -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted, loss_spans, attachments,
    attachment_tokens.

    ``parts`` has the type ``PARTS_TYPE``. Turns are ordered by number, then role and content, so
    repeated numbers have a fixed order; equal rows stay separate turns. Several parts of a turn
    are joined by line ends. ``loss_spans`` holds start and length, in characters of
    ``formatted``, of the content of each turn of ``trained_role``, without its markers. A null
    role, text or part list is read as empty, parts of unknown kind as text, missing units as one
    unit, and rows with a null conversation form one conversation. No rows give no rows.
    """
    content = F.coalesce(F.col(parts), F.array().cast(PARTS_TYPE))
    role_name = F.coalesce(F.col(role), F.lit(""))
    head = F.concat(F.lit("<turn "), F.url_encode(role_name), F.lit(">\n"))
    cost = F.create_map(*[F.lit(x) for kind in tokens_per_unit.items() for x in kind])
    rows = turns.select(
        F.col(conversation).alias("conv_id"),
        F.col(turn).alias("turn"),
        role_name.alias("role"),
        head.alias("head"),
        F.array_join(F.transform(content, _visit), "\n").alias("body"),
        F.filter(
            F.transform(
                content,
                lambda p, i: F.struct(
                    (i + 1).alias("part"), p["kind"].alias("kind"), p["ref"].alias("ref"),
                    F.ceil(F.coalesce(p["units"], F.lit(1.0)) * cost[p["kind"]]).alias("tokens"),
                ),
            ),
            _is_attachment,
        ).alias("attached"),
    )
    whole = F.length("head") + F.length("body") + len(_END)
    before = (
        Window.partitionBy("conv_id").orderBy("turn", "role", "body")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = rows.withColumn("start", F.coalesce(F.sum(whole).over(before), F.lit(0)))
    grouped = placed.groupBy("conv_id").agg(
        F.array_sort(
            F.collect_list(F.struct("start", "turn", "role", "head", "body", "attached"))
        ).alias("turns")
    )
    spans = F.transform(
        F.filter("turns", lambda t: t["role"] == trained_role),
        lambda t: F.struct(
            (t["start"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length")
        ),
    )
    attachments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.transform(
                t["attached"],
                lambda a: F.struct(
                    t["turn"].alias("turn"), a["part"].alias("part"), a["kind"].alias("kind"),
                    a["ref"].alias("ref"), a["tokens"].alias("tokens"),
                ),
            ),
        )
    )
    return grouped.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(
            F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(_END))), ""
        ).alias("formatted"),
        spans.alias("loss_spans"),
        attachments.alias("attachments"),
    ).withColumn(
        "attachment_tokens",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text), texts unescaped."""
    pieces = F.filter(F.split(formatted, "\n</turn>\n"), lambda p: F.startswith(p, F.lit("<turn ")))
    return F.transform(
        pieces,
        lambda p: F.struct(
            F.url_decode(F.regexp_extract(p, "^<turn ([^>]*)>", 1)).alias("role"),
            unescape(F.regexp_replace(p, "^<turn [^>]*>\n", "")).alias("text"),
        ),
    )


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order and unescaped."""
    return F.array_join(
        F.transform(
            loss_spans,
            lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"])),
        ),
        "",
    )
