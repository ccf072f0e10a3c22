"""Chat transcripts in a marked-up text that can be read back exactly.

A transcript is a sequence of turns::

    <turn ROLE>TEXT</turn>
    <turn ROLE>TEXT</turn>

Every turn is rendered, parsed again and compared with its source.  A text
that does not come back identical holds a control string of the markup; it is
escaped by one backslash after the ``<`` of each control string (which may
already carry backslashes), and parsing takes one such backslash away.  Roles
are percent-encoded, so they never hold a blank or a ``>``.

Only built-in Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>"
_TURN_PATTERN = r"(?s)^<turn ([^>]*)>(.*)</turn>\n$"
_TURN_BREAK = r"(?<=</turn>\n)"
_CONTROL = r"<(?=\\*/?turn)"
_ESCAPED_CONTROL = r"<\\(?=\\*/?turn)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED_CONTROL, "<")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">"), text, F.lit(END + "\n"))


def parse_turn(turn: Column) -> Column:
    """A struct with the ``role`` and ``text`` of one rendered turn, and ``content``: the text as it stands there."""
    content = F.regexp_extract(turn, _TURN_PATTERN, 2)
    return F.struct(
        F.url_decode(F.regexp_extract(turn, _TURN_PATTERN, 1)).alias("role"),
        unescape(content).alias("text"),
        content.alias("content"),
    )


def parse_transcript(formatted: Column) -> Column:
    """The turns of a transcript, in order, as :func:`parse_turn` gives them."""
    turns = F.filter(F.split(formatted, _TURN_BREAK), lambda t: t != "")
    return F.transform(turns, parse_turn)


def render_turn(role: Column, text: Column) -> Column:
    """One turn as markup, with its text escaped where the plain rendering does not read back the same."""
    plain, escaped = _render(role, text), _render(role, escape(text))

    def reads_back(turn: Column) -> Column:
        turns = parse_transcript(turn)
        return (F.size(turns) == 1) & (turns[0]["role"] == role) & (turns[0]["text"] == text)

    conflict = text.contains("<") & ~F.coalesce(reads_back(plain), F.lit(False))
    return (
        F.when(~conflict, plain)
        .when(reads_back(escaped), escaped)
        .otherwise(F.raise_error(F.concat(F.lit("a turn does not read back: "), escaped)))
    )


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One transcript per conversation, with the parts that training counts.

    Takes rows of ``conv_id``, ``turn``, ``role``, ``text``; other columns are
    ignored.  Turns stand by ``turn`` (null first), equal turns by role and text;
    repeated rows stay repeated.  Null texts and roles count as empty.  Rows with
    a null ``conv_id`` form one conversation.

    Returns ``conv_id``, ``formatted`` and ``loss_mask``: an array of ``start`` and
    ``length``, in characters from 0, of the texts by ``trained_role`` as they
    stand in ``formatted``.  A transcript is one value, so a conversation has to
    fit into one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rendered = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id", F.struct("turn", "role", "text", render_turn(F.col("role"), F.col("text")).alias("rendered")).alias("t")
    )
    ordered = rendered.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["rendered"].alias("rendered"))).alias("turns")
    )

    def add_span(state: Column, turn: Column) -> Column:
        begin = F.length(F.concat(F.lit("<turn "), F.url_encode(turn["role"]), F.lit(">")))
        span = F.struct(
            (state["end"] + begin).cast("long").alias("start"),
            (F.length(turn["rendered"]) - begin - F.lit(len(END) + 1)).cast("long").alias("length"),
        )
        return F.struct(
            (state["end"] + F.length(turn["rendered"])).cast("long").alias("end"),
            F.when(turn["role"] == trained_role, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    start = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))
    return ordered.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["rendered"]), "").alias("formatted"),
        F.aggregate("turns", start, add_span, lambda s: s["spans"]).alias("loss_mask"),
    )


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of transcripts, all read back from ``formatted`` and ``loss_mask``."""
    turns = parse_transcript(F.col("formatted"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    masked = F.transform(
        "loss_mask", lambda s: unescape(F.substring("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int")))
    )
    return transcripts.withColumn("turns", turns).withColumn("masked", F.array_join(masked, "")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2(F.col("masked").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
