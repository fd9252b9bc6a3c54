"""Chat transcripts as one training text, reversible by a deterministic parser.

Template: a turn that the model has to learn (role ``assistant``) is its text and
``</s>``; any other turn is ``[INST]``, its role, a line feed, its text and ``[/INST]``.

    [INST]user
    What is a gear hash?[/INST]A rolling hash.</s>

A text may itself hold one of these markers.  Each conversation is rendered plainly and
parsed again; where the recovered turns differ from the source, the conflicting strings
are escaped (``[INST]`` becomes ``[\\INST]``, and ``[\\INST]`` becomes ``[\\\\INST]``) and it
is rendered anew.  The parser always removes one level of escapes, so an escaped
conversation parses to exactly its source.

Turns are ordered by turn number (NULL first), then role and text, so repeated turn
numbers have one order.  NULL texts and roles count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"

# A marker with any number of escapes inside it.
_MARKER = r"(\[/?|</)(\\*)(INST\]|s>)"
# A role ends at the first line feed, so one inside a role is written as this marker.
_ROLE_LF = r"(\[)(\\*)(LF\])"
_TURN_END = r"(?<=\[/INST\]|</s>)"


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``formatted`` (the training text), ``escaped`` (whether markers
    inside texts had to be escaped) and ``turns``, the ``(role, text)`` pairs that the
    parser recovers from ``formatted``.  Other columns of the input are not used.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    sources = (
        turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("ordered"))
        .select("conv_id", F.transform("ordered", lambda t: F.struct(t["role"], t["text"])).alias("source"))
    )
    plain = sources.withColumn("plain", render(F.col("source")))
    checked = plain.withColumn("escaped", ~(parse(F.col("plain")) == F.col("source")))
    rendered = checked.select(
        "conv_id",
        "escaped",
        F.when(F.col("escaped"), render(escape(F.col("source")))).otherwise(F.col("plain")).alias("formatted"),
    )
    return rendered.select("conv_id", "formatted", "escaped", parse(F.col("formatted")).alias("turns"))


def render(turns: Column) -> Column:
    """The training text of an array of ``(role, text)``."""
    return F.array_join(
        F.transform(
            turns,
            lambda t: F.when(t["role"] == LEARNED_ROLE, F.concat(t["text"], F.lit(END))).otherwise(
                F.concat(F.lit(OPEN), t["role"], F.lit("\n"), t["text"], F.lit(CLOSE))
            ),
        ),
        "",
    )


def escape(turns: Column) -> Column:
    """``turns`` with one more backslash in every marker inside a role or text."""
    return F.transform(
        turns,
        lambda t: F.struct(
            F.replace(_add_escape(_add_escape(t["role"], _MARKER), _ROLE_LF), F.lit("\n"), F.lit("[LF]")).alias("role"),
            _add_escape(t["text"], _MARKER).alias("text"),
        ),
    )


def parse(formatted: Column) -> Column:
    """The ``(role, text)`` pairs of a training text: split after each closing marker."""
    pieces = F.filter(F.split(formatted, _TURN_END), lambda piece: piece != "")
    learned = lambda piece: piece.endswith(END)
    body = lambda piece: F.substring(piece, F.lit(1), F.length(piece) - F.when(learned(piece), len(END)).otherwise(len(CLOSE)))
    role = lambda piece: F.substring(F.substring_index(piece, "\n", 1), F.lit(len(OPEN) + 1), F.length(piece))
    return F.transform(
        pieces,
        lambda piece: F.struct(
            F.when(learned(piece), F.lit(LEARNED_ROLE))
            .otherwise(_drop_escape(_drop_escape(F.replace(role(piece), F.lit("[LF]"), F.lit("\n")), _ROLE_LF), _MARKER))
            .alias("role"),
            _drop_escape(
                F.when(learned(piece), body(piece)).otherwise(
                    F.substring(body(piece), F.length(F.substring_index(piece, "\n", 1)) + 2, F.length(piece))
                ),
                _MARKER,
            ).alias("text"),
        ),
    )


def learned_text(turns: Column) -> Column:
    """All text under the loss mask: the learned turns' texts, in order, nothing between."""
    return F.array_join(F.transform(F.filter(turns, lambda t: t["role"] == LEARNED_ROLE), lambda t: t["text"]), "")


def _add_escape(text: Column, marker: str) -> Column:
    return F.regexp_replace(text, marker, r"$1\\$2$3")


def _drop_escape(text: Column, marker: str) -> Column:
    return F.regexp_replace(text, marker.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")
