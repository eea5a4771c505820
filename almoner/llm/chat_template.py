"""Column expressions that render and parse the chat template.

A conversation is ``<s>`` followed by its turns::

    [SYS]system text[/SYS][INST]user text[/INST]assistant text</s>[ROLE]tool[/ROLE]text of any other role[/TURN]

Control tokens in message text and role names are escaped with a backslash after the opening bracket: ``[INST]``
becomes ``[\\INST]``, and an already escaped token gets another backslash. All other text is unchanged, and escaping
is fully reversible.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    concat,
    floor,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
)

ASSISTANT = "assistant"

BEGIN = "<s>"
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
OTHER_CLOSE = "[/TURN]"

# Matches the rest of a control token after its opening bracket, including any escape backslashes.
_CONTROL_TOKEN_SUFFIX = r"\\*+/?(?:s>|SYS\]|INST\]|ROLE\]|TURN\])"
_CLOSING_MARKER_PATTERN = "|".join(
    re.escape(marker)
    for marker in (*(marker for _, marker in MARKERS.values()), OTHER_CLOSE)
)
_TURN_PATTERN = rf"(?s)\G(?:{BEGIN})?+(?:\[SYS\]|\[INST\]|\[ROLE\](.*?)\[/ROLE\])?+(.*?)({_CLOSING_MARKER_PATTERN})"

_CHUNK_CHARS = 1024


def escape(text: Column) -> Column:
    return regexp_replace(text, rf"[<\[](?={_CONTROL_TOKEN_SUFFIX})", r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[])\\(?={_CONTROL_TOKEN_SUFFIX})", "$1")


def get_opening_marker(role: Column) -> Column:
    custom_marker = concat(lit(ROLE_OPEN), escape(role), lit(ROLE_CLOSE))
    return coalesce(
        *(when(role == name, marker) for name, (marker, _) in MARKERS.items()),
        custom_marker,
    )


def get_closing_marker(role: Column) -> Column:
    return coalesce(
        *(when(role == name, marker) for name, (_, marker) in MARKERS.items()),
        lit(OTHER_CLOSE),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``(role, text)`` structs."""

    def parse_turn(match: Column) -> Column:
        role_cases = (
            when(match["closer"] == marker, role)
            for role, (_, marker) in MARKERS.items()
        )
        role = coalesce(*role_cases, unescape(match["name"]))
        return struct(role.alias("role"), unescape(match["text"]).alias("text"))

    groups = enumerate(("name", "text", "closer"), 1)
    captures = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group).alias(name)
        for group, name in groups
    )
    matches = arrays_zip(*captures)
    return transform(matches, parse_turn)


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by the loss mask ``spans``.

    Seeking to a code point scans the string from the start, so the text is split once into short chunks and the spans
    are extracted from those.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        first_chunk = floor(span["start"] / _CHUNK_CHARS) + 1
        num_chunks = floor(span["length"] / _CHUNK_CHARS) + 2
        chunk_text = array_join(
            F.slice(chunks, first_chunk.cast("int"), num_chunks.cast("int")), ""
        )
        return unescape(
            substring(chunk_text, span["start"] % _CHUNK_CHARS + 1, span["length"])
        )

    chunked = array(
        regexp_extract_all(formatted, lit(rf"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    )
    span_texts = transform(
        chunked,
        lambda chunks: transform(spans, lambda span: extract_span(chunks, span)),
    )[0]
    return array_join(span_texts, "")
