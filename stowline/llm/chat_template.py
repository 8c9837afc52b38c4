"""The chat template used to format and parse conversations.

A conversation starts with ``<s>``. User turns are wrapped in ``[INST]`` and ``[/INST]``, system
turns in ``[SYS]`` and ``[/SYS]``, and assistant turns end with ``</s>``. Any other role is written
as ``[ROLE]name[/ROLE]text[/TURN]``. If a text contains one of these control strings, that string's
first character is escaped as an entity, so no text can open or close a turn.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowline.llm.text import let

BOS_TOKEN = "<s>"
ASSISTANT = "assistant"
# The (prefix, suffix) turn markers for each role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
TURN_CLOSE = "[/TURN]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair if marker),
    ROLE_OPEN,
    ROLE_CLOSE,
    TURN_CLOSE,
)
# Order matters: the ampersand is escaped first and unescaped last.
ESCAPE_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}


def escape(text: Column) -> Column:
    """Escape control strings and literal occurrences of the escape entities. Other text is unchanged."""
    reserved = (*CONTROL_STRINGS, *ESCAPE_ENTITIES.values())
    for char, entity in ESCAPE_ENTITIES.items():
        lookahead = "|".join(
            re.escape(string[1:]) for string in reserved if string[0] == char
        )
        text = F.regexp_replace(text, f"{re.escape(char)}(?={lookahead})", entity)
    return text


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    for char, entity in reversed(ESCAPE_ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def turn_prefix(role: Column) -> Column:
    """Return the markup that precedes a turn's text."""
    role_cases = (
        F.when(role == name, F.lit(prefix))
        for name, (prefix, _) in ROLE_MARKERS.items()
    )
    return F.coalesce(
        *role_cases, F.concat(F.lit(ROLE_OPEN), escape(role), F.lit(ROLE_CLOSE))
    )


def turn_suffix(role: Column) -> Column:
    """Return the markup that follows a turn's text."""
    role_cases = (
        F.when(role == name, F.lit(suffix))
        for name, (_, suffix) in ROLE_MARKERS.items()
    )
    return F.coalesce(*role_cases, F.lit(TURN_CLOSE))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""

    def build_turn(role: Column, text: Column) -> Column:
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def parse_segment(segment: Column) -> Column:
        role_and_text = F.split(
            _strip_prefix(segment, ROLE_OPEN), re.escape(ROLE_CLOSE)
        )
        parsed = F.when(
            segment.startswith(ROLE_OPEN),
            build_turn(role_and_text[0], role_and_text[1]),
        )
        for name, (prefix, _) in ROLE_MARKERS.items():
            parsed = parsed.when(
                segment.startswith(prefix),
                build_turn(F.lit(name), _strip_prefix(segment, prefix)),
            )
        return parsed

    suffix_pattern = "|".join(
        map(re.escape, [*(suffix for _, suffix in ROLE_MARKERS.values()), TURN_CLOSE])
    )
    return let(
        F.split(_strip_prefix(formatted, BOS_TOKEN), suffix_pattern),
        lambda segments: F.transform(
            F.slice(segments, 1, F.size(segments) - 1), parse_segment
        ),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = F.substring(encoded, span["byte_start"] + 1, span["byte_length"])
        return unescape(span_bytes.cast("string"))

    return let(
        formatted.cast("binary"),
        lambda encoded: F.concat_ws(
            "", F.transform(loss_spans, lambda span: extract_span(encoded, span))
        ),
    )


def _strip_prefix(text: Column, prefix: str) -> Column:
    return F.substr(text, F.lit(len(prefix) + 1))
