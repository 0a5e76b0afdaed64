"""A chat template that delimits every turn and can be parsed losslessly.

Escaping inserts a backslash after the first character of each control string in the text and
doubles existing backslashes. This prevents text from injecting a turn, and unescaping restores the
original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

BEGIN = "<s>"

# Opening and closing markers for each known role. Any other role is rendered as
# [ROLE]role[/ROLE]text[/TURN].
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ROLE = "[ROLE]"
_ROLE_END = "[/ROLE]"
_TURN_END = "[/TURN]"

CONTROL_STRINGS = (BEGIN, *sum(MARKERS.values(), ()), _ROLE, _ROLE_END, _TURN_END)

_ESCAPE_PATTERN = "|".join(
    [
        r"\\",
        *(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in CONTROL_STRINGS
        ),
    ]
)
_CONTROL = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPED = re.compile(r"\\(.)")
_ROLE_BY_MARKER = {prefix: role for role, (prefix, _) in MARKERS.items()}


def escape_control_strings(text: Column) -> Column:
    """Escape all control strings and backslashes in a text column."""
    return F.regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: str) -> str:
    """Remove the escapes added by :func:`escape_control_strings`."""
    return _ESCAPED.sub(r"\1", text)


def render_turn(role: Column, escaped_text: Column) -> Column:
    """Wrap text already escaped by :func:`escape_control_strings` in its role's markers."""
    role_header = F.concat(F.lit(_ROLE), escape_control_strings(role), F.lit(_ROLE_END))
    rendered = F.concat(role_header, escaped_text, F.lit(_TURN_END))
    for role_name, (prefix, suffix) in MARKERS.items():
        known_role_turn = F.concat(F.lit(prefix), escaped_text, F.lit(suffix))
        rendered = F.when(role == role_name, known_role_turn).otherwise(rendered)
    return rendered


def parse_window(window: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a formatted window."""
    parts = iter(_CONTROL.split(window.removeprefix(BEGIN))[1:])
    for marker, text in zip(parts, parts):
        if marker == _ROLE:
            role = unescape(text)
        elif marker == _ROLE_END:
            yield role, unescape(text)
        elif marker in _ROLE_BY_MARKER:
            yield _ROLE_BY_MARKER[marker], unescape(text)
