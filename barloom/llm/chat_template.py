"""A chat template that escapes input text to prevent control token injection.

``[SYS]...[/SYS]`` encloses a system turn, ``[INST]...[/INST]`` a user turn and ``<s>...</s>`` an assistant turn. Any
other role is named explicitly: ``[ROLE]tool[/ROLE]...</s>``. A control token in a text is escaped by inserting a
backslash after its first character. If backslashes are already there, one more is added, so escaping is reversible.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

ASSISTANT = "assistant"
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
CONTROL_TOKENS = (
    *(marker for pair in MARKERS.values() for marker in pair),
    "[ROLE]",
    "[/ROLE]",
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_TOKENS))})")
_ESCAPE_PATTERN = re.compile(
    "|".join(
        rf"{re.escape(text[0])}(?=\\*{re.escape(text[1:])})" for text in CONTROL_TOKENS
    )
)
_UNESCAPE_PATTERN = re.compile(
    "|".join(
        rf"{re.escape(text[0])}\\(?=\\*{re.escape(text[1:])})"
        for text in CONTROL_TOKENS
    )
)
_ROLE_BY_OPENING_MARKER = {
    opening_marker: role for role, (opening_marker, _) in MARKERS.items()
}


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: match[0] + "\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(lambda match: match[0][0], text)


def format_turn_parts(role: str, text: str) -> list[str]:
    """Format a turn as alternating control tokens and escaped texts. The second-to-last element is the turn's text."""
    if role in MARKERS:
        return [MARKERS[role][0], escape(text), MARKERS[role][1]]
    return ["[ROLE]", escape(role), "[/ROLE]", escape(text), "</s>"]


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a formatted conversation."""
    parts = _CONTROL_PATTERN.split(formatted)
    for index in range(1, len(parts), 2):
        if parts[index] in _ROLE_BY_OPENING_MARKER:
            yield _ROLE_BY_OPENING_MARKER[parts[index]], unescape(parts[index + 1])
        elif parts[index] == "[/ROLE]":
            yield unescape(parts[index - 1]), unescape(parts[index + 1])
