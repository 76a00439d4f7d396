"""ChatML markup, escaping and parsing for formatted conversations.

A turn is ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Text is escaped by inserting
a backslash after every ``<`` followed by zero or more backslashes and a ``|``. Escaped text therefore cannot
contain a control token, and removing the backslash restores the original. Roles are percent-encoded.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

OPENER = re.compile(r"<(?=\\*\|)")
ESCAPED_OPENER = re.compile(r"<\\(?=\\*\|)")


def escape(text: str) -> str:
    return OPENER.sub(r"<\\", text)


def unescape(text: str) -> str:
    return ESCAPED_OPENER.sub("<", text)


def role_line(role: str) -> str:
    return f"{quote(role)}\n"


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the original role and text of each turn."""
    for turn in formatted.split(TURN_END)[:-1]:
        role, _, text = turn.removeprefix(TURN_START).partition("\n")
        yield unquote(role), unescape(text)
