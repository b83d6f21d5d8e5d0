"""A chat template that round-trips losslessly. Each turn is ``### User: text</turn>`` followed by a newline.

Escaping inserts backslashes into the delimiters, so message text cannot open or close a turn.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import quote, unquote

from flockwise.llm.chat import Turn, renders_turns_alone

ROLE_TO_TITLE = {
    "system": "System",
    "user": "User",
    "assistant": "Assistant",
    "tool": "Tool",
}
TITLE_TO_ROLE = {title: role for role, title in ROLE_TO_TITLE.items()}
CUSTOM_ROLE_PREFIX = "Role="
ESCAPE_PATTERN = re.compile(r"\\|#(?<=##)|/(?<=</)(?=turn>)")
UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
TURN_PATTERN = re.compile(r"### ([^:]*): (.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Insert a backslash before every backslash, inside every ``##`` and inside every ``</turn>``."""
    return ESCAPE_PATTERN.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return UNESCAPE_PATTERN.sub(r"\1", text)


@renders_turns_alone
def render(turns: Sequence[Turn]) -> str:
    """Render turns whose texts are already escaped. Custom roles are percent-encoded."""
    return "".join(
        [
            f"### {ROLE_TO_TITLE.get(role) or CUSTOM_ROLE_PREFIX + quote(role)}: {text}</turn>\n"
            for role, text in turns
        ]
    )


def parse_conversation(formatted: str) -> list[Turn]:
    """Parse a formatted conversation into turns and unescape their texts."""
    return [
        Turn(
            TITLE_TO_ROLE.get(title) or unquote(title.removeprefix(CUSTOM_ROLE_PREFIX)),
            unescape(text),
        )
        for title, text in TURN_PATTERN.findall(formatted)
    ]
