"""Chat template rendering and parsing, with escaping to prevent control string injection."""

from __future__ import annotations

import re
from itertools import chain

START = "<s>"
# Opening and closing markers for each role. Any other role's name is written between ROLE and END_OF_ROLE.
MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
ROLE = "[ROLE]"
END_OF_ROLE = "[/ROLE]"
END_OF_OTHER_TURN = "[/TURN]"
CONTROL_STRINGS = (
    START,
    *chain.from_iterable(MARKERS.values()),
    ROLE,
    END_OF_ROLE,
    END_OF_OTHER_TURN,
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in MARKERS.items()}


def escape(text: str) -> str:
    r"""Double every backslash and insert one into every control string: ``</s>`` becomes ``<\/s>``."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return the prefix, escaped text and suffix of a turn.

    A turn starts with a newline and ends with a non-whitespace character, so no token spans two turns and
    per-turn token counts are additive.
    """
    opening, closing = MARKERS.get(role) or (
        f"{ROLE}{escape(role)}{END_OF_ROLE}",
        END_OF_OTHER_TURN,
    )
    return f"\n{opening}\n", escape(text), f"\n{closing}"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Return the role and unescaped text of every turn."""
    parts = _CONTROL_PATTERN.split(formatted)
    turns = []
    role = ""
    for marker, content in zip(parts[1::2], parts[2::2], strict=True):
        if marker == ROLE:
            role = unescape(content)
        elif marker in _ROLE_BY_MARKER or marker == END_OF_ROLE:
            turns.append((_ROLE_BY_MARKER.get(marker, role), unescape(content[1:-1])))
    return turns
