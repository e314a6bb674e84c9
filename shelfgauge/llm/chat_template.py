"""Chat template: role markers, escaping and parsing of formatted turns."""

import re
from collections.abc import Iterator

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
BEGIN, END = "<s>", "</s>"

_MARKERS_BY_ROLE = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANS]", END),
}
# Other roles use generic markers that include the role name: [ROLE]tool[TEXT]...[/ROLE]
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_END_ROLE = "[/ROLE]"

CONTROL_STRINGS = (BEGIN, *sum(_MARKERS_BY_ROLE.values(), ()), _ROLE, _TEXT, _END_ROLE)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)")
_ROLES_BY_MARKER = {prefix: role for role, (prefix, _) in _MARKERS_BY_ROLE.items()}


def escape(text: str) -> str:
    """Double each backslash, and insert one after the first character of each control string."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def get_role_markers(role: str) -> tuple[str, str]:
    """Return the prefix and suffix that wrap the escaped text of a turn."""
    return _MARKERS_BY_ROLE.get(role) or (f"{_ROLE}{escape(role)}{_TEXT}", _END_ROLE)


def parse(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a formatted window."""
    parts = _CONTROL_PATTERN.split(formatted_text)
    for i in range(1, len(parts), 2):
        if parts[i] in _ROLES_BY_MARKER:
            yield _ROLES_BY_MARKER[parts[i]], unescape(parts[i + 1])
        elif parts[i] == _TEXT:
            yield unescape(parts[i - 1]), unescape(parts[i + 1])
