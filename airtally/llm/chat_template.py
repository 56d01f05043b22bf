"""A reversible chat template. Message text is escaped so that it cannot inject turn markers."""

import re
from collections.abc import Iterator

# Opening and closing markers for each standard role.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Other roles are rendered by name, using these markers: role name prefix, role name suffix, end of turn.
OTHER_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")

CONTROL_STRINGS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *OTHER_ROLE_MARKERS,
)

_CONTROL_ALTERNATION = "|".join(map(re.escape, CONTROL_STRINGS))
_CONTROL_RE = re.compile(f"({_CONTROL_ALTERNATION})")
_NEEDS_ESCAPE_RE = re.compile(rf"\\|(?={_CONTROL_ALTERNATION}).")
_ESCAPED_CHAR_RE = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_OPENING_MARKER = {
    opening_marker: role for role, (opening_marker, _) in ROLE_MARKERS.items()
}


def escape(text: str) -> str:
    """Double each backslash and insert a backslash after the first character of each control string."""
    return _NEEDS_ESCAPE_RE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED_CHAR_RE.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return the turn's prefix, escaped text and suffix."""
    if role in ROLE_MARKERS:
        prefix, suffix = ROLE_MARKERS[role]
    else:
        role_prefix, role_suffix, suffix = OTHER_ROLE_MARKERS
        prefix = role_prefix + escape(role) + role_suffix
    return prefix, escape(text), suffix


def parse_turns(rendered: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each rendered turn."""
    parts = _CONTROL_RE.split(rendered)
    segments = zip(parts[1::2], parts[2::2])
    for marker, text in segments:
        if marker in _ROLE_BY_OPENING_MARKER:
            yield _ROLE_BY_OPENING_MARKER[marker], unescape(text)
        elif marker == OTHER_ROLE_MARKERS[0]:
            yield unescape(text), unescape(next(segments)[1])
