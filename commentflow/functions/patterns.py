"""Regular expressions of the staging checks, with Python ``re`` meaning.

The checks are written as Python patterns.  Spark evaluates Java regular
expressions, where ``\\d`` and ``\\s`` are ASCII-only and ``$`` also matches
before a final ``\\r``; ``to_java_regex`` rewrites the few constructs that
differ so that Spark matches exactly the strings Python's ``re.match`` would.
"""

from __future__ import annotations

import sys

# Staging check patterns (Python regex, matched from the start of the value):
# a lower-case UUID of versions 1 to 5, and token id / mask arrays in the JSON
# form ``[101, 7, 102]`` and the database form ``{101,7,102}``.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"
JSON_IDS_PATTERN = r"^\s*\[\s*\d+(?:\s*,\s*\d+)*\s*\]\s*$"
JSON_MASK_PATTERN = r"^\s*\[\s*[01](?:\s*,\s*[01])*\s*\]\s*$"
DB_IDS_PATTERN = r"^\s*\{\s*\d+(?:\s*,\s*\d+)*\s*\}\s*$"
DB_MASK_PATTERN = r"^\s*\{\s*[01](?:\s*,\s*[01])*\s*\}\s*$"

# In these, a repeated element never has to give characters back, so the group
# repeats possessively: Java then loops instead of recursing per element.
_ARRAY_PATTERNS = (JSON_IDS_PATTERN, JSON_MASK_PATTERN, DB_IDS_PATTERN, DB_MASK_PATTERN)


def _python_space_class() -> str:
    spaces = [ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace()]
    return "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in spaces) + "]"


_SPACE_CLASS: str | None = None


def to_java_regex(pattern: str) -> str:
    """Rewrite a Python pattern (``re.match`` semantics) for Spark ``rlike``.

    Handles ``\\d`` (Unicode digits), ``\\s`` (Python's white space set), a
    leading ``^`` (start of text) and ``$`` (end, or before one final LF).
    """
    global _SPACE_CLASS
    if _SPACE_CLASS is None:
        _SPACE_CLASS = _python_space_class()
    if pattern in _ARRAY_PATTERNS:
        pattern = pattern.replace(")*", ")*+")
    out = []
    i = 0
    in_class = False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            if nxt == "d":
                out.append(r"\p{Nd}")
            elif nxt == "s":
                out.append(_SPACE_CLASS[1:-1] if in_class else _SPACE_CLASS)
            else:
                out.append(ch + nxt)
            i += 2
            continue
        if ch == "[" and not in_class:
            in_class = True
        elif ch == "]" and in_class:
            in_class = False
        elif ch == "$" and not in_class:
            out.append(r"(?=\n?\z)")
            i += 1
            continue
        elif ch == "^" and not in_class and i == 0:
            out.append(r"\A")
            i += 1
            continue
        out.append(ch)
        i += 1
    body = "".join(out)
    # re.match anchors at the start even without '^'.
    return body if body.startswith(r"\A") else r"\A(?:" + body + ")"
