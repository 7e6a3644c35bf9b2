"""Glob patterns over whole object keys, translated once into Java regular expressions.

Rules: ``*`` matches any run of characters, ``/`` included; ``?`` exactly one character;
``[...]`` one character of the set or range; ``[!...]`` one character outside it; every other
character matches itself, case-sensitively. A ``[`` without a closing ``]`` is a literal.
"""

from __future__ import annotations

_CLASS_SPECIAL = set("\\[]&^-")


def _escape(ch: str) -> str:
    return ch if ch.isalnum() or ch == "_" else "\\" + ch if ord(ch) < 128 else ch


def _class_members(body: str) -> str:
    """The characters and ranges of a set, escaped for a Java character class. A range whose ends are
    in the wrong order holds nothing."""
    quote = lambda c: "\\" + c if c in _CLASS_SPECIAL else c
    out, i = [], 0
    while i < len(body):
        if body[i + 1:i + 2] == "-" and i + 2 < len(body):
            if body[i] <= body[i + 2]:
                out.append(f"{quote(body[i])}-{quote(body[i + 2])}")
            i += 3
        else:
            out.append(quote(body[i]))
            i += 1
    return "".join(out)


def glob_to_regex(pattern: str) -> str:
    """Translate a glob into an anchored Java regex matching the whole key."""
    out = []
    i, n = 0, len(pattern)
    while i < n:
        ch = pattern[i]
        i += 1
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            j = i
            if j < n and pattern[j] == "!":
                j += 1
            if j < n and pattern[j] == "]":
                j += 1
            while j < n and pattern[j] != "]":
                j += 1
            if j >= n:
                out.append("\\[")
                continue
            body = pattern[i:j]
            i = j + 1
            negate = body.startswith("!")
            if negate:
                body = body[1:]
            members = _class_members(body)
            if members:
                out.append("[" + ("^" if negate else "") + members + "]")
            else:  # only reversed ranges: no character is in the set
                out.append("." if negate else "(?!)")
        else:
            out.append(_escape(ch))
    return "(?s)\\A" + "".join(out) + "\\z"

