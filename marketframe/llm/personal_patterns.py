"""Patterns for personal data whose form can be stated exactly."""

from __future__ import annotations

import re

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, so a long run is read once.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether the digits pass the check-digit rule of payment cards."""
    total = sum(int(c) for c in number[-1::-2]) + sum(sum(divmod(2 * int(c), 10)) for c in number[-2::-2])
    return total % 10 == 0


def plausible(kind: str, text: str) -> bool:
    """Whether the numbers in a span fit its kind."""
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))
    if kind == "card":
        return 16 <= len(number := digits(text)) <= 19 and luhn(number)
    return kind == "email" or 8 <= len(digits(text)) <= 15


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append(("email", start, match.end()))
            free = match.end()
        at = text.find("@", max(at + 1, free))
    return found


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` in code points, by kind and place: leftmost matches that do not overlap within a kind."""
    if not _HINT.search(text):
        return []
    spans = _emails(text)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if plausible(kind, m[0])]
    return spans
