"""Detect PII: email addresses, IP addresses, card and phone numbers by regex, and names by dictionary lookup."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

NAME_KIND = "name"
WORD_PATTERN = re.compile(r"\w+")


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive ``end``."""

    kind: str
    start: int
    end: int


class ProtectedNames:
    """Sensitive terms, such as personal names or diagnoses, matched as whole words ignoring case and spacing."""

    def __init__(self, names: Iterable[str] = ()) -> None:
        self._listed = set(map(_extract_words, names)) - {()}
        self._first_words = {words[0] for words in self._listed}
        self._lengths = sorted(set(map(len, self._listed)))

    def find(self, text: str) -> list[Span]:
        """Return all occurrences of the protected names, including overlapping matches."""
        matches = list(WORD_PATTERN.finditer(text)) if self._listed else []
        words = tuple(match[0].lower() for match in matches)
        return [
            Span(NAME_KIND, matches[i].start(), matches[i + length - 1].end())
            for i, word in enumerate(words)
            if word in self._first_words
            for length in self._lengths
            if i + length <= len(words) and words[i : i + length] in self._listed
        ]


def _extract_words(text: str) -> tuple[str, ...]:
    return tuple(map(str.lower, WORD_PATTERN.findall(text)))


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_email(match: re.Match) -> bool:
    return match[1] is not None


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return match[1] is not None and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(match[0]))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 10 <= len(_extract_digits(match[0])) <= 15


# Kind -> (prefilter characters, regex, validator); a text must contain a prefilter character. The email and IP
# regexes also consume a bare prefix, which the validator rejects, to avoid quadratic rescanning of long runs.
_PII_DETECTORS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        _is_email,
    ),
    "ip": ("0123456789", re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?"), _is_ip),
    "card": ("0123456789", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": ("+", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PII_KINDS = tuple(_PII_DETECTORS)


def find_identifiers(text: str, names: ProtectedNames = ProtectedNames()) -> list[Span]:
    """Return validated leftmost regex matches and protected names, ordered by start, then kind. Spans may overlap."""
    spans = [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _PII_DETECTORS.items()
        if any(char in text for char in prefilter_chars)
        for match in filter(is_valid, pattern.finditer(text))
    ]
    return sorted(spans + names.find(text), key=lambda span: span.start)


def normalise_entity(text: str, span: Span) -> str:
    """Return an identifier's canonical ``kind:value`` key, independent of case and spacing."""
    value = text[span.start : span.end]
    if span.kind == NAME_KIND:
        value = " ".join(_extract_words(value))
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"
