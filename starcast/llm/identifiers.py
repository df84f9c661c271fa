"""Linear-time detection of email addresses, IP addresses, card numbers and phone numbers in text."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A match of the given `kind` over the half-open code point range [start, end)."""

    kind: str
    start: int
    end: int


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]+", "", match)


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_digits = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0


# The email and IP patterns also consume incomplete candidates, which their validators then reject.
# Retrying such a candidate from each of its characters would give the same result in quadratic time.
_DETECTORS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda match: "@" in match,
    ),
    "ip": (re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"), _is_ip_address),
    "card": (re.compile(r"[0-9]++(?:[ -][0-9]++)*"), _is_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
IDENTIFIER_KINDS = tuple(_DETECTORS)
# Matches every text that contains an identifier, with few false positives. Runs in linear time in Java and RE2.
IDENTIFIER_PREFILTER_PATTERN = r"@[A-Za-z0-9-]+\.|\.[0-9]+\.[0-9]+\.[0-9]|[0-9](?:[ -]?[0-9]){12}|\+[0-9][ ().0-9-]{8}"


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, ordered by kind and start.

    Rejected matches are not searched for shorter submatches. Spans of different kinds may overlap.
    """
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _DETECTORS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def normalize_identifier(text: str, span: Span) -> str:
    """Return the canonical form of an identifier, independent of its case and formatting."""
    raw_value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(raw_value) if span.kind in ('card', 'phone') else raw_value.lower()}"
