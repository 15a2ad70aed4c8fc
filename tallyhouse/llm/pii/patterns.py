"""Deterministic PII detection using regex patterns and digit validation.

Each PII type is matched independently, leftmost first and without overlap. A match that fails
validation is dropped without retrying a shorter one. All searches are linear in the text length.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

BASE_PII_TYPES = ("email", "ip", "card", "phone")
PII_TYPES = (
    *BASE_PII_TYPES,
    "name",
    "address",
    "account",
    "national_id",
    "birth_date",
    "secret",
)

_EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Each digit's contribution to the Luhn sum when doubled.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A PII span of type `kind`, covering code points from `start` to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers."""
    rules = (
        ("ip", _IPV4_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    return list(_find_emails(text)) + [
        Span(kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return re.sub("[^0-9]+", "", text)


def luhn_sum(number: str) -> int:
    """Return the Luhn sum of a digit string, which is a multiple of 10 for a valid card number."""
    return sum(map(int, number[::-2])) + sum(
        _LUHN_DOUBLED_DIGITS[int(digit)] for digit in number[-2::-2]
    )


def is_octet(number: str) -> bool:
    """Return whether a digit string of any length has a value of at most 255."""
    significant = number.lstrip("0")
    return (len(significant), significant) <= (3, "255")


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan left for the local part; a single regex would be quadratic."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def _is_ip(match: str) -> bool:
    return all(map(is_octet, match.split(".")))


def _is_card(match: str) -> bool:
    number = extract_digits(match)
    return 14 <= len(number) <= 19 and luhn_sum(number) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(extract_digits(match)) <= 15
