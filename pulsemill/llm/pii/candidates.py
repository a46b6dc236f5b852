"""Regex matching for high-confidence PII spans and for candidate spans that need classification."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

PII_TYPES = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
# Context keywords that indicate each PII type, followed by keywords that indicate false positives.
CUES = {
    "email": ("email", "mail", "contact", "write"),
    "ip": ("ip", "address", "host", "client", "server"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social", "taxpayer", "passport"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": (
        "token",
        "key",
        "apikey",
        "secret",
        "password",
        "passwd",
        "pwd",
        "bearer",
    ),
}
NEGATIVE_CUES = (
    *(
        "order",
        "invoice",
        "serial",
        "isbn",
        "tracking",
        "part",
        "ticket",
        "total",
        "date",
    ),
    *("version", "build", "commit", "sha", "checksum", "digest", "uuid"),
)
# Prefix and body patterns for credentials with a published format: cloud access keys, tokens for
# code hosting, chat and payment services, JSON web tokens, and private keys.
_CREDENTIAL_PATTERNS_BY_PREFIX = {
    "A[KS]IA": r"[A-Z0-9]{16}\b",
    "AIza": r"[\w-]{35}",
    "gh[oprsu]_": r"[A-Za-z0-9]{36,}+",
    "glpat-": r"[\w-]{20,}+",
    "xox[abp]-": r"[\w-]{20,}+",
    "[rs]k_live_": r"[A-Za-z0-9]{24,}+",
    "eyJ": r"[\w-]{10,}+(?:\.[\w-]{10,}+){2}",
    "-----BEGIN ": r"[A-Z ]{0,20}PRIVATE KEY-----[\w\s+/=\\]++-----END [A-Z ]{0,31}-----",
}
CREDENTIAL_PATTERN = regex.compile(
    rf"(?a)(?<![\w-])(?:{'|'.join(map(''.join, _CREDENTIAL_PATTERNS_BY_PREFIX.items()))})"
)
# Every pattern in this module requires one of these, so texts without a match can be skipped.
PREFILTER_PATTERN = "|".join((r"[0-9@:=(\[]", *_CREDENTIAL_PATTERNS_BY_PREFIX))


class Span(NamedTuple):
    """A text span with code point offsets. The end offset is exclusive."""

    kind: str
    start: int
    end: int


def in_text_order(span: Span) -> tuple[int, int, int]:
    """Return the sort key for a span: start offset, position in ``PII_TYPES``, then end offset."""
    return span.start, PII_TYPES.index(span.kind), span.end


def extract_digits(value: str) -> list[int]:
    """Return the ASCII digits in ``value``."""
    return [int(character) for character in value if "0" <= character <= "9"]


def luhn_remainder(value: str) -> int:
    """Return the Luhn checksum of ``value`` modulo 10, which is 0 for a valid check digit."""
    reversed_digits = extract_digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 remainder (1 if valid). Expects ASCII letters, digits and spaces."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def has_octets(value: str) -> bool:
    """Return whether every dot-separated part of ``value`` is a number from 0 to 255."""
    parts = (part.lstrip("0") or "0" for part in value.split("."))
    return all(
        len(part) <= 3 and part.isdecimal() and int(part) <= 255 for part in parts
    )


# (*SKIP) avoids rescanning characters after a failed match, keeping the search linear on long runs.
_HIGH_CONFIDENCE_RULES: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        lambda value: True,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), has_octets),
    "card": (
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and luhn_remainder(value) == 0,
    ),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

_AT = r"(?:@| ?[(\[]at[)\]] ?)"
_DOT = r"(?:\.| ?[(\[]dot[)\]] ?)"
_UNQUOTED_CHAR = r"""[^\s"',;]"""
_SECRET_CUE = "|".join(CUES["secret"])
# Matches the text before a secret: an assignment, or a cue followed by a value containing a digit.
_SECRET_PREFIX_PATTERN = (
    rf"""(?i)(?:[:=] ?|(?:{_SECRET_CUE})(?: is)? (?=\S{{0,40}}[0-9]))["']?\K"""
)
_CANDIDATE_PATTERNS = [
    (kind, regex.compile(pattern))
    for kind, pattern in (
        ("email", rf"(?i)[\w.%+-]++(*SKIP){_AT}[\w-]++(?:{_DOT}[\w-]++)*+"),
        ("ip", r"[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}"),
        ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}"),
        ("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
        (
            "card",
            r"(?<![0-9])[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})",
        ),
        ("phone", r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"),
        ("national_id", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
        ("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
        ("secret", CREDENTIAL_PATTERN.pattern),
        ("secret", r"(?a)(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}"),
        ("secret", rf"{_SECRET_PREFIX_PATTERN}{_UNQUOTED_CHAR}{{5,200}}"),
        ("secret", rf"{_SECRET_PREFIX_PATTERN}{_UNQUOTED_CHAR}{{4,199}}[\w!]"),
    )
]
_PHONE_PATTERN = regex.compile(r"(?<![0-9])[+(]?[0-9][ ()./0-9-]{5,22}[0-9]")
_DIGIT_GROUP_END = regex.compile(r"[0-9](?![0-9])")


def find_high_confidence_spans(text: str) -> list[Span]:
    """Find email and IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Each PII type is matched independently, left to right. Matches that fail validation are dropped.
    """
    spans = (
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _HIGH_CONFIDENCE_RULES.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return sorted(spans, key=in_text_order)


def find_candidate_spans(text: str) -> list[Span]:
    """Find candidates for all ``PII_TYPES`` using high-recall patterns. Spans may overlap."""
    spans = {
        Span(kind, *match.span())
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text)
    }
    return sorted(spans.union(_find_phone_candidates(text)), key=in_text_order)


def _find_phone_candidates(text: str) -> Iterator[Span]:
    """Yield phone candidates of 7 to 15 digits, which may end at any digit group in a match."""
    for match in _PHONE_PATTERN.finditer(text):
        for last_digit in _DIGIT_GROUP_END.finditer(match[0]):
            if 7 <= len(extract_digits(match[0][: last_digit.end()])) <= 15:
                yield Span("phone", match.start(), match.start() + last_digit.end())
