"""Format and context features for classifying candidate PII spans."""

import math
from collections import Counter

import regex

from pulsemill.llm.pii.candidates import (
    CREDENTIAL_PATTERN,
    CUES,
    NEGATIVE_CUES,
    PII_TYPES,
    Span,
    has_octets,
    iban_remainder,
    luhn_remainder,
)

_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 5
_LETTERS = regex.compile(r"\p{L}+")
_DIGITS = regex.compile(r"[0-9]+")
_VALIDATORS = {
    "card": lambda value: luhn_remainder(value) == 0,
    "iban": lambda value: iban_remainder(value) == 1,
    "ip": lambda value: has_octets(value.replace("[.]", ".")),
    "secret": lambda value: CREDENTIAL_PATTERN.fullmatch(value) is not None,
}


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span."""
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    value = text[span.start : span.end]
    after = text[span.end : span.end + 2]
    kind_one_hot = [span.kind == kind for kind in PII_TYPES]
    return (
        kind_one_hot
        + _extract_format_features(span.kind, value)
        + _extract_context_features(span.kind, before, after)
    )


def _extract_format_features(kind: str, value: str) -> list[float]:
    group_lengths = [len(group) for group in _DIGITS.findall(value)] or [0]
    char_counts = Counter(value)
    return [
        len(value),
        sum(group_lengths),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        sum(map(str.isupper, value)),
        sum(map(str.islower, value)),
        len(value) - sum(map(str.isalnum, value)),
        value[-1].isalnum(),
        _entropy(char_counts) if kind == "secret" else 0,
        value[0] == "0",
        kind in _VALIDATORS and _VALIDATORS[kind](value),
        *(char_counts[char] for char in " .-/:(+@[!"),
    ]


def _entropy(char_counts: Counter) -> float:
    """Return the Shannon entropy in bits per character.

    Entropy distinguishes keys from words, but is uninformative for numbers.
    """
    total = char_counts.total()
    return -sum(
        count / total * math.log2(count / total) for count in char_counts.values()
    )


def _extract_context_features(kind: str, before: str, after: str) -> list[float]:
    preceding_words = _LETTERS.findall(before.lower())[::-1][:_CONTEXT_WORDS]

    def get_cue_distance(cues: tuple[str, ...]) -> int:
        return next(
            (idx for idx, word in enumerate(preceding_words) if word in cues),
            _CONTEXT_WORDS,
        )

    return [
        get_cue_distance(CUES[kind]),
        get_cue_distance(NEGATIVE_CUES),
        before.rstrip("\"' ").endswith(("=", ":")),
        _attachment_score(before[:-3:-1]),
        _attachment_score(after),
    ]


def _attachment_score(adjacent_chars: str) -> int:
    """Score from 0 to 3 how strongly a span appears to be part of a longer identifier.

    ``adjacent_chars`` holds up to two characters from one side of the span, nearest first.
    """
    if adjacent_chars[:1].isalnum():
        return 3
    if adjacent_chars[1:].isdigit():
        return 1 if adjacent_chars[0].isspace() else 2
    return 0
