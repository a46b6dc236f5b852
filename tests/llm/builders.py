"""Builders for small test corpora. All texts, chat turns, addresses and credentials are synthetic."""

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: object, num_words: int) -> str:
    """Generate random text from a small vocabulary. Longer word n-grams rarely repeat."""
    rng = Random(str(seed))
    syllables = ["ba", "de", "ki", "lo", "mu", "né", "ra", "su", "ti"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


# (doc_id, text) pairs covering nulls, blanks, unusual whitespace, Unicode, duplicates and a very long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "One"),
    (9005, "ÉCOLE\u00a0Straße İ \x1c\x85 😀 日本語\u2028x \x00 e\u0301"),
    (None, random_text("no id", 30)),
    (None, None),
    (9006, random_text("repeated", 30)),
    (9006, random_text("repeated", 30)),
    (9006, random_text("same id", 30)),
    (-9007, random_text("long", 30_000)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], source: str | None = "web"
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs."""
    records = (
        (doc_id, text, None, source, text and len(text) or 0) for doc_id, text in rows
    )
    return table(spark, DOCUMENTS_SCHEMA, records)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns named after ``names`` and operators' internal columns to test name collisions."""
    internal_names = (
        "row",
        "text_hash",
        "count",
        "serial",
        "_salt",
        "_right_doc_id",
        "_bloom_block",
        "a.b",
    )
    return df.select(
        "*", *(lit("extra").alias(name) for name in (*internal_names, *names))
    )


def split_words(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in ``text``."""
    return (text or "").translate(_TO_LOWER)
