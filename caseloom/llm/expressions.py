"""Text column expressions shared by several operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def extract_words(text: Column, pattern: str = WORD) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def index_range(count: Column) -> Column:
    """Return the array [0, ..., count - 1], or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
